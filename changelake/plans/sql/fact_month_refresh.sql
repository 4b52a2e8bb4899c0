with old as (
    select order_month, order_id, line_item, customer_id, product_id, quantity, order_date, line_total
    from changes
    where entity = 'salesorder' and arrived_at < '2024-12-01'
    qualify not is_delete and change_no = max(change_no) over (partition by order_id, line_item)
),
new as (
    select order_month, order_id, line_item, customer_id, product_id, quantity, order_date, line_total from live_lines
),
labelled as (
    select 'old' as label, * from old
    union all select 'new', * from new
    union all select 'differs', * from ((from old except from new) union all (from new except from old))
)
select order_month,
    count(*) filter (label = 'old') as rows_before,
    count(*) filter (label = 'new') as rows_after,
    coalesce(sum(quantity) filter (label = 'new'), 0)::bigint as units_after,
    bool_or(label = 'differs') as rewritten
from labelled
group by order_month
