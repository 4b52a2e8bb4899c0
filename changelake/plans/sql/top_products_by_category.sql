select category, order_quarter,
    (row_number() over (partition by category, order_quarter order by revenue desc, product_id))::int as rank_no,
    product_id, product_name, units, revenue
from (
    select category, date_trunc('quarter', order_day)::date as order_quarter, product_id, product_name,
        coalesce(sum(quantity), 0)::bigint as units, coalesce(sum(revenue), 0) as revenue
    from live_lines join live_products using (product_id)
    where order_day is not null
    group by all
)
qualify rank_no <= 5
