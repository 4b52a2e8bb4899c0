with lines as (select * from changes where entity = 'salesorder'),
reported as (
    select order_month, revenue
    from lines as line
    where not is_delete and arrived_at < order_month + interval 1 month and not exists (
        from lines as later
        where later.order_id = line.order_id and later.line_item = line.line_item and later.change_no > line.change_no
            and later.arrived_at < line.order_month + interval 1 month
    )
)
select order_month,
    count(*) filter (not is_final) as reported_lines,
    coalesce(sum(revenue) filter (not is_final), 0) as reported_revenue,
    count(*) filter (is_final) as final_lines,
    coalesce(sum(revenue) filter (is_final), 0) as final_revenue,
    final_revenue - reported_revenue as difference
from (select *, false as is_final from reported union all select order_month, revenue, true from live_lines)
where order_month is not null
group by order_month
