select *, rank() over (order by revenue desc) as revenue_rank
from (
    select customer_id, email, count(distinct order_id) as order_count, coalesce(sum(revenue), 0) as revenue,
        min(order_day) as first_order, max(order_day) as last_order,
        (date '2024-12-31' - last_order)::int as recency_days
    from live_customers left join live_lines using (customer_id)
    group by customer_id, email
)
