with sales as (
    select category, order_day, revenue
    from live_lines left join live_products using (product_id)
    where order_day is not null
),
calendar as (
    select category, unnest(generate_series(min(order_day), max(order_day), interval 1 day))::date as order_date
    from sales
    group by category
),
daily as (
    select calendar.category, order_date, count(order_day) as line_count, coalesce(sum(revenue), 0) as revenue
    from calendar left join sales on sales.category is not distinct from calendar.category and order_day = order_date
    group by all
)
select *,
    sum(revenue) over (partition by category order by order_date range interval 6 days preceding) as revenue_7d,
    sum(revenue) over (partition by category, year(order_date) order by order_date) as revenue_ytd
from daily
