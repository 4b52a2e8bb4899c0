select grouping(category) = 1 as all_categories, grouping(order_month) = 1 as all_months, category, order_month,
    count(*) as line_count, count(distinct order_id) as order_count, count(distinct customer_id) as customer_count,
    coalesce(sum(quantity), 0)::bigint as units, coalesce(sum(revenue), 0) as revenue
from live_lines left join live_products using (product_id)
group by cube (category, order_month)
having line_count > 0
