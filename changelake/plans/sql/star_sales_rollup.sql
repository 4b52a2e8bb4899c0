select category, order_month, count(*) as line_count, coalesce(sum(quantity), 0)::bigint as units,
    coalesce(sum(quantity * unit_price), 0) as list_value, coalesce(sum(revenue), 0) as revenue
from live_lines left join live_products using (product_id)
group by category, order_month
