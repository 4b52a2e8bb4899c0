select order_id, line_item, order_day as order_date, customer_id, product_id, quantity, line_total,
    live_customers.customer_id is not null as has_customer, first_name, last_name, email,
    live_products.product_id is not null as has_product, product_name, category, price
from live_lines left join live_customers using (customer_id) left join live_products using (product_id)
