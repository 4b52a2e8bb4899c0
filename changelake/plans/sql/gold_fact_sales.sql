select order_id, customer_id, product_id, quantity, order_date
from appended_rows
where entity = 'salesorder'
