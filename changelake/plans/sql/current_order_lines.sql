select order_id, line_item, customer_id, product_id, quantity, order_date, line_total, event_time as changed_at
from live_lines
