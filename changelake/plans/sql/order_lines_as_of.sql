select order_id, line_item, customer_id, product_id, quantity, order_date, line_total, event_time as changed_at
from changes
where entity = 'salesorder' and not is_delete
    and event_time <= '2024-05-15 12:00' and coalesce(next_time > '2024-05-15 12:00', true)
