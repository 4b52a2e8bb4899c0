select customer_id, first_name, last_name, email, event_time as changed_at
from live
where entity = 'customer'
