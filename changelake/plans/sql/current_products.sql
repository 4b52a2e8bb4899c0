select product_id, product_name, category, price, event_time as changed_at, change_no as change_count
from live
where entity = 'product'
