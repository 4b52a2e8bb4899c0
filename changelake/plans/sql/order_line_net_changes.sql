with upserts as (
    select order_id, line_item, customer_id, product_id, quantity, order_date, line_total, event_time, next_time
    from changes
    where entity = 'salesorder' and not is_delete
),
old as (
    select * exclude (event_time, next_time) from upserts
    where event_time <= '2024-04-01' and coalesce(next_time > '2024-04-01', true)
),
new as (
    select * exclude (event_time, next_time) from upserts
    where event_time <= '2024-06-01' and coalesce(next_time > '2024-06-01', true)
)
select if((order_id, line_item) in (select order_id, line_item from new), 'update_before', 'delete') as change_type, *
from (from old except from new)
union all
select if((order_id, line_item) in (select order_id, line_item from old), 'update_after', 'insert'), *
from (from new except from old)
