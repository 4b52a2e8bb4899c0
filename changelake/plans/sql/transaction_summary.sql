select tx_id,
    count(*) filter (entity = 'customer') as customer_changes,
    count(*) filter (entity = 'product') as product_changes,
    count(*) filter (entity = 'salesorder') as line_changes,
    count(*) filter (is_delete) as deletes,
    count(distinct (entity, row_id, line_item)) as rows_touched,
    min(event_time) as first_event,
    max(arrived_at) as last_arrival,
    (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000 as spread_ms
from changes
group by tx_id
