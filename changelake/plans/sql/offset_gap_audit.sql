select topic, partition_no,
    record_offset + 1 as first_missing,
    lead(record_offset) over by_offset - 1 as last_missing,
    last_missing - record_offset as missing_count,
    arrived_at as before_ts,
    lead(arrived_at) over by_offset as after_ts
from (select distinct topic, partition_no, record_offset, arrived_at from records where is_subscribed)
window by_offset as (partition by topic, partition_no order by record_offset)
qualify missing_count > 0
