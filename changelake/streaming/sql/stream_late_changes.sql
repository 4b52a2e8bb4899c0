select topic, partition_no, record_offset, row_id, event_time,
    max(event_time) over (
        partition by topic, partition_no order by record_offset rows between unbounded preceding and 1 preceding
    ) as high_mark,
    (epoch_us(high_mark) - epoch_us(event_time)) // 1000 as behind_ms
from changes
qualify event_time < high_mark - interval 1 hour
