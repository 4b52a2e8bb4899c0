select record_key, record_value, topic, partition_no, record_offset, arrived_at as record_ts, timestamp_type
from records
where is_subscribed
