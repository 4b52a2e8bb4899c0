select distinct topic, partition_no, record_offset, arrived_at as record_ts, octet_length(record_value) as value_bytes
from records
where is_subscribed
