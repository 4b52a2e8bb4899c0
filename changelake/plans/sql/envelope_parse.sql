select topic, partition_no, record_offset, envelope is not null as has_envelope, op, event_time,
    envelope ->> '$.source.table' as source_table, tx_id,
    len(list_distinct(json_keys(before)))::int as before_fields,
    len(list_distinct(json_keys(after)))::int as after_fields
from envelopes
where is_subscribed and not is_copy
