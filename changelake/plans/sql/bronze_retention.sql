select topic, partition_no, record_offset, if(arrived_at >= '2024-10-01', 'recent', 'unmapped') as reason,
    octet_length(record_value) as value_bytes
from envelopes
where is_subscribed and not is_copy and (arrived_at >= '2024-10-01' or entity is null)
union all
select topic, partition_no, record_offset, 'latest', octet_length(record_value)
from changes
where arrived_at < '2024-10-01'
qualify change_no = max(change_no) over (partition by entity, row_id, line_item)
