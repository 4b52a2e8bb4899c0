select entity, count(*) as row_keys,
    count(*) filter (keyed < sent) as keyless,
    count(*) filter (partitions > 1) as scattered,
    count(*) filter (last_to_arrive < sent) as misordered
from (
    select entity, count(*) as sent, count(record_key) as keyed, count(distinct partition_no) as partitions,
        last(change_no order by arrived_at, record_offset, partition_no) as last_to_arrive
    from changes
    group by entity, row_id, line_item
)
group by entity
