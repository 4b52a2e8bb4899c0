with unwrapped as (
    select topic, partition_no, record_offset, entity, arrived_at,
        if(json_type(envelope, 'payload') = 'OBJECT', 'unwrapped', 'renamed') as repair,
        if(repair = 'unwrapped', envelope -> 'payload', envelope) as message,
        if((message ->> 'op') = 'd', message -> 'before', message -> 'after') as sent_image
    from keyed_records
    where entity is not null and envelope is not null and not has_key and not is_copy
),
read as (
    select *, list_transform(
        [
            sent_image ->> list_max(list_filter(json_keys(sent_image), lambda name: lower(name) = entity || 'id')),
            sent_image ->> list_max(list_filter(json_keys(sent_image), lambda name: lower(name) = 'lineitem')),
            message ->> 'ts_ms'
        ],
        lambda sent: try_cast(regexp_extract(sent, '^ *([+-]?\d+)(\.\d*)? *$', 1) as bigint)
    ) as integers
    from unwrapped
)
select topic, partition_no, record_offset, repair, message ->> 'op' as op, integers[1] as row_id,
    if(entity = 'salesorder', try_cast(integers[2] as int), null) as line_item,
    if(integers[3] between 0 and 253402300799999, make_timestamp(integers[3] * 1000), arrived_at) as event_time
from read
where row_id is not null and (entity != 'salesorder' or line_item is not null)
