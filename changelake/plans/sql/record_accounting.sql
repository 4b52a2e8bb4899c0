select topic, arrived_at::date as record_day,
    case
        when not is_subscribed then 'unsubscribed'
        when is_copy then 'copy'
        when entity is null then 'unmapped'
        when record_value is null then 'tombstone'
        when envelope is null then 'malformed'
        when has_key then if(is_delete, 'delete', 'upsert')
        else 'unusable'
    end as outcome,
    count(*) as row_count
from keyed_records
group by all
