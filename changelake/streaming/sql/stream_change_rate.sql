select topic, date_trunc('hour', arrived_at) as window_start, count(*) as record_count,
    count(*) filter (op = 'r') as snapshot_reads,
    count(*) filter (op = 'c') as inserts,
    count(*) filter (op = 'u') as updates,
    count(*) filter (op = 'd') as deletes,
    count(*) filter (record_value is null) as tombstones,
    record_count - snapshot_reads - inserts - updates - deletes - tombstones as other_records,
    coalesce(sum(octet_length(record_value)), 0)::bigint as value_bytes
from envelopes
where is_subscribed
group by topic, window_start
