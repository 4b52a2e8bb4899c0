select topic, count(*) as record_count, min(arrived_at) as first_ts, max(arrived_at) as last_ts, is_subscribed, entity
from records
group by topic, is_subscribed, entity
