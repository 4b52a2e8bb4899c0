with edits as (
    select *, event_time - lag(event_time) over (partition by order_id order by event_time) as pause
    from changes
    where entity = 'salesorder' and op is distinct from 'r'
),
numbered as (
    select *,
        count(*) filter (pause > interval 30 minutes) over (partition by order_id order by event_time) as session_no
    from edits
)
select order_id, min(event_time) as session_start, max(event_time) as session_end, count(*) as change_count,
    count(distinct line_item) as lines_touched, count(*) filter (is_delete) as deletes
from numbered
group by order_id, session_no
