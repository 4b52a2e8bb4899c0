with calendar as (
    select entity,
        unnest(generate_series(min(event_time::date), max(event_time::date), interval 1 day))::date as event_day
    from changes
    group by entity
),
daily as (
    select entity, event_day,
        count(*) filter (not is_delete and not existed) as rows_added,
        count(*) filter (is_delete and existed) as rows_removed
    from calendar left join (select *, event_time::date as event_day from changes) using (entity, event_day)
    group by all
)
select *, (sum(rows_added - rows_removed) over (partition by entity order by event_day))::bigint as live_rows
from daily
