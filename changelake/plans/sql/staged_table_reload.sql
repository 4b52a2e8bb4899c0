select unnest([1, 2, 3]) as attempt_no, entity as table_name, unnest(['kept', 'kept', 'replaced']) as outcome,
    unnest([old_rows, old_rows, new_rows])::bigint as row_count,
    unnest([0, 0, new_rows - shared_rows])::bigint as rows_not_in_prior,
    unnest([old_rows - shared_rows, old_rows - shared_rows, 0])::bigint as rows_not_in_src
from (
    select entity, coalesce(sum(in_prior), 0) as old_rows, coalesce(sum(in_src), 0) as new_rows,
        coalesce(sum(least(in_prior, in_src)), 0) as shared_rows
    from (select distinct entity from layer_tables) left join (
        select * exclude (dump), count(*) filter (dump = 'prior') as in_prior, count(*) filter (dump = 'src') as in_src
        from dumped_rows
        group by all
    ) using (entity)
    group by entity
)
