select unnest([1, 2, 3]) as run_no, table_name,
    unnest([early, whole - early, 0]) as rows_added, unnest([early, whole, whole]) as total_rows
from (
    select table_name, count(*) filter (arrived_at < '2024-07-01') as early, count(arrived_at) as whole
    from lake_tables left join lake_rows using (table_name)
    group by table_name
)
