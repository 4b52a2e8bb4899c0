select table_name,
    count(*) filter (arrived_at < '2024-07-01') as rows_before,
    count(*) filter (arrived_at >= '2024-07-01') as rows_added,
    count(arrived_at) as row_count,
    if(table_name like 'bronze%', null, count(distinct row_id)) as distinct_ids
from lake_tables left join lake_rows using (table_name)
group by table_name
