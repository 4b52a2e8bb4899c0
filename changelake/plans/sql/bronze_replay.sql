select table_name, count(*) filter (arrived_at < '2024-04-01') as rows_before, count(row_id) as row_count,
    count(distinct row_id) as distinct_ids, min(row_id) as min_id, max(row_id) as max_id
from layer_tables left join appended_rows using (entity)
group by table_name
