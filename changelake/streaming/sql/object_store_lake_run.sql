select table_name,
    case table_name
        when 'bronze/all_events' then count(*) filter (arrived_at < '2024-04-01')
        when 'silver/salesorder' then count(*) filter (arrived_at < '2024-07-01')
        when 'gold/fact_sales' then count(*) filter (arrived_at < '2024-10-01')
    end as rows_at_crash,
    count(arrived_at) as row_count,
    if(table_name like 'bronze%', null, count(distinct row_id)) as distinct_ids
from lake_tables left join lake_rows using (table_name)
group by table_name
