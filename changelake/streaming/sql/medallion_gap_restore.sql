select table_name,
    count(*) filter (table_name in ('silver/product', 'silver/salesorder') and arrived_at >= '2024-10-01')
        as rows_restored,
    count(arrived_at) as row_count
from lake_tables left join lake_rows using (table_name)
group by table_name
