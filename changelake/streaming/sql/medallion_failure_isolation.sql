select failing_table, table_name,
    case
        when table_name = failing_table then 'failed'
        when failing_table = 'bronze/all_events' then 'skipped'
        when failing_table = 'silver/product' and table_name = 'silver/salesorder' then 'skipped'
        else 'written'
    end as status,
    if(status = 'written', whole, 0) as row_count
from (
    select unnest(['bronze/all_events', 'silver/product', 'gold/dim_customer']) as failing_table,
        table_name, count(arrived_at) as whole
    from lake_tables left join lake_rows using (table_name)
    group by table_name
)
