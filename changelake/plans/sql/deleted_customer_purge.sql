with purged as (
    select customer_id from changes where entity = 'customer' and is_delete and next_time is null
),
stored as (
    select 'bronze/all_events' as table_name, if(entity = 'customer', row_id, null) as customer_id
    from keyed_records
    where is_subscribed
    union all
    select table_name, row_id from lake_rows where table_name like '%customer'
)
select table_name, count(stored.table_name) as rows_before, count(purged.customer_id) as rows_removed,
    rows_before - rows_removed as rows_after, count(distinct purged.customer_id) as customers_removed
from lake_tables left join stored using (table_name) left join purged using (customer_id)
where table_name in ('bronze/all_events', 'silver/customer', 'gold/dim_customer')
group by table_name
