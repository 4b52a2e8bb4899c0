with named as (
    select 'customer' as dimension, customer_id as missing_id, order_id, revenue from live_lines
    union all
    select 'product', product_id, order_id, revenue from live_lines
)
select dimension, missing_id,
    case when missing_id is null then 'no_id' when is_delete then 'deleted' else 'never_seen' end as cause,
    count(*) as line_count, count(distinct order_id) as order_count, coalesce(sum(revenue), 0) as revenue
from named
left join (select entity, row_id, is_delete from changes where next_time is null)
    on entity = dimension and row_id = missing_id
where coalesce(is_delete, true)
group by all
