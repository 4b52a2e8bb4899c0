with restored as (
    select * from changes
    where entity = 'product' and not is_delete
        and event_time <= '2024-06-01' and coalesce(next_time > '2024-06-01', true)
)
select product_id,
    case
        when restored.product_id is null then 'removed'
        when now.product_id is null then 'reinserted'
        when (now.product_name, now.category, now.price)
            is distinct from (restored.product_name, restored.category, restored.price) then 'reverted'
        else 'kept'
    end as action,
    restored.product_name, restored.category, restored.price
from live_products as now full join restored using (product_id)
