with upserts as (
    select *, change_no - row_number() over (partition by product_id, product_name, category order by change_no) as run
    from changes
    where entity = 'product' and not is_delete
)
select product_id, row_number() over (partition by product_id order by min(change_no)) as version_no,
    product_name, category, min(event_time) as valid_from, last(next_time order by change_no) as valid_to,
    valid_to is null as is_current
from upserts
group by product_id, product_name, category, run
