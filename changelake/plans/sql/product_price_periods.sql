with upserts as (
    select *, change_no - row_number() over (partition by product_id, price order by change_no) as run
    from changes
    where entity = 'product' and not is_delete
)
select product_id, row_number() over by_start as period_no, price, lag(price) over by_start as previous_price,
    min(event_time) as valid_from, last(next_time order by change_no) as valid_to, count(*) as upsert_count
from upserts
group by product_id, price, run
window by_start as (partition by product_id order by min(change_no))
