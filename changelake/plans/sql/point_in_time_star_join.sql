with upserts as (select *, coalesce(next_time, 'infinity') as valid_to from changes where not is_delete),
booked as (
    select order_id, line_item, min(event_time) as booked_at from upserts where entity = 'salesorder' group by all
)
select line.order_id, line.line_item, booked_at, line.customer_id, buyer.email as email_then, line.product_id,
    article.category as category_then, article.price as price_then, line.quantity,
    (line.quantity * article.unit_price)::decimal(38, 4) as list_value, list_value - line.revenue as discount
from live_lines as line
join booked using (order_id, line_item)
left join (from upserts where entity = 'customer') as buyer
    on buyer.row_id = line.customer_id and buyer.event_time <= booked_at and booked_at < buyer.valid_to
left join (from upserts where entity = 'product') as article
    on article.row_id = line.product_id and article.event_time <= booked_at and booked_at < article.valid_to
