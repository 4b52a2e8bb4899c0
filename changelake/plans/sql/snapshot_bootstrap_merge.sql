with later as (
    select * from changes where entity = 'salesorder' and event_time > '2024-10-01' and next_time is null
)
select order_id, line_item, customer_id, product_id, quantity, order_date, line_total, 'log' as origin
from later
where not is_delete
union all
select salesorderid, lineitem, customerid, productid, orderqty, orderdate, lineitemtotal, 'dump'
from greatest_dumped_rows as dumped
anti join later on salesorderid = order_id and lineitem = line_item
where dump = 'src' and dumped.entity = 'salesorder'
