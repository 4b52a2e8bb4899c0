with items as (
    select *, count(*) over (partition by productid) as orders
    from (select distinct salesorderid, productid from src_salesorder)
    where salesorderid is not null and productid is not null
)
select a.productid as product_a, b.productid as product_b, count(*) as pair_orders,
    a.orders as orders_a, b.orders as orders_b,
    count(*) * (select count(distinct salesorderid) from items) / (a.orders * b.orders) as lift
from items as a join items as b on a.salesorderid = b.salesorderid and a.productid < b.productid
group by a.productid, b.productid, a.orders, b.orders
having count(*) >= 2
