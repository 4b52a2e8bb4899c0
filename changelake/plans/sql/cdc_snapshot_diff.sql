with lines as (select * from greatest_dumped_rows where entity = 'salesorder')
select salesorderid, lineitem,
    case when old.dump is null then 'c' when new.dump is null then 'd' else 'u' end as op,
    old.orderdate as orderdate_before, new.orderdate as orderdate_after,
    old.customerid as customerid_before, new.customerid as customerid_after,
    old.productid as productid_before, new.productid as productid_after,
    old.orderqty as orderqty_before, new.orderqty as orderqty_after,
    old.lineitemtotal as lineitemtotal_before, new.lineitemtotal as lineitemtotal_after
from (from lines where dump = 'prior') as old
full join (from lines where dump = 'src') as new using (salesorderid, lineitem)
where (old.has_key, old.orderdate, old.customerid, old.productid, old.orderqty, old.lineitemtotal)
    is distinct from (new.has_key, new.orderdate, new.customerid, new.productid, new.orderqty, new.lineitemtotal)
