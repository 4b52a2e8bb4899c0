with lake as (
    select *, coalesce(line_item, 0) as line
    from changes
    where not is_delete and event_time <= '2024-10-01' and coalesce(next_time > '2024-10-01', true)
),
source as (select *, coalesce(lineitem, 0) as line from dumped_rows where dump = 'src' and has_key)
select entity, row_id, if(entity = 'salesorder', line, null) as line_item,
    case
        when count(dump) = 0 then 'lake_only'
        when count(event_time) = 0 then 'source_only'
        when not bool_or(
            (customerid, firstname, lastname, emailaddress, productid, productname, source.category, listprice,
                orderqty, orderdate, lineitemtotal)
            is not distinct from
            (customer_id, first_name, last_name, email, product_id, product_name, lake.category, price,
                quantity, order_date, line_total)
        ) then 'differs'
        when count(dump) > 1 then 'repeated'
    end as status,
    count(dump) as source_rows
from source full join lake using (entity, row_id, line)
group by entity, row_id, line
having status is not null
