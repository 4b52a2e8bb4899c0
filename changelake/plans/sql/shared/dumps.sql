-- The database dumps, with null for NaN and the infinities.
dumped_customers as (
    select 'src' as dump, * from src_customer union all select 'prior', * from prior_customer
),
dumped_products as (
    select * replace (if(isfinite(listprice), listprice, null) as listprice)
    from (select 'src' as dump, * from src_product union all select 'prior', * from prior_product)
),
dumped_lines as (
    select * replace (if(isfinite(lineitemtotal), lineitemtotal, null) as lineitemtotal)
    from (select 'src' as dump, * from src_salesorder union all select 'prior', * from prior_salesorder)
),
dumped_rows as (
    select *, 'customer' as entity, customerid as row_id, customerid is not null as has_key from dumped_customers
    union all by name
    select *, 'product' as entity, productid as row_id, productid is not null as has_key from dumped_products
    union all by name
    select *, 'salesorder' as entity, salesorderid as row_id,
        salesorderid is not null and lineitem is not null as has_key
    from dumped_lines
),
greatest_dumped_rows as (
    select * from dumped_rows
    where has_key
    qualify 1 = row_number() over (
        partition by dump, entity, row_id, lineitem
        order by firstname desc, lastname desc, emailaddress desc, productname desc, category desc, listprice desc,
            orderdate desc, customerid desc, productid desc, orderqty desc, lineitemtotal desc
    )
),
dated_source_lines as (
    select *, try_cast(orderdate as date) as order_day
    from src_salesorder
    where regexp_full_match(orderdate, '\d{4}-\d\d-\d\d') and orderdate >= '0001' and order_day is not null
)
