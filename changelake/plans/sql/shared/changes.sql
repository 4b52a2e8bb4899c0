-- The change log, decoded step by step: records, envelopes, row images, changes and live rows.
records as (
    select *,
        regexp_full_match(topic, 'dbserver1.public.*') as is_subscribed,
        nullif(regexp_extract(topic, '^dbserver1\.public\.(customer|product|salesorder)$', 1), '') as entity,
        make_timestamp(epoch_us(record_ts)) as arrived_at,
        try(decode(record_value)) as text
    from change_records
),
objects as (
    select *, case when json_valid(text) and regexp_matches(text, '^\s*\{') then text::json end as envelope
    from records
),
envelope_fields as (
    select *,
        envelope ->> 'op' as op,
        case when json_type(envelope, 'before') = 'OBJECT' then envelope -> 'before' end as before,
        case when json_type(envelope, 'after') = 'OBJECT' then envelope -> 'after' end as after,
        list_transform(
            [envelope ->> 'ts_ms', envelope ->> '$.source.txId'],
            lambda sent: try_cast(regexp_extract(sent, '^ *([+-]?\d+)(\.\d*)? *$', 1) as bigint)
        ) as integers
    from objects
),
envelopes as materialized (
    select * exclude (integers, text),
        op is not distinct from 'd' as is_delete,
        integers[2] as tx_id,
        case when integers[1] between 0 and 253402300799999 then make_timestamp(integers[1] * 1000) end as source_time,
        coalesce(source_time, arrived_at) as event_time,
        row_number() over (partition by topic, partition_no, record_offset) > 1 as is_copy
    from envelope_fields
),
image_values as (
    select *,
        list_transform(
            image ->> ['customerid', 'productid', 'salesorderid', 'lineitem', 'orderqty', 'shipmentid'],
            lambda sent: try_cast(regexp_extract(sent, '^ *([+-]?\d+)(\.\d*)? *$', 1) as bigint)
        ) as integers,
        list_transform(
            [coalesce(image ->> 'price', image ->> 'listprice'), image ->> 'lineitemtotal'],
            lambda sent: try_cast(regexp_extract(sent, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) as double)
        ) as numbers
    from (
        select *, 'before' as side, before as image from envelopes
        union all
        select *, 'after', after from envelopes
    )
),
images as materialized (
    select * exclude (integers, numbers),
        case when entity in ('customer', 'salesorder') then integers[1] end as customer_id,
        case when entity = 'customer' then image ->> 'firstname' end as first_name,
        case when entity = 'customer' then image ->> 'lastname' end as last_name,
        case when entity = 'customer' then image ->> 'emailaddress' end as email,
        case when entity in ('product', 'salesorder') then integers[2] end as product_id,
        case when entity = 'product' then coalesce(image ->> 'name', image ->> 'productname') end as product_name,
        case when entity = 'product' then image ->> 'category' end as category,
        case when entity = 'product' and isfinite(numbers[1]) then numbers[1] end as price,
        case when entity = 'salesorder' or entity is null then integers[3] end as order_id,
        case when entity = 'salesorder' then try_cast(integers[4] as int) end as line_item,
        case when entity = 'salesorder' then try_cast(integers[5] as int) end as quantity,
        case when entity = 'salesorder' then image ->> 'orderdate' end as order_date,
        case when entity = 'salesorder' and isfinite(numbers[2]) then numbers[2] end as line_total,
        integers[6] as shipment_id,
        case entity when 'customer' then customer_id when 'product' then product_id when 'salesorder' then order_id end
            as row_id,
        row_id is not null and (entity != 'salesorder' or line_item is not null) as has_key,
        case when regexp_full_match(order_date, '\d{4}-\d\d-\d\d') and order_date >= '0001'
            then try_cast(order_date as date) end as order_day,
        date_trunc('month', order_day)::date as order_month,
        try_cast(price::varchar as decimal(18, 4))::decimal(28, 4) as unit_price,
        try_cast(line_total::varchar as decimal(18, 4))::decimal(38, 4) as revenue
    from image_values
),
appended_rows as (
    select * from images where side = 'after' and row_id is not null
),
layer_tables(table_name, entity) as (
    values
        ('silver/customer', 'customer'), ('silver/product', 'product'), ('silver/salesorder', 'salesorder'),
        ('gold/dim_customer', 'customer'), ('gold/dim_product', 'product'), ('gold/fact_sales', 'salesorder')
),
lake_tables as (
    select 'bronze/all_events' as table_name union all select table_name from layer_tables
),
lake_rows as (
    select 'bronze/all_events' as table_name, null::bigint as row_id, arrived_at from records where is_subscribed
    union all
    select table_name, row_id, arrived_at from layer_tables join appended_rows using (entity)
),
keyed_records as (
    select * from images where side = if(is_delete, 'before', 'after')
),
changes as materialized (
    select * exclude (envelope, image),
        row_number() over of_row as change_no,
        lead(event_time) over of_row as next_time,
        coalesce(not lag(is_delete) over of_row, false) as existed
    from keyed_records
    where has_key and not is_copy
    window of_row as (partition by entity, row_id, line_item order by event_time, record_offset, partition_no)
),
live as (select * from changes where next_time is null and not is_delete),
live_customers as (select customer_id, first_name, last_name, email from live where entity = 'customer'),
live_products as (select product_id, product_name, category, price, unit_price from live where entity = 'product'),
live_lines as (
    select order_id, line_item, customer_id, product_id, quantity, order_date, line_total, event_time,
        order_day, order_month, revenue
    from live
    where entity = 'salesorder'
)
