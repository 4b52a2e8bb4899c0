-- Every distinct record of an entity, with the reason for rejecting it, if any.
verdicts as (
    select *,
        case
            when record_value is null then null
            when envelope is null then 'malformed'
            when image is null then 'no_image'
            when not has_key then 'bad_key'
            when not is_delete and bad_values != '' then 'bad_value'
        end as reason,
        case reason when 'bad_key' then bad_keys when 'bad_value' then bad_values end as bad_fields
    from (
        select *,
            concat_ws(',',
                if(entity = 'salesorder' and line_item is null, 'lineitem', null),
                if(row_id is null, entity || 'id', null)
            ) as bad_keys,
            case entity
                when 'product' then
                    if(price is null and coalesce(image ->> 'price', image ->> 'listprice') is not null, 'price', '')
                when 'salesorder' then concat_ws(',',
                    if(customer_id is null and (image ->> 'customerid') is not null, 'customerid', null),
                    if(line_total is null and (image ->> 'lineitemtotal') is not null, 'lineitemtotal', null),
                    if(order_day is null and order_date is not null, 'orderdate', null),
                    if(quantity is null and (image ->> 'orderqty') is not null, 'orderqty', null),
                    if(product_id is null and (image ->> 'productid') is not null, 'productid', null)
                )
            end as bad_values
        from keyed_records
        where entity is not null and not is_copy
    )
)
