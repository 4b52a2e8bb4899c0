with sent as (
    select topic, entity, arrived_at, after, count(*) over (partition by topic) as images
    from envelopes
    where is_subscribed and not is_copy and after is not null
)
select topic, field.key as field_name, count(*) as present_count, count(*) filter (field.type = 'NULL') as null_count,
    images - count(*) as absent_count, min(arrived_at) as first_seen, max(arrived_at) as last_seen,
    case entity
        when 'customer' then field.key in ('customerid', 'firstname', 'lastname', 'emailaddress')
        when 'product' then field.key in ('productid', 'name', 'productname', 'category', 'price', 'listprice')
        when 'salesorder' then field.key in (
            'salesorderid', 'customerid', 'productid', 'lineitem', 'orderqty', 'orderdate', 'lineitemtotal'
        )
        else false
    end as is_mapped
from sent, json_each(after) as field
group by topic, entity, images, field.key
