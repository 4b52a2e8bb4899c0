with recursive upserts as (
    select customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as address
    from changes
    where entity = 'customer' and not is_delete
),
uses as materialized (select distinct * from upserts where address like '%@%' and address not like '%.invalid'),
reached(customer_id, other) as (
    select customer_id, customer_id from upserts
    union
    select reached.customer_id, theirs.customer_id
    from reached join uses as mine on mine.customer_id = other join uses as theirs using (address)
)
select customer_id, min(other) as group_id, count(*) as group_size,
    customer_id in (select customer_id from live_customers) as is_live
from reached
group by customer_id
