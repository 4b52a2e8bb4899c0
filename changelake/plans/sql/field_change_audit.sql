with fields as (
    select entity, partition_no, record_offset, row_id, line_item, event_time, change_no, existed,
        unnest(['firstname', 'lastname', 'emailaddress', 'name', 'category', 'customerid', 'productid', 'orderqty',
            'orderdate', 'price', 'lineitemtotal']) as field_name,
        unnest([first_name, last_name, email, product_name, category, customer_id::varchar, product_id::varchar,
            quantity::varchar, order_date, null, null]) as new_text,
        unnest([null, null, null, null, null, null, null, null, null, price, line_total]) as new_amount
    from changes
    where not is_delete
)
select entity, partition_no, record_offset, field_name, row_id, line_item, event_time as changed_at,
    lag(new_text) over of_field as old_text, new_text, lag(new_amount) over of_field as old_amount, new_amount
from fields
window of_field as (partition by entity, row_id, line_item, field_name order by change_no)
qualify existed and (old_text is distinct from new_text or old_amount is distinct from new_amount)
