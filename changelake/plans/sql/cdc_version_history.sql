select order_id, line_item, row_number() over (partition by order_id, line_item order by change_no) as version_no,
    customer_id, product_id, quantity, order_date, line_total,
    event_time as valid_from, next_time as valid_to, next_time is null as is_current
from changes
where entity = 'salesorder' and not is_delete
