select customer_id, row_number() over (partition by customer_id order by change_no) as version_no,
    first_name, last_name, email, event_time as valid_from, next_time as valid_to, next_time is null as is_current
from changes
where entity = 'customer' and not is_delete
