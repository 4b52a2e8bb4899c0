select distinct signup.customer_id, signup.event_time as signup_at, line.order_id, line.line_item,
    line.event_time as ordered_at, (epoch_us(ordered_at) - epoch_us(signup_at)) // 1000 as wait_ms
from changes as signup join changes as line using (customer_id)
where signup.entity = 'customer' and signup.op = 'c' and line.entity = 'salesorder' and line.op = 'c'
    and line.event_time between signup.event_time and signup.event_time + interval 24 hours
