select partition_no, record_offset, order_id, line_item, customer_id, product_id, quantity, order_date,
    count(*) over (partition by record_value) as deliveries
from appended_rows
where entity = 'salesorder'
qualify row_number() over (partition by record_value order by arrived_at, record_offset, partition_no) = 1
