select integers[1] as order_id, integers[3] as customer_id, integers[5] as product_id,
    try_cast(integers[6] as int) as quantity, texts[2] as order_date
from csv_rows
where file_name = 'salesorder.csv' and is_good and order_id is not null
