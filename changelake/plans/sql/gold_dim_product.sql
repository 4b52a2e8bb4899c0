select product_id as productid, product_name as name, category, price
from appended_rows
where entity = 'product'
