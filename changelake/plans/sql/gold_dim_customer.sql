select customer_id as customerid, first_name as firstname, last_name as lastname, email as emailaddress
from appended_rows
where entity = 'customer'
