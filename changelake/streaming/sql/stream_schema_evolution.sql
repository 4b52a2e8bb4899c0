select partition_no, record_offset, field.key as column_name, customer_id, field.value ->> '$' as column_value
from changes, json_each(after) as field
where entity = 'customer' and not is_delete and field.type != 'NULL'
    and field.key not in ('customerid', 'firstname', 'lastname', 'emailaddress')
