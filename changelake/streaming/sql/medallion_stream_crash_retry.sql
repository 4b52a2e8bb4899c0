select table_name, row_id, count(*) as row_count
from lake_rows
group by table_name, row_id
