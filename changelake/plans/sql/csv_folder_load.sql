select table_name, file_name, array_to_string(column_names, ',') as column_names,
    count(*) filter (is_good) as row_count,
    count(*) filter (not is_good) as bad_records
from (select * from csv_headers order by file_name limit 3) left join csv_rows using (file_name)
group by all
