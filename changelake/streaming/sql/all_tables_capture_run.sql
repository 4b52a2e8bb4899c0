select 'shop.public.' || table_name as topic, column_names[column_no] as column_name,
    count(texts[column_no]) as value_count, count(is_good) as bronze_rows,
    count(integers[id_no]) as silver_rows, count(integers[id_no]) as gold_rows
from (
    select *, unnest(range(1, width + 1)) as column_no,
        case when table_name in ('customer', 'product', 'salesorder')
            then list_position(column_names, table_name || 'id') end as id_no
    from csv_headers
) left join (select * from csv_rows where is_good) using (file_name)
group by 1, 2
