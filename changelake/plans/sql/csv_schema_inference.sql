select file_name, column_no::int as column_no, table_name, column_names[column_no] as column_name,
    case
        when count(field) = 0 then 'string'
        when count(field) = count(*) filter (integers[column_no] is not null and field not like '%.%') then 'bigint'
        when count(field) = count(*) filter (
            regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(field as double))
        ) then 'double'
        else 'string'
    end as data_type,
    count(*) filter (is_good and field is null) as missing_count
from (
    select *, texts[column_no] as field
    from (select *, unnest(range(1, width + 1)) as column_no from csv_headers)
    left join (select * from csv_rows where is_good) using (file_name)
)
group by 1, 2, 3, 4
