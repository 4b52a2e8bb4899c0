with cells as (
    select 'src_customer' as table_name, *
    from (select columns(* exclude dump)::varchar from dumped_customers where dump = 'src')
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'src_product', *
    from (select columns(* exclude dump)::varchar from dumped_products where dump = 'src')
        unpivot include nulls (cell for column_name in (columns(*)))
    union all
    select 'src_salesorder', *
    from (select columns(* exclude dump)::varchar from dumped_lines where dump = 'src')
        unpivot include nulls (cell for column_name in (columns(*)))
),
kinds as (
    select table_name, column_name,
        column_name in ('firstname', 'lastname', 'emailaddress', 'productname', 'category', 'orderdate') as is_text
    from (
        values
            ('src_customer', 'customerid firstname lastname emailaddress'),
            ('src_product', 'productid productname category listprice'),
            ('src_salesorder', 'salesorderid orderdate customerid lineitem productid orderqty lineitemtotal')
    ) as tables(table_name, names), unnest(string_split(names, ' ')) as listed(column_name)
)
select table_name, column_name, count(cells.column_name) as row_count, row_count - count(cell) as null_count,
    count(distinct if(not is_text and cell = '-0.0', '0.0', cell)) as distinct_count,
    min(if(is_text, null, cell)::double) as min_value,
    max(if(is_text, null, cell)::double) as max_value,
    if(is_text, count(*) filter (trim(cell, ' ') = ''), null) as blank_count,
    if(is_text, max(length(cell)), null)::int as max_length
from kinds left join cells using (table_name, column_name)
group by table_name, column_name, is_text
