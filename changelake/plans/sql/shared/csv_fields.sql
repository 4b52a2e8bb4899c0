-- The archived CSV exports, split into fields. A header is treated as a record without a number.
csv_lines as (
    select *,
        regexp_full_match(text || ',', '(("([^"]|"")*"([^,"][^,]*)?|[^,"][^,]*|),)*') as is_closed,
        list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
            lambda field: if(field like '"%', replace(field[2:-2], '""', '"'), field)
        ) as fields
    from (
        select file_name, null as record_no, header_text as text from csv_files
        union all
        select file_name, record_no, record_text from csv_records where record_text != ''
    )
    where file_name like '%.csv'
),
csv_headers as (
    select file_name, len(fields) as width, names[1] as table_name, names[2:] as column_names
    from (
        select *, list_transform(
            list_prepend(file_name[:-5], fields),
            lambda name: coalesce(
                nullif(trim(regexp_replace(translate(lower(name), ' -.', '___'), '[^\pL\pN_]', '', 'g'), '_'), ''),
                'table'
            )
        ) as names
        from csv_lines
        where record_no is null
    )
),
csv_rows as (
    select file_name,
        is_closed and len(fields) <= width as is_good,
        list_transform(
            fields, lambda field: if(field in ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), null, field)
        ) as texts,
        list_transform(
            fields, lambda field: try_cast(regexp_extract(field, '^ *([+-]?\d+)(\.\d*)? *$', 1) as bigint)
        ) as integers
    from csv_lines join csv_headers using (file_name)
    where record_no is not null
)
