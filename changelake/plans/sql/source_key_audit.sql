select entity, row_id, lineitem as line_item,
    case
        when not has_key then 'null_key'
        when count(distinct dumped_rows) > 1 then 'conflicting'
        when count(*) > 1 then 'repeated'
    end as problem,
    count(*) as row_count,
    count(distinct dumped_rows) as distinct_rows
from dumped_rows
where dump = 'src'
group by entity, row_id, lineitem, has_key
having problem is not null
