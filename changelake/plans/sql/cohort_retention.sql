with active as (
    select distinct customerid, date_trunc('month', order_day)::date as month
    from dated_source_lines
    where customerid is not null
),
cohorts as (
    select customerid, min(month) as cohort_month, count(*) over (partition by min(month)) as cohort_size
    from active
    group by customerid
)
select cohort_month, date_diff('month', cohort_month, month)::int as months_since, count(*) as active_customers,
    cohort_size, count(*) / cohort_size as retention
from active join cohorts using (customerid)
group by cohort_month, month, cohort_size
