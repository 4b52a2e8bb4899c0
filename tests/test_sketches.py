"""Tests that sketch estimates match exact results within their documented error bounds."""

import math

from changelake.plans import sketches
from tests.support import collect_rows


def test_approx_distinct_buyers_are_within_tolerance_at_every_grain(spark, dataset):
    exact_rows = dataset.query(
        """select grain, case when grain != 'all' then date_trunc(grain, order_day)::date end,
            count(*), count(distinct customerid), count(distinct salesorderid)
        from dated_source_lines, unnest(['day', 'month', 'year', 'all']) as grains(grain)
        group by all"""
    )

    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.approx_distinct_buyers(spark, dataset.path))
    }

    assert len(estimates) == len(exact_rows)
    for grain, period_start, expected_line_count, *exact_counts in exact_rows:
        line_count, *approx_counts = estimates[grain, period_start]
        assert line_count == expected_line_count
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(approx_counts, exact_counts, strict=True)
        )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(900_000).selectExpr(
        "date '2024-01-30' + int(id % 3) as order_date",
        "id % 200000 as customer_id",
        "id as order_id",
    )

    daily_sketches_df = sketches.daily_buyer_sketches(sales_df)

    [overall] = (
        sketches.estimate_buyers_by_period(daily_sketches_df)
        .where("grain = 'all'")
        .collect()
    )
    assert abs(overall.approx_buyers / 200_000 - 1) < 0.03
    assert abs(overall.approx_orders / 900_000 - 1) < 0.03
    assert daily_sketches_df.where("length(orders) > 300000").isEmpty()


def test_estimates_zero_buyers_when_customer_ids_are_null(spark):
    sales_df = spark.sql(
        "select date '2024-01-30' as order_date, bigint(null) as customer_id, 0L as order_id"
    )

    estimates_df = sketches.estimate_buyers_by_period(
        sketches.daily_buyer_sketches(sales_df)
    )

    assert (
        collect_rows(estimates_df.select("approx_buyers", "approx_orders"))
        == [(0, 1)] * 4
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, dataset):
    exact_rows = dataset.query("""select entity, date_trunc('month', arrived_at)::date,
            list_sort(list(floor((epoch_us(arrived_at) - epoch_us(source_time)) / 1000)::bigint))
        from changes where source_time is not null group by all""")

    report = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.approx_delivery_lag(spark, dataset.path))
    }

    assert len(report) == len(exact_rows)
    for entity, month, lags in exact_rows:
        count, on_time_count, max_lag, *percentiles = report[entity, month]
        assert (count, on_time_count, max_lag) == (
            len(lags),
            sum(lag <= 100 for lag in lags),
            lags[-1],
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.005) * count) - 1
            max_rank = math.ceil((quantile + 0.005) * count)
            assert lags[max(min_rank, 0)] <= estimate <= lags[min(max_rank, count - 1)]


def test_reports_all_hot_keys_and_no_rare_keys(spark, dataset):
    exact_rows = dataset.query(
        """select entity, field_name, id, count(*), any_value(entity_rows)
        from (
            select entity, count(*) over (partition by entity) as entity_rows,
                customer_id as customerid, product_id as productid, order_id as salesorderid
            from appended_rows
        ) unpivot (id for field_name in (customerid, productid, salesorderid))
        group by all"""
    )
    exact_counts = {row[:3]: row[3:] for row in exact_rows}

    hot_keys = {
        row[:3]: row[3:]
        for row in collect_rows(sketches.approx_hot_keys(spark, dataset.path))
    }

    assert (
        set()
        < {
            key
            for key, (count, total_rows) in exact_counts.items()
            if count >= 0.01 * total_rows
        }
        <= hot_keys.keys()
    )
    for key, (estimate, entity_rows) in hot_keys.items():
        count, total_rows = exact_counts[key]
        assert entity_rows == total_rows
        assert count >= 0.008 * total_rows
        assert abs(estimate - count) <= 0.001 * total_rows
