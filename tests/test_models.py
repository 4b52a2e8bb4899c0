"""Tests that evaluate the models on held-out data against simple baselines."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changelake.frames import create_small_dataframe
from changelake.functions.times import utc
from changelake.models.anomalies import (
    change_volume_anomalies,
    find_anomalies,
    count_missing_timestamps,
    usual_traffic,
)
from changelake.models.forecast import category_demand_forecast, forecast_demand
from changelake.models.recommendations import (
    PRIOR_PURCHASES,
    Recommender,
    product_recommendations,
)
from changelake.models.repeat_purchase import repeat_purchase_model, train_and_score
from changelake.models.segments import SegmentationModel, customer_segments
from changelake.plans.star import get_live_sales
from changelake.sources.datasets import read_log
from tests.support import assert_same_rows, at, collect_rows

PURCHASES_QUERY = """select distinct customer_id, product_id, category, order_day < '2024-10-01'
    from live_lines join live_products using (product_id)
    where customer_id is not null and order_day is not null"""


def test_segments_are_compact_and_saved_model_reproduces_assignments(spark, shop, lake):
    customers_df = customer_segments(spark, shop.path, lake.root)

    expected = shop.query(
        """select customer_id, date '2024-12-31' - max(order_day), count(distinct order_id), coalesce(sum(revenue), 0)
        from live_lines where customer_id is not null and order_day is not null group by all"""
    )
    assert_same_rows(customers_df.drop("segment"), expected)
    saved_model = SegmentationModel.load(lake.table("models/customer_segments"))
    assert_same_rows(saved_model.assign(customers_df.drop("segment")), customers_df)

    customer_matrix = np.array(collect_rows(customers_df), float)
    features, segments = np.log1p(
        np.maximum(customer_matrix[:, 1:4], 0)
    ), customer_matrix[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_recommendations_match_brute_force_scoring(spark, dataset, lake):
    training_rows = [row[:3] for row in dataset.query(PURCHASES_QUERY) if row[3]]
    purchased_pairs = {(customer, product) for customer, product, _ in training_rows}
    buyer_counts = Counter(
        (product, category) for _, product, category in training_rows
    )
    customer_category_counts = Counter(
        (customer, category) for customer, _, category in training_rows
    )
    category_counts = Counter(category for *_, category in training_rows)

    recommendations = sorted(
        collect_rows(product_recommendations(spark, dataset.path, lake.root))
    )

    assert_same_rows(Recommender.load(lake).recommend(), recommendations)
    for customer in {customer for customer, _ in purchased_pairs}:
        expected_scores = {
            product: count
            * (
                customer_category_counts[customer, category] / category_counts[category]
                + PRIOR_PURCHASES / len(training_rows)
            )
            for (product, category), count in buyer_counts.items()
            if (customer, product) not in purchased_pairs
        }
        customer_recs = [row[1:] for row in recommendations if row[0] == customer]
        assert [rank for rank, *_ in customer_recs] == list(
            range(1, min(10, len(expected_scores)) + 1)
        )
        assert [score for *_, score in customer_recs] == pytest.approx(
            [expected_scores[product] for _, product, _ in customer_recs]
        )
        assert [score for *_, score in customer_recs] == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:10]
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_shop):
    training_purchases = defaultdict(set)
    holdout_pairs = set()
    buyer_counts = Counter()
    for customer, product, _, is_training in large_shop.query(PURCHASES_QUERY):
        if is_training:
            training_purchases[customer].add(product)
            buyer_counts[product] += 1
        else:
            holdout_pairs.add((customer, product))
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer, purchased_products in training_purchases.items()
        for product in islice(
            (product for product in best_sellers if product not in purchased_products),
            10,
        )
    }

    recommended_pairs = set(
        collect_rows(
            product_recommendations(spark, large_shop.path).select(
                "customer_id", "product_id"
            )
        )
    )

    assert len(recommended_pairs) == len(baseline_pairs)
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


@pytest.mark.parametrize(
    ("data", "allowed_error"), [("shop", 1.25), ("large_shop", 0.9)]
)
def test_forecast_error_relative_to_mean_baseline(request, spark, data, allowed_error):
    dataset = request.getfixturevalue(data)
    daily_sales = dataset.query(
        """select category, order_day, coalesce(sum(quantity), 0)::bigint
        from live_lines join live_products using (product_id)
        where category is not null and order_day >= '2023-07-01' group by all"""
    )
    daily_units = Counter({row[:2]: row[2] for row in daily_sales})
    training_totals = Counter()
    for category, day, quantity in daily_sales:
        if day < date(2024, 12, 4):
            training_totals[category] += quantity

    rows = collect_rows(category_demand_forecast(spark, dataset.path))

    forecast_days = [date(2024, 12, day) for day in range(4, 32)]
    expected = [
        (category, day, daily_units[category, day], training_totals[category] / 522)
        for category in training_totals
        for day in forecast_days
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() <= allowed_error * (
        (baseline - actual) ** 2
    ).sum()


@pytest.mark.parametrize("bulk_orders", [[], [(278, 50_000)]])
def test_forecast_learns_trend_and_seasonality_without_data_leakage(spark, bulk_orders):
    def compute_demand(day):
        return (100 + day) * (2 if day % 7 == 5 else 1)

    daily_units = [
        (day, compute_demand(day) if day < 280 else 10**6) for day in range(287)
    ] + bulk_orders
    sales_df = create_small_dataframe(
        spark, daily_units, "day int, quantity int"
    ).selectExpr(
        "1L as product_id",
        "date '2024-01-01' + day as order_date",
        "quantity",
        "0 as revenue",
    )
    products_df = create_small_dataframe(
        spark, [(1, "Kites")], "product_id bigint, category string"
    )

    forecast_df = forecast_demand(
        sales_df, products_df, date(2024, 1, 1), date(2024, 10, 7), days=7
    )

    assert [row[-1] for row in sorted(collect_rows(forecast_df))] == pytest.approx(
        list(map(compute_demand, range(280, 287))), rel=0.02
    )


def test_repeat_buyers_rank_higher_without_data_leakage(spark, shop, lake):
    scored_df = repeat_purchase_model(spark, shop.path, lake.root)

    expected = shop.query(
        """select customer_id, count(distinct order_id) filter (age > 0), min(age) filter (age > 0),
            bool_or(age between -89 and 0)
        from (select *, date '2024-10-01' - order_day as age from live_lines where customer_id is not null)
        group by all having max(age) > 0"""
    )
    rows = collect_rows(scored_df)
    assert_same_rows([row[:4] for row in rows], expected)
    positive_scores, negative_scores = (
        np.array([row[4] for row in rows if row[3] == label]) for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    [evaluation] = lake.table("models/repeat_purchase/evaluations").read().collect()
    assert auc >= 0.65
    assert evaluation.area_under_roc == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(evaluation.model_path).numFeatures == 4

    pre_cutoff_sales_df = get_live_sales(read_log(spark, shop.path)).where(
        col("order_date") < date(2024, 10, 1)
    )
    pre_cutoff_predictions = collect_rows(
        train_and_score(pre_cutoff_sales_df, lake, date(2024, 7, 1), date(2024, 10, 1))
    )
    assert {row[0]: row[4] for row in pre_cutoff_predictions} == pytest.approx(
        {row[0]: row[4] for row in rows}
    )


def test_scoring_works_in_session_with_observed_metrics(spark, small_shop):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()

    probabilities = collect_rows(
        repeat_purchase_model(session, small_shop.path).select("probability")
    )

    assert probabilities and all(
        0 < probability < 1 for (probability,) in probabilities
    )


def test_detects_injected_anomalies_despite_noise_and_outlier_timestamps(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(24 * 90)
    hourly_rate = 60 + 40 * np.sin(hours * 2 * np.pi / 24)
    inserts, updates, deletes = (
        rng.poisson(hourly_rate * share) for share in (0.6, 0.3, 0.1)
    )
    deletes[500] += 400
    updates[900:902] += 400
    inserts[1300] += 400
    for counts in (inserts, updates, deletes):
        counts[1700:1706] = 0
    hourly_counts = np.column_stack(
        [hours, inserts + updates + deletes, updates, deletes]
    ).tolist()
    rows = [
        ("orders", at(60 * hour), total, *op_counts)
        for hour, total, *op_counts in hourly_counts
        if total
    ]
    schema = "topic string, window_start timestamp, record_count bigint, updates bigint, deletes bigint"
    outlier_rows = [
        ("orders", utc("1970-01-01"), 2, 0, 0),
        ("orders", at(-60 * 100_000), 1, 0, 0),
    ]
    traffic_df = create_small_dataframe(spark, rows + outlier_rows, schema)

    anomalies_df = find_anomalies(usual_traffic(traffic_df))

    injected_anomalies = [
        ("mass_delete", 500, 501),
        ("bulk_update", 900, 902),
        ("surge", 1300, 1301),
        ("outage", 1700, 1706),
    ]
    injected_anomalies.append(("dormant", -99_999, 0))
    expected = [
        (finding, at(60 * start), at(60 * end))
        for finding, start, end in injected_anomalies
    ]
    assert_same_rows(
        anomalies_df.select("finding", "window_start", "window_end"), expected
    )
    assert collect_rows(
        count_missing_timestamps(traffic_df).select("topic", "record_count")
    ) == [("orders", 2)]


def test_long_traffic_gaps_are_outages_only_during_daytime(spark, large_shop):
    daytime_gaps = large_shop.query(
        """select hour + interval 1 hour as paused, lead(hour) over (order by hour) as resumed
        from (select distinct date_trunc('hour', arrived_at) as hour from records where entity = 'salesorder')
        qualify len([h for h in range(paused, resumed, interval 1 hour) if hour(h) between 8 and 21]) >= 5"""
    )

    outages_df = change_volume_anomalies(spark, large_shop.path).where(
        "finding = 'outage' and topic like '%salesorder'"
    )

    assert_same_rows(outages_df.select("window_start", "window_end"), daytime_gaps)
