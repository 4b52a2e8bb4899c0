"""Forecasts daily units per category from the shop-wide trend, seasonal factor and day-of-week factors.

A single category's daily sales are too noisy to estimate these, so they are fitted on the sum of all categories::

    forecast(category, day) = mean(category) * trend(day) / mean(shop) * seasonal_factor * weekday_factor(day)

The seasonal factor is the ratio of sales to trend over the last eight weeks. Daily units are clipped at the
shop-wide 99th percentile first, so that a single bulk order is not mistaken for growth.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
)

from changelake.frames import union_all
from changelake.functions.values import total
from changelake.jobs import job
from changelake.plans.star import live_products, get_live_sales, aggregate_product_sales
from changelake.scratch import materialize
from changelake.sources.datasets import read_log

_DAYS_PER_WEEK = 7
_RECENT_DAYS = 8 * _DAYS_PER_WEEK
_CLIP_PERCENTILE = 0.99


def _clip_units(daily_sales: DataFrame, max_units: float) -> DataFrame:
    return daily_sales.withColumn(
        "usual_units", greatest(least("units", lit(max_units)), lit(-max_units))
    )


def _demand_index(daily_totals: DataFrame, training_days: int) -> Column:
    """Return the expected demand on ``day_no`` as a multiple of the shop-wide mean over the training period."""
    units = col("usual_units")
    day_no = col("day_no")
    regression = daily_totals.agg(
        avg(units), regr_slope(units, day_no), regr_intercept(units, day_no)
    )
    mean, slope, intercept = regression.first()
    if mean <= 0 or training_days < _DAYS_PER_WEEK:
        return lit(1.0)
    trend = greatest(intercept + slope * day_no, lit(0.0))
    weekday = day_no % _DAYS_PER_WEEK
    ratio_to_trend = coalesce(try_divide(F.sum(units), F.sum(trend)), lit(1.0))
    weekday_factors = dict(daily_totals.groupBy(weekday).agg(ratio_to_trend).collect())
    [seasonal_factor] = (
        daily_totals.where(day_no >= training_days - _RECENT_DAYS)
        .agg(ratio_to_trend)
        .first()
    )
    return (
        trend
        / mean
        * seasonal_factor
        * get(lit([weekday_factors[day] for day in range(_DAYS_PER_WEEK)]), weekday)
    )


def forecast_demand(
    sales: DataFrame,
    products: DataFrame,
    train_from: date,
    forecast_from: date,
    days: int,
) -> DataFrame:
    """Forecast ``days`` days for each category in the training data, alongside its baseline mean and actual units.

    The training period runs from ``train_from`` (inclusive) to ``forecast_from`` (exclusive).
    """
    training_days = (forecast_from - train_from).days
    day_no = datediff("order_date", lit(train_from)).alias("day_no")
    sales_in_range = sales.where(
        col("order_date").between(train_from, forecast_from + timedelta(days - 1))
    )
    product_sales = aggregate_product_sales(
        sales_in_range, products.where("category is not null"), day_no, how="inner"
    )
    daily_sales = materialize(
        product_sales.groupBy("category", "day_no").agg(total("units").alias("units"))
    )

    training_sales = daily_sales.where(col("day_no") < training_days)
    calendar = sales.sparkSession.range(training_days).toDF("day_no")
    daily_totals = materialize(
        union_all([calendar, training_sales])
        .groupBy("day_no")
        .agg(total("units").alias("units"))
    )
    [max_units] = daily_totals.agg(percentile(F.abs("units"), _CLIP_PERCENTILE)).first()

    category_means = (
        _clip_units(training_sales, max_units)
        .groupBy("category")
        .agg(
            (F.sum("units") / training_days).alias("baseline_units"),
            (F.sum("usual_units") / training_days).alias("usual"),
        )
    )
    horizon = category_means.withColumn(
        "day_no", explode(sequence(lit(training_days), lit(training_days + days - 1)))
    )
    forecast = col("usual") * _demand_index(
        _clip_units(daily_totals, max_units), training_days
    )
    return horizon.join(daily_sales, ["category", "day_no"], "left").select(
        "category",
        date_add(lit(train_from), "day_no").alias("forecast_date"),
        coalesce("units", lit(0)).alias("actual_units"),
        "baseline_units",
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )


@job
def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2023, 7, 1),
    forecast_from: date = date(2024, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each category's daily units for four weeks and compare them with actual sales."""
    records = read_log(spark, data_dir)
    return forecast_demand(
        get_live_sales(records), live_products(records), train_from, forecast_from, days
    )
