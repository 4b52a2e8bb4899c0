"""Builds an hourly traffic baseline per topic and detects outages, surges, bulk updates and mass deletes.

After the first aggregation there is one row per topic and hour, so the size of every window partition
is bounded by the time range rather than by the record volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    log10,
    nullif,
    percentile_approx,
    pmod,
    row_number,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from changelake.frames import union_all
from changelake.functions.times import HOUR, floor_div, to_micros, period_no, utc_month
from changelake.jobs import job
from changelake.operators.calendar import fill_gaps
from changelake.operators.traffic import aggregate_hourly_traffic
from changelake.records import filter_by_subscription
from changelake.scratch import materialize
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log

# An hour is flagged when it is this many standard deviations above its expected count.
ANOMALY_THRESHOLD = 6.0

# A run of consecutive empty hours is an outage when its probability is below this threshold.
OUTAGE_P_VALUE = 1e-6

# A longer gap indicates a dormant topic or an outlier timestamp, so it is excluded from the baseline.
DORMANT_HOURS = 31 * 24

_MEASURES = ("record_count", "updates", "deletes")
_HOURS_PER_DAY = 24
_BASELINE_PERCENTILE = 0.99


def _hour_start(hour_no: Column) -> Column:
    return timestamp_micros(hour_no * to_micros(HOUR))


def _is_missing_timestamp() -> Column:
    """Check for a missing timestamp, which brokers report as the Unix epoch or just before it."""
    return period_no("window_start", HOUR) <= 0


def usual_traffic(traffic: DataFrame) -> DataFrame:
    """Compute each measure's hourly expected value and variance while a topic is active, including empty hours.

    The expected value is the monthly mean multiplied by the topic's hour-of-day
    and day-of-week factors. Counts are clipped at their 99th percentile first, so that the
    bursts being detected do not inflate the baseline. ``silence_chance`` is the probability that the
    topic has no records at that hour of the day.
    """
    timestamped = traffic.where(~_is_missing_timestamp()).withColumn(
        "hour_no", period_no("window_start", HOUR)
    )
    hours = fill_gaps(timestamped, "topic", "hour_no", _MEASURES, DORMANT_HOURS)
    hour_no = col("hour_no")
    topic_window = Window.partitionBy("topic")
    month_window = Window.partitionBy("topic", utc_month(_hour_start(hour_no)))
    hour_window = Window.partitionBy("topic", pmod(hour_no, lit(_HOURS_PER_DAY)))
    weekday_window = Window.partitionBy(
        "topic", pmod(floor_div(hour_no, _HOURS_PER_DAY), lit(7))
    )

    def clip_outliers(name: str) -> Column:
        upper_bound = percentile_approx(
            nullif(col(name), lit(0)), _BASELINE_PERCENTILE
        ).over(topic_window)
        return least(name, upper_bound)

    def estimate_mean(name: str) -> Column:
        mean = avg(f"clipped_{name}")
        seasonality = try_divide(
            mean.over(hour_window) * mean.over(weekday_window),
            mean.over(topic_window) ** 2,
        )
        return mean.over(month_window) * coalesce(seasonality, lit(1.0))

    def estimate_variance(name: str) -> Column:
        """Estimate the variance with a fitted overdispersion factor, since changes arrive grouped in transactions."""
        expected = col(f"expected_{name}")
        squared_errors = F.sum((col(f"clipped_{name}") - expected) ** 2).over(
            topic_window
        )
        dispersion = greatest(
            try_divide(squared_errors, F.sum(expected).over(topic_window)), lit(1.0)
        )
        return dispersion * (expected + dispersion)

    for prefix, build_column in (
        ("clipped", clip_outliers),
        ("expected", estimate_mean),
        ("variance", estimate_variance),
    ):
        hours = hours.withColumns(
            {f"{prefix}_{name}": build_column(name) for name in _MEASURES}
        )
    empty_hour_count = count_if(col("record_count") == 0).over(hour_window)
    hours = hours.withColumn(
        "silence_chance", (empty_hour_count + 1) / (count("*").over(hour_window) + 2)
    )
    return hours.drop(*[f"clipped_{name}" for name in _MEASURES])


def _group_into_episodes(hours: DataFrame, score: Column) -> DataFrame:
    """Group consecutive hours with the same ``finding`` into episodes (gaps and islands)."""
    run_id = col("hour_no") - row_number().over(
        Window.partitionBy("topic", "finding").orderBy("hour_no")
    )
    return (
        hours.withColumn("run", run_id)
        .groupBy("topic", "finding", "run")
        .agg(
            _hour_start(F.min("hour_no")).alias("window_start"),
            _hour_start(F.max("hour_no") + 1).alias("window_end"),
            *[
                F.sum(column).alias(column)
                for name in _MEASURES
                for column in (name, f"expected_{name}")
            ],
            score.alias("score"),
        )
        .drop("run")
    )


def find_anomalies(baseline: DataFrame) -> DataFrame:
    """Return episodes of anomalous traffic with their observed and expected counts.

    In a ``mass_delete`` or ``bulk_update``, that operation far exceeds its expected count and accounts for
    most of the hour's excess; any other large excess is a ``surge``. For these, ``score`` is the peak
    z-score. For an ``outage``, it is the negative log10 of the outage's probability. A ``dormant``
    period has no counts or score.
    """

    def compute_residual(name: str) -> Column:
        return col(name) - col(f"expected_{name}")

    def detect_burst(label: str, name: str) -> Column:
        z_score = compute_residual(name) / sqrt(f"variance_{name}")
        is_burst = (z_score >= ANOMALY_THRESHOLD) & (
            2 * compute_residual(name) > compute_residual("record_count")
        )
        return when(
            is_burst, struct(lit(label).alias("finding"), z_score.alias("deviations"))
        )

    burst = coalesce(
        detect_burst("mass_delete", "deletes"),
        detect_burst("bulk_update", "updates"),
        detect_burst("surge", "record_count"),
    )
    bursts = (
        baseline.withColumn("burst", burst)
        .where("burst is not null")
        .select("*", "burst.*")
    )
    empty_hours = baseline.where("record_count = 0").withColumn(
        "finding", lit("outage")
    )
    outages = _group_into_episodes(empty_hours, -F.sum(log10("silence_chance"))).where(
        col("score") >= -math.log10(OUTAGE_P_VALUE)
    )
    return union_all(
        [
            _group_into_episodes(bursts, F.max("deviations")),
            outages,
            _find_dormant_periods(baseline),
        ]
    )


def _find_dormant_periods(baseline: DataFrame) -> DataFrame:
    gaps = baseline.withColumn(
        "next", lead("hour_no").over(Window.partitionBy("topic").orderBy("hour_no"))
    )
    return gaps.where("next > hour_no + 1").select(
        "topic",
        lit("dormant").alias("finding"),
        _hour_start(col("hour_no") + 1).alias("window_start"),
        _hour_start(col("next")).alias("window_end"),
    )


def count_missing_timestamps(traffic: DataFrame) -> DataFrame:
    """Count records with missing timestamps, returning one ``unstamped`` finding per affected topic."""
    return (
        traffic.where(_is_missing_timestamp())
        .groupBy("topic", lit("unstamped").alias("finding"))
        .agg(
            F.min("window_start").alias("window_start"),
            _hour_start(lit(1)).alias("window_end"),
            *[F.sum(name).alias(name) for name in _MEASURES],
        )
    )


@job
def change_volume_anomalies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Save each topic's hourly traffic baseline and return the episodes that deviate from it."""
    traffic = materialize(
        aggregate_hourly_traffic(filter_by_subscription(read_log(spark, data_dir)))
    )
    baseline = (
        Lake.at(spark, lake_dir)
        .table("models/usual_traffic")
        .replace(usual_traffic(traffic))
    )
    return union_all([find_anomalies(baseline), count_missing_timestamps(traffic)])
