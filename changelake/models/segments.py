"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from changelake.frames import create_small_dataframe
from changelake.jobs import job
from changelake.plans.customers import REPORT_DATE, summarize_purchases
from changelake.plans.star import get_live_sales
from changelake.scratch import materialize
from changelake.sinks.lake import Lake
from changelake.sinks.tables import Table
from changelake.sources.datasets import read_log

RFM_COLUMNS = ("recency_days", "order_count", "revenue")

_MODEL_DDL = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def _log_features() -> list[Column]:
    """Log-transform the RFM features so that a few very large customers do not dominate."""
    return [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(_log_features(), means, stddevs)
    ]


@dataclass(frozen=True)
class SegmentationModel:
    """Scaling parameters for :data:`RFM_COLUMNS` and the cluster centroids, in ascending order of revenue."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int = 5) -> SegmentationModel:
        log_features = _log_features()
        customer_count, means, stddevs = customers.agg(
            count("*"),
            array(*map(avg, log_features)),
            array(*map(stddev_pop, log_features)),
        ).first()
        if not customer_count:
            zeros = [0.0] * len(RFM_COLUMNS)
            return cls(zeros, zeros, [zeros])
        features = customers.select(
            array_to_vector(array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        centroids = (
            KMeans(k=num_segments, maxIter=100, tol=1e-2, seed=0)
            .fit(features)
            .clusterCenters()
        )
        return cls(
            means,
            stddevs,
            sorted(
                (centroid.tolist() for centroid in centroids),
                key=lambda centroid: centroid[::-1],
            ),
        )

    @classmethod
    def load(cls, table: Table) -> SegmentationModel:
        return cls(*table.read().first())

    def save(self, table: Table) -> None:
        table.replace(
            create_small_dataframe(
                table.spark, [(self.means, self.deviations, self.centres)], _MODEL_DDL
            )
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        features = [col("_point")[i] for i in range(len(RFM_COLUMNS))]
        distances = array(
            *[
                sum((x - c) ** 2 for x, c in zip(features, centroid))
                for centroid in self.centres
            ]
        )
        with_features = customers.withColumn(
            "_point", array(*_standardize_features(self.means, self.deviations))
        )
        nearest_index = array_position(distances, array_min(distances)).cast("int") - 1
        return with_features.withColumn("segment", nearest_index).drop("_point")


@job
def customer_segments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Fit and save a five-segment model, then assign a segment to every customer with a purchase."""
    dated_sales = get_live_sales(read_log(spark, data_dir)).where(
        "order_date is not null"
    )
    customers = materialize(
        summarize_purchases(dated_sales, today).select("customer_id", *RFM_COLUMNS)
    )
    model = SegmentationModel.fit(customers)
    model.save(Lake.at(spark, lake_dir).table("models/customer_segments"))
    return model.assign(customers)
