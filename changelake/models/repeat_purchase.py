"""Predict repeat purchases with logistic regression on each customer's purchase history."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from changelake.frames import create_small_dataframe
from changelake.jobs import job
from changelake.plans.star import get_live_sales
from changelake.scratch import materialize
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log

HORIZON_DAYS = 90

_FEATURE_COLUMNS = ("order_count", "recent_orders", "recency_days", "tenure_days")
_MODEL_DIR = "models/repeat_purchase"
_EVALUATION_DDL = (
    "model_path string, trained_at date, scored_at date, area_under_roc double"
)

log = logging.getLogger(__name__)


def build_purchase_features(sales: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build pre-cutoff features and the ``bought_again`` label per cutoff and customer with a prior order."""
    order_lines = sales.select("customer_id", "order_id", "order_date").dropna()
    lines_by_cutoff = order_lines.withColumn(
        "cutoff", explode(array_distinct(lit(cutoffs)))
    )
    lines_by_cutoff = lines_by_cutoff.withColumn(
        "age", datediff("cutoff", "order_date")
    )
    days_before_cutoff = when(col("age") > 0, col("age"))
    orders = (
        lines_by_cutoff.where(col("age") > -HORIZON_DAYS)
        .groupBy("cutoff", "customer_id", "order_id")
        .agg(
            F.min(days_before_cutoff).alias("age"),
            bool_or(days_before_cutoff.isNull()).alias("is_later"),
        )
    )
    features = orders.groupBy("cutoff", "customer_id").agg(
        count("age").alias("order_count"),
        count_if(col("age") <= HORIZON_DAYS).alias("recent_orders"),
        F.min("age").alias("recency_days"),
        F.max("age").alias("tenure_days"),
        bool_or("is_later").alias("bought_again"),
    )
    return features.where("order_count > 0")


def train_and_score(
    sales: DataFrame, lake: Lake, trained_at: date, scored_at: date
) -> DataFrame:
    """Train at one cutoff and predict each customer's repeat purchase ``probability`` at a later one.

    Each model is saved in its own directory under ``models/repeat_purchase``, and its ROC AUC is
    appended to the ``evaluations`` table there. If the training set is empty, no model is fitted
    and every probability is 0.5.
    """
    features = materialize(
        build_purchase_features(sales, [trained_at, scored_at])
    ).withColumns(
        {
            "features": array_to_vector(array(*map(log1p, _FEATURE_COLUMNS))),
            "label": col("bought_again").cast("double"),
        }
    )
    training_set, scoring_set = (
        features.where(col("cutoff") == cutoff) for cutoff in (trained_at, scored_at)
    )
    if training_set.isEmpty():
        predictions = scoring_set.withColumn("probability", lit(0.5))
    else:
        model_path = lake.path(f"{_MODEL_DIR}/{trained_at}-{uuid.uuid4().hex}")
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
            training_set
        ).save(model_path)
        # Reload because a freshly fitted model references the session, which Spark cannot always serialise for tasks.
        model = LogisticRegressionModel.load(model_path)
        predictions = model.transform(scoring_set).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
        log.info("Area under the ROC curve at %s: %.3f", scored_at, auc)
        evaluation = create_small_dataframe(
            lake.spark, [(model_path, trained_at, scored_at, auc)], _EVALUATION_DDL
        )
        lake.table(f"{_MODEL_DIR}/evaluations").append(evaluation)
    return predictions.select(
        "customer_id", "order_count", "recency_days", "bought_again", "probability"
    )


@job
def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    trained_at: date = date(2024, 7, 1),
    scored_at: date = date(2024, 10, 1),
) -> DataFrame:
    """Train a 90-day repeat purchase model and score customers on a later period."""
    return train_and_score(
        get_live_sales(read_log(spark, data_dir)),
        Lake.at(spark, lake_dir),
        trained_at,
        scored_at,
    )
