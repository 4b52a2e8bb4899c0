"""Customer reports: customer value, cohort retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    trim,
    when,
)

from changelake.entities import CUSTOMER, ORDER_LINE
from changelake.functions.names import ascii_lower
from changelake.functions.values import sum_money
from changelake.jobs import job
from changelake.operators.changes import CHANGE_ORDER, last_change, read_changes
from changelake.operators.components import find_connected_components
from changelake.operators.joins import salted_lookup_join
from changelake.operators.ordered import OrderedRows, running_sum
from changelake.plans.star import prepare_sales, live_customers, get_live_sales
from changelake.scratch import materialize
from changelake.sources.datasets import read_log, read_source_rows

# Default reference date for calculating recency.
REPORT_DATE = date(2024, 12, 31)


def summarize_purchases(sales: DataFrame, today: date) -> DataFrame:
    """Return the order count, revenue, first and last order date, and recency in days for each customer id."""
    return (
        sales.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            datediff(lit(today), F.max("order_date")).alias("recency_days"),
        )
    )


def rank_customers(sales: DataFrame, customers: DataFrame, today: date) -> DataFrame:
    """Return every customer with their :func:`summarize_purchases` metrics and revenue rank; ties share a rank.

    Ranks come from a running total over the distinct revenues, partitioned to avoid a single-task window.
    """
    metrics = customers.select("customer_id", "email").join(
        summarize_purchases(sales, today), "customer_id", "left"
    )
    metrics = materialize(
        metrics.withColumns(
            {name: coalesce(name, lit(0)) for name in ("order_count", "revenue")}
        )
    )
    revenue_counts = materialize(
        metrics.groupBy("revenue").count().withColumn("descending", -col("revenue"))
    )
    cumulative = (
        OrderedRows.by(revenue_counts, [], ["descending"])
        .annotate(reached=running_sum(col("count")))
        .rows
    )
    ranks = cumulative.selectExpr("revenue", "reached - count + 1 as revenue_rank")
    return salted_lookup_join(metrics, ranks, "revenue").select(
        *metrics.columns, "revenue_rank"
    )


def retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first order month.

    Both windows run over distinct months, so their partition sizes are bounded by the number of months.
    """
    active = sales.select("customer_id", "order_month").dropna().distinct()
    cohorts = active.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("order_month", "cohort_month").cast("int").alias("months_since")
    )
    counts = cohorts.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers")
    )
    cohort_stats = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohort_stats.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def resolve_identities(records: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by any current or past email address.

    Matching ignores surrounding spaces and ASCII case, and excludes placeholder addresses. Each account
    is linked only to the lowest customer id per address, which avoids generating all pairs of accounts.
    """
    normalized_email = ascii_lower(trim("email"))
    has_valid_email = (
        ~col("is_delete")
        & normalized_email.contains("@")
        & ~normalized_email.endswith(".invalid")
    )
    changes = read_changes(records, CUSTOMER.only("email")).withColumn(
        "address", when(has_valid_email, normalized_email)
    )
    changes = materialize(
        changes.select("customer_id", "address", *CHANGE_ORDER, "is_delete")
    )

    emails = changes.select("address", "customer_id").dropna().distinct()
    min_ids = changes.groupBy("address").agg(F.min("customer_id").alias("first_user"))
    components = find_connected_components(
        salted_lookup_join(emails, min_ids, "address").select(
            "customer_id", "first_user"
        )
    )

    accounts = changes.groupBy("customer_id").agg(
        (~last_change([])["is_delete"]).alias("is_live"),
        bool_or(~col("is_delete")).alias("existed"),
    )
    members = accounts.where("existed").join(
        components, col("customer_id") == col("node"), "left"
    )
    members = materialize(
        members.select(
            "customer_id", coalesce("root", "customer_id").alias("group_id"), "is_live"
        )
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_lookup_join(members, group_sizes, "group_id").select(
        "customer_id", "group_id", "group_size", "is_live"
    )


@job
def customer_value(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and revenue rank for each current customer."""
    records = read_log(spark, data_dir)
    return rank_customers(get_live_sales(records), live_customers(records), today)


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers in each monthly cohort buy again in later months."""
    return retention(prepare_sales(read_source_rows(spark, data_dir, ORDER_LINE)))


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer accounts by shared email addresses."""
    return resolve_identities(read_log(spark, data_dir))
