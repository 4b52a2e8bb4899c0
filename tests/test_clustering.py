"""Clustering preserves all rows, balances file sizes, and lets lookups on either column skip most files."""

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import input_file_name

from changelake.cli import main
from changelake.operators.layers import FACT_SALES
from changelake.operators.tiles import splits_per_column
from changelake.plans.clustering import cluster_table, gold_fact_clustering
from changelake.plans.compaction import compact_layers
from changelake.sources.playback import Playback
from changelake.streaming.medallion import Medallion
from tests.support import (
    assert_same_rows,
    list_data_files,
    line,
    make_change_log,
    message,
)

LOOKUP_COLUMNS = ("customer_id", "product_id")


def assert_clustered(df):
    rows_by_file = defaultdict(list)
    for row in df.toArrow().to_pylist():
        rows_by_file[row["file_name"]].append(row)
    row_count = sum(map(len, rows_by_file.values()))
    assert len(rows_by_file) <= 64
    assert max(map(len, rows_by_file.values())) <= 1 + row_count / 32
    for column in LOOKUP_COLUMNS:
        file_values = [
            ({row[column] for row in rows} - {None}, len(rows))
            for rows in rows_by_file.values()
        ]
        file_stats = [
            (min(values), max(values), size) for values, size in file_values if values
        ]
        distinct = set().union(*(values for values, _ in file_values))
        rows_scanned = [
            sum(size for low, high, size in file_stats if low <= value <= high)
            for value in distinct
        ]
        assert len(distinct) < 30 or mean(rows_scanned) <= 0.25 * row_count


@pytest.mark.parametrize(
    ("tiles", "pieces"),
    [(1, [1, 1]), (3, [1, 3]), (10, [3, 3]), (64, [8, 8]), (64, [4, 4, 4]), (7, [7])],
)
def test_tile_splits_are_distributed_across_columns(tiles, pieces):
    assert splits_per_column(tiles, len(pieces)) == pieces


def test_clustering_preserves_sales_fact_rows(spark, dataset):
    facts = gold_fact_clustering(spark, dataset.path)

    expected = dataset.query(
        f"select {', '.join(FACT_SALES.columns)} from appended_rows where entity = 'salesorder'"
    )
    assert_same_rows(facts.drop("file_name"), expected)
    assert_clustered(facts)


@pytest.mark.parametrize(
    ("row_count", "customer", "product"),
    [
        (
            150_000,
            "if(id % 3 = 0, 5, nullif(id % 997, 1))",
            "if(id % 3 = 0, 9, pmod(hash(id), 500))",
        ),
        (500, "id", "id"),
        (70, "null", "1"),
    ],
    ids=["a third equal, sampled", "correlated", "all equal"],
)
def test_skewed_tables_produce_balanced_files(
    spark, lake, row_count, customer, product
):
    id_exprs = (
        f"bigint({customer}) as customer_id",
        f"bigint({product}) as product_id",
        "1L as order_id",
    )
    other_exprs = (
        "1 as quantity",
        "'' as order_date",
        "bigint(null) as batch_id",
        "0 as era",
        "'load' as segment",
    )
    lake.layer(FACT_SALES).append(
        spark.range(row_count).selectExpr(*id_exprs, *other_exprs)
    )

    cluster_table(lake, FACT_SALES, LOOKUP_COLUMNS, 64)

    facts = lake.snapshot().read(FACT_SALES)
    assert facts.count() == row_count
    assert_clustered(facts.withColumn("file_name", input_file_name()))


def test_streaming_and_compaction_preserve_clustered_files(spark, lake):
    orders = [message("c", n, line(n, customerid=n, productid=-n)) for n in range(12)]
    playback = Playback.by_offset(make_change_log(spark, "salesorder", orders), 2)
    Medallion(lake).play(playback, deliveries=1)

    main(
        [
            "cluster",
            FACT_SALES.name,
            "--lake",
            lake.root,
            "--by",
            *LOOKUP_COLUMNS,
            "--files",
            "4",
        ]
    )
    clustered_files = list_data_files(lake.path(FACT_SALES.name))
    Medallion(lake).play(playback)
    compact_layers(lake)

    assert len(clustered_files) == 4 and clustered_files < list_data_files(
        lake.path(FACT_SALES.name)
    )
    assert lake.snapshot().read(FACT_SALES).count() == 12
