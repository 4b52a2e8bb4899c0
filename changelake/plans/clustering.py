"""Clusters a Silver or Gold table by multiple columns so that a lookup on any of them can skip most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit, substring_index, xxhash64

from changelake.jobs import job
from changelake.operators.layers import FACT_SALES, LayerTable
from changelake.operators.tiles import TILE_COLUMN, assign_tiles
from changelake.sinks.lake import SEGMENT_COLUMNS, REWRITTEN_ERA, Lake
from changelake.sources.datasets import read_log


def cluster_table(
    lake: Lake, table: LayerTable, columns: Sequence[str], files: int
) -> None:
    """Rewrite the table into at most ``files`` files of roughly equal size, using a single shuffle.

    Each file covers a narrow range of all ``columns``: with two columns and 64 files, a value falls within
    the Parquet min/max statistics of about eight. Files are replaced only if the row count and checksum match.
    Stop the stream while this runs. A batch that the stream will replay keeps its own directory.
    """
    lake.recover()
    stored_table = lake.layer(table)
    if not stored_table.exists():
        return
    source_df = lake.regrouped(
        stored_table.read(), era=lit(REWRITTEN_ERA), segment=lit("clustered")
    )

    def compute_fingerprint(df: DataFrame) -> Row:
        return df.agg(
            count("*"),
            F.sum(xxhash64(*stored_table.schema.names).cast("decimal(38,0)")),
        ).first()

    def validate_staged(staged_df: DataFrame) -> None:
        if compute_fingerprint(staged_df) != compute_fingerprint(source_df):
            raise RuntimeError(
                f"Clustering changed the rows, so {table.name} was left as it was"
            )

    repartitioned_df = assign_tiles(source_df, columns, files).repartitionById(
        files, TILE_COLUMN
    )
    stored_table.rewrite(
        repartitioned_df.sortWithinPartitions(*SEGMENT_COLUMNS, *columns),
        validate_staged,
    )


@job
def gold_fact_clustering(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, files: int = 64
) -> DataFrame:
    """Append the sales facts, cluster them by customer and product, and return each row with its file name."""
    lake = Lake.at(spark, lake_dir)
    lake.append_layer(FACT_SALES, read_log(spark, data_dir))
    cluster_table(lake, FACT_SALES, ("customer_id", "product_id"), files)
    return (
        lake.snapshot()
        .read(FACT_SALES)
        .withColumn("file_name", substring_index(input_file_name(), "/", -1))
    )
