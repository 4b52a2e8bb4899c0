"""Restores a folder of CSV exports from an archive consisting of a headers table and a records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, struct, to_json, when

from changelake.files import Folder
from changelake.functions.csv_text import is_self_delimiting
from changelake.scratch import new_scratch_path
from changelake.sources.csv_files import HEADER_FILE, VERBATIM
from changelake.sources.datasets import read_table


def unpack_archive(files: DataFrame, records: DataFrame, target_dir: str) -> None:
    """Extract each archived file into the new folder ``target_dir`` as a header file and part files.

    Each task writes its own part files. The archive preserves record boundaries, so records whose
    quoting would make those boundaries ambiguous are written to :data:`VERBATIM` instead.
    """
    if not files.where(col("file_name").contains("/")).isEmpty():
        raise ValueError("An archive lists one flat folder")
    folder = Folder(files.sparkSession, target_dir)
    folder.make(VERBATIM)
    staging_dir = folder.new_subfolder(".")

    text = col("record_text")
    file_key = md5("file_name").alias("file_key")
    matched = records.join(files, "file_name", "semi").withColumn(
        "is_plain", is_self_delimiting(text)
    )
    line = when(col("is_plain"), text).otherwise(to_json(struct(text.alias("text"))))
    lines = matched.dropna(subset="record_text").select(
        "is_plain", file_key, "record_no", line.alias("line")
    )
    writer = (
        lines.sortWithinPartitions("is_plain", "file_key", "record_no")
        .drop("record_no")
        .write
    )
    writer.partitionBy("is_plain", "file_key").mode("append").text(
        f"{folder.path}/{staging_dir}"
    )

    for name, header, key in files.select(
        "file_name", "header_text", file_key
    ).toLocalIterator():
        parts_dir, verbatim_dir = (
            f"{staging_dir}/is_plain={flag}/file_key={key}"
            for flag in ("true", "false")
        )
        folder.create(f"{parts_dir}/{HEADER_FILE}", header)
        folder.move(parts_dir, name)
        if folder.exists(verbatim_dir):
            folder.move(verbatim_dir, f"{VERBATIM}/{name}")
    folder.discard(staging_dir)


def unpack_exports(spark: SparkSession, data_dir: str, only: str | None = None) -> str:
    """Extract a dataset's archive, or just the file named by ``only``, to a scratch folder and return its path."""
    target_dir = new_scratch_path(spark, "exports")
    files = read_table(spark, data_dir, "csv_files")
    records = read_table(spark, data_dir, "csv_records", spread=True)
    unpack_archive(
        files.where(col("file_name") == only) if only else files, records, target_dir
    )
    return target_dir
