"""Parallel reader for CSV exports, with support for multiline quoted fields.

An export is either a single UTF-8 file with a header or a folder of part files. In a folder, the
header is either repeated at the start of each part file or stored in a separate ``_header`` file.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    inline_outer,
    left,
    length,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from changelake.files import Folder, escape_glob_path
from changelake.frames import union_all
from changelake.functions.csv_text import has_balanced_quotes, fits_header
from changelake.functions.names import sanitize_name
from changelake.scratch import materialize
from changelake.sinks.tables import Table
from changelake.sources.csv_lines import (
    compute_block_offsets,
    assemble_multiline_records,
    quote_flags,
)

EXTENSION = ".csv"

# Optional subfolder for records whose boundaries are known but cannot be inferred from their quoting.
# They are stored as JSON Lines under the export's name.
VERBATIM = "_verbatim"
HEADER_FILE = "_header"

# Values parsed as null, whether quoted or not.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "null", "NaN")

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_MAX_HEADER_LINES = 100


@dataclass(frozen=True)
class CsvExport:
    """The header and non-blank records of a CSV export.

    ``records`` has one string column per header field (``c0``, ``c1``, ...), with nulls for missing values.
    Its ``bad_text`` column holds the raw text of records with too many fields or an unclosed quote,
    and is null for valid records.
    """

    file_name: str
    header: tuple[str, ...]
    records: DataFrame

    @property
    def table_name(self) -> str:
        return table_name_from_file(self.file_name)

    def good_rows(self) -> DataFrame:
        return self.records.where(col("bad_text").isNull()).drop("bad_text")

    def bad_records(self) -> DataFrame:
        return self.records.where(col("bad_text").isNotNull())


def table_name_from_file(file_name: str) -> str:
    """Derive the target table name from an export's file name."""
    return sanitize_name(file_name.removesuffix(EXTENSION))


def list_exports(spark: SparkSession, export_dir: str) -> list[str]:
    """Return the names of the CSV exports in ``export_dir``, sorted by code point."""
    folder = Folder(spark, export_dir)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {export_dir}")
    return sorted(name for name in folder.names() if name.endswith(EXTENSION))


def read_export(spark: SparkSession, export_dir: str, file_name: str) -> CsvExport:
    """Read an export as string columns, scanning and parsing it once into the scratch folder.

    In multiline mode, Spark's CSV reader processes each file in a single task. To avoid that, every line is
    first parsed as its own record, and multiline records are only reassembled if a line has an unclosed quote.
    """
    path = escape_glob_path(f"{export_dir}/{file_name}")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )
    sidecar_header = Folder(spark, export_dir).text(f"{file_name}/{HEADER_FILE}")
    header = _split_header(
        _read_header_record(lines, file_name)
        if sidecar_header is None
        else sidecar_header
    )
    columns = [*_field_columns(header), "bad_text"]
    lines = materialize(_parse(lines.withColumns(quote_flags(col("text"))), header))

    records = lines
    if not lines.where("opens").isEmpty():
        multiline = materialize(
            _parse(assemble_multiline_records(lines, len(header)), header)
        )
        single_line = lines.join(
            materialize(multiline.select(explode("lines").alias("line"))),
            "line",
            "anti",
        )
        records = union_all(
            [single_line, multiline.withColumn("line", col("lines")[0])]
        )
    if sidecar_header is None:
        header_lines = compute_block_offsets(lines.where("block = 0")).select(
            col("first_line").alias("line")
        )
        records = records.join(materialize(header_lines), "line", "anti")
    verbatim = Table(
        spark,
        f"{export_dir}/{VERBATIM}/{file_name}",
        StructType.fromDDL("text string"),
        format="json",
    )
    records = union_all([records, _parse(verbatim.read(), header)])
    return CsvExport(file_name, header, records.where("not is_blank").select(columns))


def _read_header_record(lines: DataFrame, file_name: str) -> str:
    first_lines = [
        text
        for (text,) in lines.where("block = 0").select("text").take(_MAX_HEADER_LINES)
    ]
    for num_lines in range(1, len(first_lines) + 1):
        if has_balanced_quotes(text := "\n".join(first_lines[:num_lines])):
            return text
    raise ValueError(f"{file_name} has no header, or one with an unclosed quote")


def _split_header(text: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([text])) or [""])


def _field_columns(header: tuple[str, ...]) -> list[str]:
    return [f"c{index}" for index in range(len(header))]


def _parse(records: DataFrame, header: tuple[str, ...]) -> DataFrame:
    """Parse ``text`` into one column per field, and add the ``bad_text`` and ``is_blank`` columns."""
    text = col("text")
    columns = _field_columns(header)
    text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    fields = from_csv(
        text, ", ".join(f"{name} string" for name in columns), _CSV_OPTIONS
    )
    normalized_columns = {
        name: when(~col(name).isin(*MISSING_VALUES), col(name)) for name in columns
    }
    validation_columns = {
        "bad_text": when(~fits_header(text, len(header)), text),
        "is_blank": text == "",
    }
    return records.select("*", inline_outer(array(fields))).withColumns(
        normalized_columns | validation_columns
    )
