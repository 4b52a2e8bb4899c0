"""Detects multiline CSV records without scanning a whole file in a single task.

A line with an unclosed quote starts a multiline record only if a later line closes the quote at the end of a
field. Otherwise it is a stray quote: the line is a malformed record, and the next line starts a new record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from changelake.functions.csv_text import (
    closes_record,
    continues_record,
    fits_header,
    leaves_quote_open,
)
from changelake.operators.ordered import (
    OrderedRows,
    last_non_null,
    preceding_max,
    running_count,
)
from changelake.scratch import materialize
from changelake.settings import RECORDS_IN_FIELD, records_in_field

# Generate a record's line numbers in chunks of this size to avoid building one array for the whole record.
_LINES_PER_STEP = 4096


def quote_flags(text: Column) -> dict[str, Column]:
    """Return flags for how a line affects quote state at the start of a record (``opens``) or inside a quoted field."""
    return {
        "opens": leaves_quote_open(text),
        "continues": continues_record(text),
        "closes": closes_record(text),
    }


def compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute ``first_line`` and the offset from line ID to line number (``shift``) per ``part`` and ``block``."""
    blocks = lines.groupBy("part", "block").agg(
        F.min("line").alias("first_line"), count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("part").orderBy("block")
    ) - col("lines")
    return blocks.select(
        "part",
        "block",
        "first_line",
        (1 + preceding_lines - col("first_line")).alias("shift"),
    )


def assemble_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Return the ``text`` and ordered line IDs (``lines``) of each multiline record.

    The input must be materialized and include the :func:`quote_flags` columns. Raises ``ValueError`` if a record
    contains so many lines with exactly ``num_fields`` fields that a pair of stray quotes is the more likely cause.
    """
    numbered = lines.join(materialize(compute_block_offsets(lines)), ["part", "block"])
    numbered = numbered.withColumn("line_no", col("line") + col("shift"))
    chunks = _spans(numbered).selectExpr(
        "*", f"explode(sequence(start, stop, {_LINES_PER_STEP})) as step"
    )
    line_no_expr = (
        f"explode(sequence(step, least(step + {_LINES_PER_STEP - 1}, stop))) as line_no"
    )
    record_lines = numbered.join(
        materialize(chunks.selectExpr("part", "start", line_no_expr)),
        ["part", "line_no"],
    )
    records = materialize(
        record_lines.select("part", "start", "line_no", "line", "text")
    ).groupBy("part", "start")

    looks_like_record = fits_header(col("text"), num_fields) & ~fits_header(
        col("text"), num_fields - 1
    )
    embedded_counts = records.agg(count_if(looks_like_record).alias("count"))
    if violation := embedded_counts.where(
        col("count") > records_in_field(lines.sparkSession)
    ).first():
        raise ValueError(
            f"The quote in line {violation.start} of {violation.part} encloses {violation['count']} lines that look like records. "
            f"Mend the file, or raise {RECORDS_IN_FIELD} if they are one field."
        )
    sorted_lines = sort_array(collect_list(struct("line_no", "line", "text")))
    return records.agg(
        array_join(sorted_lines["text"], "\n").alias("text"),
        sorted_lines["line"].alias("lines"),
    )


def _spans(numbered: DataFrame) -> DataFrame:
    """Return the ``start`` and ``stop`` line numbers of each multiline record.

    Each line preserves the quote state (inside or outside a quoted field), toggles it, or resets it to a fixed
    value. The state at any line is determined by the last reset and the number of toggles since, so only
    the lines that toggle or reset it need to be sorted.
    """
    stays_open = col("continues") | (~col("closes") & col("opens"))
    transitions = numbered.where("opens or not continues").select(
        "part", "line_no", "opens", "continues", "closes"
    )
    is_toggle = col("opens") & ~stays_open
    ordered = OrderedRows.by(materialize(transitions), ["part"], ["line_no"]).annotate(
        flip_count=running_count(is_toggle)
    )

    reset_state = struct(
        "line_no", (col("opens").cast("int") + col("flip_count")).alias("parity")
    )
    ordered = ordered.annotate(
        settled=preceding_max(when(col("opens") == stays_open, reset_state))
    )
    in_quotes = (
        coalesce("settled.parity", lit(0)) + col("flip_count") - is_toggle.cast("int")
    ) % 2 == 1
    is_continuation = in_quotes & (col("continues") | col("closes"))
    with_start = ordered.annotate(
        start=last_non_null(when(~is_continuation, col("line_no")))
    ).rows
    return with_start.where(in_quotes & col("closes")).select(
        "part", "start", col("line_no").alias("stop")
    )
