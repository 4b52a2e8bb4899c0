"""Quarantine invalid messages with their rejection reasons, and release those that can be repaired."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changelake.entities import ENTITIES, Entity, keys_only
from changelake.jobs import job
from changelake.operators.changes import CHANGE_ORDER, classify, read_changes
from changelake.operators.counts import count_table_rows
from changelake.operators.validation import REJECTED_SCHEMA, rejected, repair, validate
from changelake.records import RECORD_COLUMNS, RECORD_IDENTITY
from changelake.scratch import materialize
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log

QUARANTINE_TABLE = "quarantine/records"
REPAIRED_TABLE = "quarantine/repaired"

log = logging.getLogger(__name__)


def validate_and_quarantine(
    records: DataFrame, lake: Lake, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Writes each entity's valid changes, typed, to ``silver/valid_<entity>`` and the rest to quarantine.

    Copies count once. Fails unless the written rows and the tombstones add up to the records read.
    Returns the quarantine table: the raw records with ``reason`` and ``bad_fields``.
    """
    typed_columns = dict.fromkeys(
        column for entity in entities for column in entity.columns
    )
    # Keep the raw bytes only for rejected records to reduce shuffle size.
    raw_columns = {
        name: when(col("reason").isNotNull(), col(name))
        for name in ("record_key", "record_value")
    }
    validated_df = validate(records, entities).withColumns(
        {"is_tombstone": col("record_value").isNull(), **raw_columns}
    )
    validated_df = materialize(
        validated_df.select(
            *REJECTED_SCHEMA.names,
            "is_tombstone",
            "event_time",
            "is_delete",
            *typed_columns,
        ).distinct()
    )

    valid_changes = validated_df.where("reason is null and not is_tombstone")
    outputs = {QUARANTINE_TABLE: rejected(validated_df)}
    for entity in entities:
        changes = valid_changes.where(col("topic") == entity.topic)
        outputs[f"silver/valid_{entity.name}"] = changes.select(
            *entity.columns, *CHANGE_ORDER, "is_delete"
        )
    written_tables = lake.replace_tables(outputs)

    counts = dict(
        count_table_rows(
            {
                "read": validated_df,
                "tombstones": validated_df.where("is_tombstone"),
                **written_tables,
            }
        ).collect()
    )
    log.info("Validation counts: %s", counts)
    if counts.pop("read") != sum(counts.values()):
        raise RuntimeError(
            f"Valid, rejected and tombstone records do not add up to those read: {counts}"
        )
    return written_tables[QUARANTINE_TABLE]


def repair_quarantined_records(
    lake: Lake, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Repair messages quarantined only because of a schema wrapper or incorrectly cased field names.

    Messages that parse as changes after repair are moved from quarantine to ``quarantine/repaired``, a
    directory that the change stream can read. Offsets are preserved, so releasing a record twice only
    creates a duplicate. Returns that directory's records, with the repair type in ``repair``.
    """
    quarantine_table = lake.table(QUARANTINE_TABLE)
    repaired_table = lake.table(REPAIRED_TABLE)
    quarantine_table.recover()
    quarantined_df = quarantine_table.read()
    candidates_df = repair(
        quarantined_df.where(col("reason").isin("no_image", "bad_key"))
    )
    repaired_table.append(
        read_changes(candidates_df, *keys_only(entities)).select(
            *RECORD_COLUMNS, "repair"
        )
    )
    repaired_df = repaired_table.read()
    quarantine_table.rewrite(
        quarantined_df.join(repaired_df, list(RECORD_IDENTITY), "anti").select(
            quarantined_df.columns
        )
    )
    return repaired_df


@job
def silver_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the log and list the quarantined records with their rejection reasons."""
    quarantined_df = validate_and_quarantine(
        read_log(spark, data_dir), Lake.at(spark, lake_dir)
    )
    return quarantined_df.select(*RECORD_IDENTITY, "reason", "bad_fields")


@job
def quarantine_repair(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the log's invalid records, repair them where possible, and list the recovered changes."""
    lake = Lake.at(spark, lake_dir)
    lake.table(QUARANTINE_TABLE).replace(
        rejected(validate(read_log(spark, data_dir), ENTITIES)).distinct()
    )
    changes = classify(repair_quarantined_records(lake), *keys_only(ENTITIES))
    report = changes.selectExpr(
        *RECORD_IDENTITY,
        "repair",
        "op",
        "row_id",
        "row_line as line_item",
        "event_time",
    )
    return report.distinct()
