"""Sessionize each order's line changes so that consumers react once per burst of edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from changelake.entities import ORDER_LINE
from changelake.functions.times import to_micros
from changelake.jobs import job
from changelake.operators.changes import CHANGE_DDL, CHANGE_ORDER, read_changes
from changelake.operators.ordered import OrderedRows, last_non_null, preceding_max
from changelake.records import filter_by_entities
from changelake.scratch import cached
from changelake.sinks.folded_log import RetractableTable
from changelake.sinks.journal import SeenRowStore
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

_EDIT_DDL = f"order_id bigint, line_item int, record_ts timestamp, {CHANGE_DDL}"
_SPAN_DDL = """order_id bigint, session_start timestamp, line_item int,
    first_change timestamp, last_change timestamp, change_count bigint, deletes bigint"""
_SESSION_DDL = """order_id bigint, session_start timestamp, session_end timestamp,
    change_count bigint, lines_touched bigint, deletes bigint"""


def _span_aggregates() -> list[Column]:
    return [
        F.max("last_change").alias("last_change"),
        F.sum("change_count").alias("change_count"),
        F.sum("deletes").alias("deletes"),
    ]


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Assign each span a ``session_start`` and aggregate to one span per session and order line."""
    ordered = OrderedRows.by(spans, ["order_id"], ["first_change", "line_item"])
    ordered = ordered.annotate(busy_until=preceding_max(col("last_change")))
    idle_micros = unix_micros("first_change") - unix_micros("busy_until")
    is_new_session = col("busy_until").isNull() | (idle_micros > to_micros(gap))
    sessionized = ordered.annotate(
        session_start=last_non_null(when(is_new_session, col("first_change")))
    ).rows
    first_change = F.min("first_change").alias("first_change")
    return sessionized.groupBy(*ORDER_LINE.key, "session_start").agg(
        first_change, *_span_aggregates()
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    sessions = spans.groupBy("order_id", "session_start").agg(
        count("*").alias("lines_touched"), *_span_aggregates()
    )
    return sessions.withColumnRenamed("last_change", "session_end")


class OrderSessions(StreamJob):
    """Group an order's consecutive changes at most ``gap`` apart into one session. Snapshot reads are excluded.

    Spark's session windows drop rows behind the watermark. Here arbitrarily late changes can still extend
    or merge sessions: the state holds one span per session and line, and each batch merges its changes
    with the stored spans of the affected orders.
    """

    name = "gold/order_sessions"

    def __init__(self, lake: Lake, gap: timedelta = timedelta(minutes=30)) -> None:
        super().__init__(lake)
        self._gap = gap
        self._seen = SeenRowStore(
            self.spark, self._state_path("seen"), _EDIT_DDL, "record_ts"
        )
        self._spans = RetractableTable(
            self.spark, self._state_path("spans"), _SPAN_DDL, "order_id"
        )
        self._sessions = RetractableTable(
            self.spark, self.path, _SESSION_DDL, "order_id"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        edits = read_changes(records, self.lake.entity(ORDER_LINE).only()).where(
            "not op <=> 'r'"
        )
        return edits.select(*ORDER_LINE.key, *CHANGE_ORDER, "record_ts", "is_delete")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._sessions.has(batch_id):
            return
        with cached(batch):
            new_changes = self._seen.append(
                self._seen.unseen(batch, batch_id), batch_id
            )
        with cached(self._spans.about(new_changes, batch_id - 1)) as stored_spans:
            if not self._spans.has(batch_id):
                self._update_spans(new_changes, stored_spans, batch_id)
            self._sessions.correct(
                _aggregate_sessions(stored_spans),
                _aggregate_sessions(self._spans.about(new_changes, batch_id)),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _update_spans(
        self, changes: DataFrame, stored_spans: DataFrame, batch_id: int
    ) -> None:
        new_spans = changes.selectExpr(
            *ORDER_LINE.key,
            "event_time as first_change",
            "event_time as last_change",
            "1 as change_count",
            "int(is_delete) as deletes",
        )
        combined_spans = stored_spans.drop("session_start").unionByName(new_spans)
        with cached(
            combined_spans.groupBy(*ORDER_LINE.key, "first_change").agg(
                *_span_aggregates()
            )
        ) as spans:
            self._spans.correct(stored_spans, merge_spans(spans, self._gap), batch_id)


@job
def stream_order_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group the stream of order-line changes into editing sessions per order."""
    table = OrderSessions(Lake.at(spark, lake_dir))
    table.play(
        Playback.by_arrival(
            filter_by_entities(read_log(spark, data_dir, spread=False), ORDER_LINE)
        )
    )
    return table.read()
