"""Join the customer and order streams to find order lines placed soon after signup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct, unix_micros

from changelake.entities import CUSTOMER, ORDER_LINE
from changelake.functions.times import (
    DAY,
    subtract_duration,
    to_micros,
    millis_between,
    period_no,
)
from changelake.jobs import job
from changelake.operators.changes import read_changes
from changelake.operators.joins import salted_lookup_join
from changelake.records import filter_by_entities
from changelake.scratch import cached
from changelake.sinks.journal import OutputJournal, SeenRowStore
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

# Schema for a signup or a new order line. The line key is a struct so that a signup's null fields compare as equal.
_INSERT_DDL = "entity string, customer_id bigint, event_time timestamp, line struct<order_id bigint, line_item int>"
_MATCH_DDL = "customer_id bigint, signup_at timestamp, order_id bigint, line_item int, ordered_at timestamp, wait_ms bigint"


class SignupOrders(StreamJob):
    """Find new order lines placed between 0 and ``within`` (inclusive) after their customer's signup.

    A stream-stream join either drops rows behind the watermark or keeps both streams in unbounded executor
    state. This job persists the inserts to storage instead, and joins each batch against only the
    days within range of its event times. Either side may arrive first, with no limit on lateness.
    """

    name = "gold/signup_orders"

    def __init__(self, lake: Lake, within: timedelta = DAY) -> None:
        super().__init__(lake)
        self._within = within
        self._inserts = SeenRowStore(
            self.spark, self._state_path("inserts"), _INSERT_DDL, "event_time"
        )
        self._matches = OutputJournal(self.spark, self.path, _MATCH_DDL)

    def prepare(self, records: DataFrame) -> DataFrame:
        changes = read_changes(
            records,
            *map(self.lake.entity, (CUSTOMER.only(), ORDER_LINE.only("customer_id"))),
        )
        inserts = changes.where("op = 'c' and customer_id is not null")
        return inserts.select(
            "entity", "customer_id", "event_time", struct(*ORDER_LINE.key).alias("line")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_df = self._inserts.append(
                self._inserts.unseen(batch, batch_id), batch_id
            )
        time_shifts = [
            *(self._within - day * DAY for day in range(2 * self._within // DAY + 1)),
            -self._within,
        ]
        lookup_times = new_df.select(
            explode(
                array([subtract_duration("event_time", shift) for shift in time_shifts])
            ).alias("event_time")
        )
        stored_df = self._inserts.near(lookup_times, batch_id - 1)
        # Each match is emitted exactly once: in the batch that delivers its second side, or both sides together.
        self._matches.write(
            self._match(new_df, stored_df.unionByName(new_df)).unionByName(
                self._match(stored_df, new_df)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _match(self, signups: DataFrame, order_lines: DataFrame) -> DataFrame:
        """Join on customer and time bucket, so a signup is only compared with lines in its own and the next bucket."""
        time_bucket = period_no("event_time", self._within)
        signups = signups.where(col("entity") == CUSTOMER.name).select(
            "customer_id",
            explode(array(time_bucket, time_bucket + 1)).alias("period"),
            col("event_time").alias("signup_at"),
        )
        order_lines = order_lines.where(col("entity") == ORDER_LINE.name).select(
            "customer_id",
            time_bucket.alias("period"),
            "line.*",
            col("event_time").alias("ordered_at"),
        )
        candidates = salted_lookup_join(
            order_lines, signups, "customer_id", "period", how="inner"
        )
        is_in_window = (unix_micros("ordered_at") - unix_micros("signup_at")).between(
            0, to_micros(self._within)
        )
        wait_ms = millis_between("signup_at", "ordered_at").alias("wait_ms")
        return candidates.where(is_in_window).select(
            "customer_id", "signup_at", *ORDER_LINE.key, "ordered_at", wait_ms
        )


@job
def stream_signup_order_join(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally join both streams to find order lines placed within a day of the customer's signup."""
    table = SignupOrders(Lake.at(spark, lake_dir))
    table.play(
        Playback.by_arrival(
            filter_by_entities(
                read_log(spark, data_dir, spread=False), CUSTOMER, ORDER_LINE
            )
        )
    )
    return table.read()
