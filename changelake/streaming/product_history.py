"""Maintain an SCD Type 2 product dimension, correcting its history when changes arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changelake.entities import PRODUCT
from changelake.frames import union_all
from changelake.jobs import job
from changelake.operators.changes import CHANGE_DDL, CHANGE_ORDER, read_changes
from changelake.operators.history import (
    filter_version_boundaries,
    versions,
    add_validity_columns,
)
from changelake.operators.joins import salted_lookup_join
from changelake.operators.ordered import OrderedRows
from changelake.records import filter_by_entities
from changelake.scratch import cached
from changelake.sinks.folded_log import BucketedLog, RetractableTable
from changelake.sinks.lake import Lake
from changelake.sinks.mirror import Mirror
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

_TRACKED_COLUMNS = ("product_name", "category")
_PRODUCT_CHANGE_DDL = (
    f"product_id bigint, product_name string, category string, {CHANGE_DDL}"
)


class ProductHistory(StreamJob):
    """Collapse consecutive upserts with the same name and category into one version. Price is not tracked.

    The table stores only the changes that start or end a version. A late change can turn any later
    change into a version boundary, so a journal retains them all. It is read only for products with
    out-of-order changes, so the cost of a frequently repriced product scales with its new changes, not its history.
    """

    name = "gold/product_history"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._journal = BucketedLog(
            self.spark, self._state_path("changes"), _PRODUCT_CHANGE_DDL, "product_id"
        )
        self._latest = Mirror(self.spark, self._state_path("latest"), PRODUCT.only())
        schema = f"{_PRODUCT_CHANGE_DDL}, version_no bigint, valid_to timestamp"
        self._table = RetractableTable(self.spark, self.path, schema, "product_id")

    def prepare(self, records: DataFrame) -> DataFrame:
        changes = read_changes(
            records, self.lake.entity(PRODUCT).only(*_TRACKED_COLUMNS)
        )
        return changes.select(
            *PRODUCT.key, *_TRACKED_COLUMNS, *CHANGE_ORDER, "is_delete"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            return
        new_changes = self._journal.append(batch, batch_id)
        self._latest.merge(new_changes, batch_id)
        with cached(self._table.about(new_changes, batch_id - 1)) as stored:
            candidates = union_all(
                [stored, self._preceded_by(new_changes, batch_id), new_changes]
            ).select(new_changes.columns)
            with cached(candidates.distinct()) as changes:
                boundaries = filter_version_boundaries(
                    OrderedRows.by(changes, PRODUCT.key, CHANGE_ORDER), _TRACKED_COLUMNS
                )
                self._table.correct(stored, add_validity_columns(boundaries), batch_id)

    def read(self) -> DataFrame:
        return versions(self._table.read(), PRODUCT.key, _TRACKED_COLUMNS)

    def _preceded_by(self, new_changes: DataFrame, batch_id: int) -> DataFrame:
        """Return changes from earlier batches with an event time at or after their product's earliest new change."""
        min_event_times = new_changes.groupBy("product_id").agg(
            F.min("event_time").alias("earliest_new")
        )
        previous_state = self._latest.versions.about(
            new_changes, PRODUCT.key, batch_id - 1
        )
        late_products = (
            min_event_times.join(previous_state, "product_id")
            .where("earliest_new <= event_time")
            .select(min_event_times.columns)
        )
        cutoff_time = late_products.agg(F.min("earliest_new")).scalar()
        recent_changes = self._journal.near(late_products, batch_id - 1).where(
            col("event_time") >= cutoff_time
        )
        return salted_lookup_join(
            recent_changes, late_products, "product_id", how="inner"
        ).where("event_time >= earliest_new")


@job
def stream_product_history_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the product stream into a history of names and categories."""
    table = ProductHistory(Lake.at(spark, lake_dir))
    table.play(
        Playback.by_arrival(
            filter_by_entities(read_log(spark, data_dir, spread=False), PRODUCT)
        )
    )
    return table.read()
