"""Partitions rows into tiles of roughly equal size, each covering a narrow range in several columns.

Uses sort-tile-recursive packing (Leutenegger, Lopez and Edgington, 1997): rows are split evenly by the
first column, each bucket is split evenly by the next, and so on. Boundaries are based on rank rather than
value, which handles skewed or correlated columns and lets a frequent ID be split across tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    ntile,
    struct,
)

from changelake.scratch import materialize

TILE_COLUMN = "_tile"

_TIEBREAKER_COLUMN = "_tie"
_SAMPLES_PER_TILE = 1000
_MAX_SAMPLES = 4_000_000

# Tile sizes become uneven with fewer than 100 sampled rows per tile.
MAX_TILES = _MAX_SAMPLES // 100


def splits_per_column(num_tiles: int, num_columns: int) -> list[int]:
    """Return nearly equal split counts, one per column, whose product is at most ``num_tiles``."""
    split_counts = []
    for remaining in range(num_columns, 0, -1):
        root = round(num_tiles ** (1 / remaining))
        split_counts.append(root if root**remaining <= num_tiles else root - 1)
        num_tiles //= split_counts[-1]
    return split_counts


def assign_tiles(df: DataFrame, columns: Sequence[str], num_tiles: int) -> DataFrame:
    """Add :data:`TILE_COLUMN`, a tile ID below ``num_tiles``, without shuffling ``df``. Nulls sort first.

    Boundaries come from a bounded-size sample, which includes every row of a small table. ``df`` is
    read more than once and should be a stored table, so that each task gets the same rows on every read.
    """
    if not columns or not 1 <= num_tiles <= MAX_TILES:
        raise ValueError(
            f"Tiling takes at least one column and from 1 to {MAX_TILES} tiles"
        )
    sample_fraction = min(
        1.0, min(num_tiles * _SAMPLES_PER_TILE, _MAX_SAMPLES) / max(df.count(), 1)
    )
    df = df.withColumns(
        {_TIEBREAKER_COLUMN: monotonically_increasing_id(), TILE_COLUMN: lit(0)}
    )
    sample = materialize(
        df.select(*columns, _TIEBREAKER_COLUMN, TILE_COLUMN).sample(
            sample_fraction, seed=0
        )
    )
    for level, num_splits in enumerate(splits_per_column(num_tiles, len(columns))):
        sort_key = struct(*columns[level:], _TIEBREAKER_COLUMN)
        boundaries = materialize(_cuts(sample, sort_key, num_splits))
        df = _split_tiles(df, sort_key, boundaries, num_splits)
        sample = _split_tiles(sample, sort_key, boundaries, num_splits)
    return df.drop(_TIEBREAKER_COLUMN)


def _cuts(sample: DataFrame, sort_key: Column, num_splits: int) -> DataFrame:
    """Return each current tile's split boundaries: the lower bound of every bucket except the first."""
    bucket = ntile(num_splits).over(Window.partitionBy(TILE_COLUMN).orderBy("place"))
    bucketed = (
        sample.select(TILE_COLUMN, sort_key.alias("place"))
        .withColumn("piece", bucket)
        .where("piece > 1")
    )
    lower_bounds = bucketed.groupBy(TILE_COLUMN, "piece").agg(
        F.min("place").alias("start")
    )
    return lower_bounds.groupBy(TILE_COLUMN).agg(collect_list("start").alias("_cuts"))


def _split_tiles(
    df: DataFrame, sort_key: Column, boundaries: DataFrame, num_splits: int
) -> DataFrame:
    bucket_index = coalesce(
        array_size(F.filter("_cuts", lambda boundary: boundary <= sort_key)), lit(0)
    )
    # There are fewer boundaries than tiles, which bounds the broadcast size.
    return (
        df.join(broadcast(boundaries), TILE_COLUMN, "left")
        .withColumn(TILE_COLUMN, col(TILE_COLUMN) * num_splits + bucket_index)
        .drop("_cuts")
    )
