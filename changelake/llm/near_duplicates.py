"""Near-duplicate document clustering with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature per text using one-permutation hashing with optimal densification (Shrivastava,
   2017), and hash each band to an LSH bucket. Texts with identical shingle sets collapse to one node.
2. Within each bucket, connect members to hub nodes in star graphs, so a bucket yields fewer
   candidate edges than it has members. Verify each edge against the full shingle sets.
3. Star graphs can miss an edge between two leaves, so search the buckets that still span several
   components for cross-component edges, one tile (pair of blocks) at a time. Texts that only share
   a template have too many unique shingles to match, and are not compared with each other.

A parity bitmap of each set prunes most dissimilar pairs with no false negatives. A matching pair is
therefore missed only if its texts share no bucket: with the defaults, five in a million pairs at the
threshold, and one in 10^15 at a similarity of 0.9. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from changelake.frames import union_all
from changelake.llm.execution import (
    join_lookup,
    broadcast_if_small,
    apply_text_udf,
    unique_column_name,
    expand_struct,
)
from changelake.llm.words import (
    Words,
    binary_array,
    list_array,
    mix64,
    counts_to_offsets,
    segment_sums,
)
from changelake.operators.components import find_connected_components
from changelake.scratch import materialize

_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64())])
_EDGES_PER_TASK = 500_000
_BITS_PER_SHINGLE = 4
_MIN_BITMAP_BITS = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Texts match if their word shingles have a Jaccard similarity of at least ``min_percent``.

    Buckets are split into blocks of about ``block_size`` members, which does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    rows_per_band: int = 4
    block_size: int = 512

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = Words.of(texts)
        shingle_starts, shingles = words.shingles(
            words.hashes(fold_case=True), self.shingle_words, keep_short=True
        )
        offsets = np.searchsorted(shingle_starts, words.offsets)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[offsets[offsets < len(shingles)]] = True
        return shingles[is_new], counts_to_offsets(segment_sums(is_new, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature: the minimum hash in each bin of the hash range.

        An empty bin copies the first non-empty bin in its own pseudorandom probe sequence, which is the
        same for all sets. Two signatures then agree in a bin with probability equal to the Jaccard similarity.
        """
        num_bins = self.bands * self.rows_per_band
        sizes = np.diff(offsets)
        bin_ids = np.repeat(np.arange(len(sizes)) * num_bins, sizes)
        bin_ids += (shingles >> np.uint64(32)).view(np.int64) * num_bins >> 32
        min_indices = np.flatnonzero(np.diff(bin_ids, prepend=-1))
        signatures = np.zeros(len(sizes) * num_bins, np.uint64)
        is_filled = np.zeros(len(sizes) * num_bins, bool)
        signatures[bin_ids[min_indices]], is_filled[bin_ids[min_indices]] = (
            shingles[min_indices],
            True,
        )
        empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, num_bins))
        for attempt in count():
            if not len(empty_bins):
                return signatures.reshape(-1, num_bins)
            probe_offsets = (
                mix64(np.arange(num_bins) + attempt * num_bins) % np.uint64(num_bins)
            ).view(np.int64) - np.arange(num_bins)
            source_bins = empty_bins + probe_offsets[empty_bins % num_bins]
            signatures[empty_bins] = signatures[source_bins]
            empty_bins = empty_bins[~is_filled[source_bins]]

    def sketch(self, texts: pa.Array) -> dict:
        """Return the size, 128-bit fingerprint and LSH buckets of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        signatures = self.signatures(shingles, offsets)
        salted_hashes = mix64(
            signatures + np.arange(signatures.shape[1], dtype=np.uint64)
        )
        buckets = (
            salted_hashes.reshape(-1, self.rows_per_band).sum(axis=1).view(np.int64)
        )
        fingerprints = np.stack(
            [
                segment_sums(hashes.view(np.int64), offsets)
                for hashes in (shingles, mix64(shingles))
            ],
            axis=1,
        )
        row_offsets = np.arange(len(texts) + 1)
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": binary_array(fingerprints.ravel(), 2 * row_offsets),
            "buckets": list_array(buckets, self.bands * row_offsets),
        }

    def full_sets(self, texts: pa.Array) -> dict:
        """Return each text's shingle set, its size and a parity bitmap in which each shingle toggles one bit."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        num_bits = 1 << np.ceil(
            np.log2(np.maximum(_BITS_PER_SHINGLE * sizes, _MIN_BITMAP_BITS))
        ).astype(np.int64)
        bit_offsets = counts_to_offsets(num_bits)
        bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
            shingles.view(np.int64) & np.repeat(num_bits - 1, sizes)
        )
        parities = np.packbits(
            np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
        )
        return {
            "n_shingles": sizes,
            "bitmap": binary_array(parities, bit_offsets // 8),
            "shingles": list_array(shingles.view(np.int64), offsets),
        }

    def may_be_linked(
        self, members: list[dict], query_indices: np.ndarray
    ) -> np.ndarray:
        """Return a ``query_indices`` by ``members`` mask of the pairs that pass the size and bitmap filters.

        The Hamming distance of two bitmaps, XOR-folded to the same width, is a lower bound on the size
        of their sets' symmetric difference.
        """
        sizes = _field_to_numpy(members, "n_shingles")
        bitmaps = [np.frombuffer(member["bitmap"], np.uint64) for member in members]
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        min_difference = np.abs(sizes[query_indices, None] - sizes)
        for width in set(widths.tolist()):
            is_comparable = (widths >= width) & (
                self.min_percent * sizes <= 100 * sizes[widths == width].max()
            )
            candidates = np.flatnonzero(is_comparable)
            folded = np.stack(
                [
                    np.bitwise_xor.reduce(bitmaps[i].reshape(-1, width))
                    for i in candidates
                ]
            )
            rows = np.flatnonzero(is_comparable[query_indices])
            for row, query_bitmap in zip(
                rows,
                folded[np.searchsorted(candidates, query_indices[rows])],
                strict=True,
            ):
                hamming_distances = np.bitwise_count(folded ^ query_bitmap).sum(
                    axis=1, dtype=np.int64
                )
                min_difference[row, candidates] = np.maximum(
                    min_difference[row, candidates], hamming_distances
                )
        return (100 + self.min_percent) * min_difference <= (100 - self.min_percent) * (
            sizes[query_indices, None] + sizes
        )


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Words are
    split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle. Null or blank texts match nothing. Rows with a null id also match nothing and are kept.
    Rows with the same id are treated as one document, which can match on any of their texts.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch = apply_text_udf(
        docs.sparkSession,
        minhash.sketch,
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    sketches = materialize(expand_struct(texts, sketch).drop("text"))
    roots = broadcast_if_small(
        _find_component_roots(texts, sketches, minhash).toDF("doc_id", "root")
    )
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) as component_id",
        "root is null as kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicating those with the same non-null id and text."""
    id_counts = (
        find_near_duplicates(docs, minhash)
        .where("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
    )
    join_key = unique_column_name(docs, "_doc_id")
    duplicate_ids = materialize(
        id_counts.where("not kept or count > 1").select(
            col("doc_id").alias(join_key), "kept"
        )
    )
    join_condition = col("doc_id") == col(join_key)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select(join_key)), join_condition, "left_anti"
    )
    repeated_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("kept").select(join_key)),
        join_condition,
        "left_semi",
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _find_component_roots(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each non-root ``node`` (a document id) to its ``root``, the smallest id in its component."""
    valid_sketches = sketches.where("n_shingles > 0 and doc_id is not null")
    by_fingerprint = valid_sketches.groupBy("fingerprint")
    distinct_sketches = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("node"),
            first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
    )
    canonical_nodes = distinct_sketches.where("copies > 1").select(
        "fingerprint", "node"
    )
    exact_match_edges = join_lookup(
        valid_sketches.select("fingerprint", "doc_id"), canonical_nodes, "fingerprint"
    ).select("node", "doc_id")

    members = materialize(
        _find_candidate_buckets(
            distinct_sketches.select("node", explode("buckets").alias("bucket"))
        )
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            texts, materialize(members.select("node").distinct()), minhash
        )
    )
    members = materialize(members.join(shingle_sets.drop("shingles"), "node"))
    blocks = members.withColumn(
        "group", struct("bucket", _block_id(col("size"), minhash).alias("block"))
    )
    star_edges = _generate_candidate_edges(
        blocks.drop("bucket", "size"), partial(_select_star_edges, minhash)
    )
    roots = _connected_components(
        _verify_edges(star_edges, shingle_sets, minhash).union(exact_match_edges)
    )

    tiles = _tiles(_with_slack(members, shingle_sets, minhash), roots, minhash)
    cross_edges = materialize(
        _verify_edges(
            _generate_candidate_edges(
                tiles, partial(_select_cross_component_edges, minhash)
            ),
            shingle_sets,
            minhash,
        )
    )
    return (
        roots
        if cross_edges.isEmpty()
        else _connected_components(cross_edges.union(roots))
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical membership."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("roll")
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("size", "roll")
        .agg(F.min("bucket").alias("bucket"))
    )
    return join_lookup(members, materialize(distinct_buckets.drop("roll")), "bucket")


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    candidate_texts = (
        texts.toDF("node", "text")
        .join(broadcast_if_small(nodes), "node", "left_semi")
        .distinct()
    )
    schema = "n_shingles long, bitmap binary, shingles array<long>"
    shingle_sets = expand_struct(
        candidate_texts, apply_text_udf(texts.sparkSession, minhash.full_sets, schema)
    )
    return shingle_sets.where("n_shingles > 0").drop("text")


def _block_count(size: Column, minhash: MinHash) -> Column:
    return ceil(size / minhash.block_size)


def _block_id(size: Column, minhash: MinHash) -> Column:
    return pmod(xxhash64("bucket", "node"), _block_count(size, minhash))


def _with_slack(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members for which the star pass may have missed an edge, with a ``slack`` column.

    The threshold allows a pair a budget of differing shingles proportional to their set sizes. A text's
    slack is its share of that budget minus its unique shingles, so two texts can match only if their slacks
    sum to at least 0. Slack is only worth computing for multi-block buckets and is null elsewhere.
    """
    unresolved = members.where("size > 2")
    is_large_bucket = col("size") > minhash.block_size
    if unresolved.where(is_large_bucket).isEmpty():
        return unresolved.withColumn("slack", lit(None).cast("long"))
    large_bucket_sets = shingle_sets.join(
        broadcast_if_small(
            materialize(unresolved.where(is_large_bucket).select("node").distinct())
        ),
        "node",
    )
    large_bucket_sets = large_bucket_sets.withColumn("digest", xxhash64("shingles"))
    by_shingle = large_bucket_sets.select(
        "node", "digest", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.min("node").alias("node"),
        F.min("digest").alias("digest"),
        F.count("*").alias("texts"),
    )
    budgets = large_bucket_sets.select(
        "node",
        "digest",
        ((100 - minhash.min_percent) * col("n_shingles")).alias("slack"),
    )
    penalties = doc_frequencies.where("texts = 1").select(
        "node", "digest", lit(-100 - minhash.min_percent)
    )
    node_slack = (
        budgets.union(penalties)
        .groupBy("node", "digest")
        .agg(F.sum("slack").alias("slack"))
    )
    node_slack = materialize(
        node_slack.groupBy("node").agg(F.max("slack").alias("slack"))
    )

    large_bucket_members = materialize(
        join_lookup(unresolved.where(is_large_bucket), node_slack, "node")
    )
    max_slack = materialize(
        large_bucket_members.groupBy("bucket").agg(F.max("slack").alias("most"))
    )
    candidates = (
        join_lookup(large_bucket_members, max_slack, "bucket")
        .where("slack + most >= 0")
        .drop("most")
    )
    return union_all([candidates, unresolved.where(~is_large_bucket)])


def _tiles(members: DataFrame, roots: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign the members of multi-component buckets to tiles, the pairs of blocks to compare.

    A bucket's blocks have three tiers: its largest component (2), other members with negative slack (1)
    and the rest (0). Tiers 1 and 2 are never paired with themselves, which avoids all-pairs comparisons
    within large groups of templated texts or near-duplicates.
    """
    labelled = join_lookup(members, roots, "node", how="left")
    labelled = labelled.withColumns(
        {"component": coalesce("root", "node"), "is_aloof": col("slack") < 0}
    )
    counts = F.count("*").alias("size"), count_if("is_aloof").alias("aloof")
    buckets = (
        labelled.groupBy("bucket", "component")
        .agg(*counts)
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "aloof", "component")).alias("main"),
            F.sum("size").alias("size"),
            F.sum("aloof").alias("aloof"),
        )
    )
    tier_sizes_expr = "array(size - main.size - aloof + main.aloof, aloof - main.aloof, main.size) as tier_sizes"
    multi_component_buckets = buckets.where("size > main.size").selectExpr(
        "bucket", "main.component as main", tier_sizes_expr
    )

    def block_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    tier = expr("case when component = main then 2 when is_aloof then 1 else 0 end")
    tier_sizes = col("tier_sizes")
    tier_offsets = array(
        *accumulate(
            (_block_count(tier_sizes[i], minhash) for i in range(3)), initial=lit(0)
        )
    )
    upper_range_start = when(tier > 0, tier_offsets[tier + 1]).otherwise(0)
    partner_blocks = concat(
        block_range(tier_offsets[0], tier_offsets[tier]),
        block_range(upper_range_start, tier_offsets[3]),
    )
    block = tier_offsets[tier] + _block_id(tier_sizes[tier], minhash)
    paired = join_lookup(
        labelled, materialize(multi_component_buckets), "bucket"
    ).withColumn("block", block)
    tile_expr = "struct(bucket, least(block, partner) as low, greatest(block, partner) as high) as group"
    paired = paired.withColumn("partner", explode(partner_blocks))
    return paired.selectExpr(
        "node", "n_shingles", "bitmap", "component", "block", tile_expr
    )


def _field_to_numpy(members: list[dict], name: str) -> np.ndarray:
    return np.array([member[name] for member in members])


def _select_star_edges(
    minhash: MinHash, members: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Connect each member of a block to its highest-degree candidate match, which may be itself."""
    indices = np.arange(len(members))
    adjacency = minhash.may_be_linked(members, indices)
    by_degree = np.argsort(-adjacency.sum(axis=1), kind="stable")
    return indices, by_degree[adjacency[:, by_degree].argmax(axis=1)]


def _select_cross_component_edges(
    minhash: MinHash, members: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs between a tile's two blocks that are still in different components."""
    tile = members[0]["group"]
    blocks = _field_to_numpy(members, "block")
    components = _field_to_numpy(members, "component")
    low_indices = np.flatnonzero(blocks == tile["low"])
    is_cross_component = (blocks == tile["high"]) & (
        components[low_indices, None] != components
    )
    rows, high_indices = np.nonzero(
        is_cross_component & minhash.may_be_linked(members, low_indices)
    )
    return low_indices[rows], high_indices


def _generate_candidate_edges(
    members: DataFrame,
    select_edges: Callable[[list[dict]], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return the distinct edges from ``select_edges``, which maps each ``group`` to two arrays of member indices."""

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("group")):
            members = list(group)
            endpoints = _field_to_numpy(members, "node")[
                np.stack(select_edges(members))
            ]
            yield from zip(
                *np.sort(endpoints[:, endpoints[0] != endpoints[1]], axis=0).tolist(),
                strict=True,
            )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, 1 << 16)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), _EDGE_SCHEMA)

    sorted_members = members.repartition("group").sortWithinPartitions("group", "node")
    return sorted_members.mapInArrow(
        iter_edge_batches, "node long, other long"
    ).distinct()


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the edges whose exact Jaccard similarity meets the threshold."""
    shingle_sets = shingle_sets.select("node", "shingles")
    pairs = edges.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    intersection_size = F.size(array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = (F.size("shingles") + F.size("other_shingles")).cast("long")
    return pairs.where(
        (100 + minhash.min_percent) * intersection_size
        >= minhash.min_percent * total_size
    ).select("node", "other")


def _connected_components(links: DataFrame) -> DataFrame:
    """Find connected components, first contracting each hash partition of the edges to stars to save iterations."""
    links = materialize(links.where("node != other"))
    partition_id = pmod(
        xxhash64("node", "other"), lit(1 + links.count() // _EDGES_PER_TASK)
    )
    return find_connected_components(
        links.withColumn("share", partition_id)
        .groupBy("share")
        .applyInArrow(_contract_edges, links.schema)
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links[name].to_numpy() for name in _EDGE_SCHEMA.names], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table([nodes, nodes[roots]], schema=_EDGE_SCHEMA)
