from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from changelake.llm.queries import shard_assignments
from changelake.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import documents, make_document_rows, make_edge_case_rows, prose


def assert_shards_balanced_and_contiguous(assignments: list, num_shards: int) -> None:
    by_shard = defaultdict(list)
    for row in assignments:
        by_shard[row.shard].append(row)
    target_size = sum(row.size for row in assignments) / num_shards
    tolerance = max(0.004 * target_size, *(row.size for row in assignments))
    assert by_shard.keys() <= set(range(num_shards))
    for shard in range(num_shards):
        assert abs(sum(row.size for row in by_shard[shard]) - target_size) <= tolerance
        assert sorted(row.slot for row in by_shard[shard]) == list(
            range(len(by_shard[shard]))
        )


def test_sharding_preserves_corpus_and_balances_shards(spark, corpus_dir, corpus):
    assignments = shard_assignments(spark, corpus_dir).collect()

    assert sorted(row[:3] for row in assignments) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text, *_ in corpus
    )
    assert_shards_balanced_and_contiguous(assignments, 40)


def test_duplicates_are_split_across_shards_and_large_shards_across_partitions(spark):
    rng = random.Random(4)
    rows = make_document_rows(
        [*(prose(rng, 5) for _ in range(1500)), *["copied " * 9] * 1500]
    )
    rows += [(7, "repeated " * 7, "en", "web")] * 1500

    sharded_df = shard_documents(documents(spark, rows), 9, task_bytes=12_000)

    assert sharded_df.rdd.getNumPartitions() > 9
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 9)


def test_edge_case_rows_are_assigned_slots_with_one_shuffle(spark):
    sharded_df = shard_documents(
        documents(spark, make_edge_case_rows(), "slot shard key weight _key _part"), 40
    )

    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert Counter(row[:4] for row in sharded_df.collect()) == Counter(
        make_edge_case_rows()
    )
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 40)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        shard_documents(documents(spark, make_document_rows("abcdef")), 3),
        str(tmp_path / "shards"),
    )

    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
