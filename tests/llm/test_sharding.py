import re
import zlib
from collections import Counter, defaultdict

import pytest
from chartfold.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    assign_slots,
    write_shards,
)
from tests.llm import corpus
from tests.support import to_multiset


@pytest.fixture
def keys(spark):
    return spark.range(60_000).toDF("doc_id")


def assert_contiguous_positions(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, row.slot)
    ):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(
        assign_shards(keys, {0: 1, 4: 2, 9: 3}).groupBy("shard").count().collect()
    )
    assert counts == pytest.approx({0: 10_000, 4: 20_000, 9: 30_000}, rel=0.03)


@pytest.mark.parametrize(
    ("after", "end", "shard", "share"),
    [
        (5, "to", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from", 1, 1 / 4),
        ({0: 3, 1: 1, 2: 1, 3: 1}, "to", 0, 1 / 4),
    ],
    ids=["added", "removed", "reweighted"],
)
def test_resharding_minimizes_row_movement(keys, after, end, shard, share):
    reassigned_counts = dict(
        find_reassigned_rows(keys, 4, after).groupBy(f"{end}_shard").count().collect()
    )
    assert reassigned_counts == pytest.approx({shard: 60_000 * share}, rel=0.03)


def test_shard_assignment_is_independent_of_key_type(keys):
    with_string_key = keys.selectExpr("*", "string(doc_id) AS name")
    sharded = assign_shards(assign_shards(with_string_key, 7), 7, "name", "by_name")
    assert sharded.filter("shard != by_name").isEmpty()


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_count_or_weights(keys, shards):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(keys, shards)


def test_slots_are_contiguous_and_independent_of_partitioning(cluster):
    rows = (
        corpus.make_edge_case_documents()
        + [(7, "hot")] * 300
        + [(n, None) for n in range(500)]
    )
    docs = assign_shards(
        corpus.with_conflicting_columns(
            corpus.create_df(cluster, rows), "slot", "shard"
        ),
        3,
    )
    with_slots = assign_slots(docs)
    assert_contiguous_positions(with_slots.collect())
    assert to_multiset(with_slots.select("doc_id", "text")) == Counter(rows)
    assert to_multiset(with_slots) == to_multiset(assign_slots(docs.repartition(2)))
    assert corpus.preserves_conflicting_columns(with_slots)
    assert assign_slots(docs.limit(0)).collect() == []


def test_written_shards_match_shard_assignments(spark, target):
    docs = corpus.create_df(spark, corpus.make_edge_case_documents())
    write_shards(docs, 4, target)
    assert to_multiset(spark.read.parquet(target)) == to_multiset(
        assign_shards(docs, 4)
    )
