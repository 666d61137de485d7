import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from chartfold.llm.mixing import (
    allocate_token_budget,
    assign_round_robin_weights,
    truncate_to_words,
    mix,
    word_count,
)
from tests.llm import corpus

TOKEN_COUNTS_SCHEMA = "doc_id BIGINT, source STRING, tokens BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_token_targets(sizes: dict, weights: dict, share: float = 1.0) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    remaining = share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        tokens_per_weight = remaining / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(tokens_per_weight * weights[source], 3 * sizes[source])
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if tokens_per_weight * weights[source] > 3 * sizes[source]
        }
        remaining, uncapped = remaining - sum(map(targets.get, capped)), (
            uncapped - capped if capped else ()
        )
    return targets


def reference_cyclic_weights(sources) -> dict:
    sorted_sources = sorted(set(sources), key=lambda source: (source is None, source))
    return {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}


def assert_meets_targets(
    rows: list, source_by_id: dict, weights: dict, share: float = 1.0
) -> None:
    sizes = Counter()
    allocated = Counter()
    truncated_counts = Counter()
    for row in rows:
        sizes[source_by_id[row.doc_id]] += row.size
        allocated[source_by_id[row.doc_id]] += row.taken
        truncated_counts[source_by_id[row.doc_id]] += row.taken % max(row.size, 1) > 0
    targets = reference_token_targets(sizes, weights, share)
    for row in rows:
        source, epochs = source_by_id[row.doc_id], row.target // max(row.source_size, 1)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert all(
        abs(allocated[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes
    )
    assert max(truncated_counts.values()) <= 1


def test_assigns_weights_in_code_point_order_with_nulls_last(cluster):
    sources = ["b", "B", None, "", "src10", "src2", "￮", "🙂", "b"]
    docs = corpus.create_df(cluster, [(source,) for source in sources], "source STRING")
    assert dict(
        assign_round_robin_weights(docs, (1, 2, 3)).collect()
    ) == reference_cyclic_weights(sources)


@pytest.mark.parametrize("share", [0.3, 1.0, 5.0])
def test_allocates_exact_budgets_and_redistributes_excess(cluster, share):
    doc_counts = {
        "hot": 900,
        "middle": 200,
        "small": 40,
        "tiny": 2,
        None: 150,
        "unlisted": 30,
        "unwanted": 30,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, n * 37 % 101 or None) for n, source in enumerate(sources)] + [
        (None, "blank", 0)
    ]
    weights = {
        "hot": 1,
        "middle": 3,
        "small": 2,
        "tiny": 9,
        None: 1,
        "blank": 2,
        "unwanted": 0,
        "absent": 5,
    }
    docs = corpus.with_conflicting_columns(
        corpus.create_df(cluster, rows, TOKEN_COUNTS_SCHEMA), "taken", "size"
    )
    weights_df = corpus.create_df(cluster, list(weights.items()), WEIGHTS_SCHEMA)
    allocation_df = allocate_token_budget(docs, weights_df, col("tokens"), share)
    assert_meets_targets(
        allocation_df.collect(), {row[0]: row[1] for row in rows}, weights, share
    )
    assert allocation_df.count() == len(rows) and corpus.preserves_conflicting_columns(
        allocation_df
    )


def test_mix_matches_allocation_regardless_of_partitioning(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in corpus.make_edge_case_documents()]
    rows += [(n, corpus.generate_text(n, 300), None) for n in range(100, 130)] + [
        (7, "one two three", "copies")
    ] * 900
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    )
    weights_df = assign_round_robin_weights(docs, (1, 2, 3))
    allocated_words = Counter()
    actual_words = Counter()
    for row in allocate_token_budget(docs, weights_df, word_count("text")).collect():
        allocated_words[row.doc_id, row.source] += row.taken
    mixed_df = mix(docs.repartition(2), weights_df)
    for row in mixed_df.collect():
        actual_words[row.doc_id, row.source] += len(row.text.encode().split())
        assert row.text.strip() and row.epoch in range(3)
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    assert actual_words == allocated_words and mixed_df.columns == [
        *docs.columns,
        "epoch",
    ]


def test_truncation_preserves_whitespace(spark):
    truncated_cols = (
        truncate_to_words(lit("\n a\xa0b \t 🙂c\r\nd "), lit(count))
        for count in (1, 2, 3)
    )
    assert spark.range(1).select(*truncated_cols).first() == (
        "\n a\xa0b",
        "\n a\xa0b \t 🙂c",
        "\n a\xa0b \t 🙂c\r\nd",
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no tokens"])
def test_empty_input_allocates_no_tokens(spark, rows):
    docs = corpus.create_df(spark, rows, TOKEN_COUNTS_SCHEMA)
    allocation_df = allocate_token_budget(
        docs, assign_round_robin_weights(docs, (1, 2)), col("tokens")
    )
    assert allocation_df.collect() == [(*row, 0, 0, 0.0, 0) for row in rows]
