from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartfold.llm import near_duplicates, sql
from chartfold.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from chartfold.llm.parity_sketch import ShingleSimilarity, build_compact_sketch
from tests.llm import corpus
from tests.support import to_multiset


def reference_group_near_duplicates(
    rows: list[tuple], width: int, threshold: Fraction
) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets, groups = [extract_shingles(text) for _, text in rows], [
        {n} for n in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return Counter(zip((row[0] for row in rows), map(len, shingle_sets), component_ids))


def make_near_duplicate_texts() -> list[str]:
    """Build near-threshold groups, a transitive chain, boilerplate-heavy texts and short texts."""
    base_texts = [
        corpus.generate_text(n, size) for n, size in enumerate((30, 80, 200, 600))
    ]
    texts = [
        corpus.apply_random_edits(base, n, n * len(base) // 3500)
        for base in base_texts
        for n in range(20)
    ]
    chain_words = corpus.generate_text("chain", 400).split()
    boilerplate = corpus.generate_text("passage", 100)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 9)]
    texts += [
        f"{boilerplate} {corpus.generate_text(-n, 4 + n // 2)}" for n in range(60)
    ]
    return texts + [" ".join("abcdefghijklmn"[:size]) for size in range(1, 15)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 700), st.floats(0, 1), st.sampled_from(["1/2", "4/5", "9/10", "1"])
)
def test_pairs_at_threshold_pass_both_sketch_filters(overlap, split_ratio, threshold):
    similarity = ShingleSimilarity(threshold=Fraction(threshold))
    diff_size = overlap // similarity.threshold - overlap
    hashes = np.random.default_rng(overlap).integers(
        0, 2**64, overlap + diff_size, np.uint64
    )
    left = hashes[: overlap + int(diff_size * split_ratio)]
    right = hashes[int(diff_size * split_ratio) :]

    sketches = [
        np.frombuffer(build_compact_sketch(side), np.uint64) for side in (left, right)
    ]
    assert similarity.may_link(len(left), sketches[0], len(right), sketches[1])
    assert any(
        len(np.intersect1d(left_keys, right_keys))
        >= max(left_min_matches, right_min_matches, 1)
        for left_keys, left_min_matches in similarity.join_keys(left)
        for right_keys, right_min_matches in similarity.join_keys(right)
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))]
)
def test_groups_match_brute_force_reference(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 8)
    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_MEMBER", 1 if width == 3 else 1000)
    rows = corpus.make_edge_case_documents() + list(
        enumerate(make_near_duplicate_texts(), 100)
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows), "component_id"
    )
    groups_df = find_near_duplicate_groups(docs, ShingleSimilarity(width, threshold))
    assert to_multiset(groups_df) == reference_group_near_duplicates(
        rows, width, threshold
    )


def test_keeps_one_row_per_group_without_all_pairs_comparison(cluster, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_close_pairs", lambda *_: pytest.fail("compared all pairs")
    )
    edge_cases = corpus.make_edge_case_documents()
    base_text = corpus.generate_text("base", 150)
    duplicates = [
        (n, corpus.apply_random_edits(base_text, n, 1)) for n in range(1000, 2500)
    ]
    deduped_df = drop_near_duplicates(
        corpus.with_conflicting_columns(
            corpus.create_df(cluster, edge_cases + duplicates)
        )
    )
    dropped = [
        edge_cases[4],
        (50, corpus.generate_text("twice", 150)),
        (None, corpus.generate_text("twice", 150)),
    ]
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(
        edge_cases + duplicates[:1]
    ) - Counter(dropped)
    assert corpus.preserves_conflicting_columns(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(corpus.create_df(spark, [])).collect() == []


def test_threshold_must_be_between_zero_and_one():
    assert ShingleSimilarity(threshold=0.8) == ShingleSimilarity()
    with pytest.raises(ValueError, match="threshold"):
        ShingleSimilarity(threshold=80)
