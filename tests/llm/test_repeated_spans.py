import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from chartfold.llm.minimizers import Minimizers
from chartfold.llm.repeated_spans import remove_repeated_spans
from chartfold.llm.suffix_sort import DIFFERENCE_COVERS, SuffixSorter
from tests.llm import corpus


def reference_remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    contents = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(c[n : n + length]) for n in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    results = []
    for content, hashes in zip(contents, hashes_by_doc):
        removal_mask = np.zeros(len(content), bool)
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removal_mask[start : start + length] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", removal_mask.tobytes())
        ]
        results.append(
            (spans, np.frombuffer(content, np.uint8)[~removal_mask].tobytes())
        )
    return results


def assert_removal_matches_reference(docs, length: int, **options) -> list:
    rows = remove_repeated_spans(docs, length, **options).collect()
    assert len(rows) == docs.count()
    actual = [
        (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == reference_remove_repeated_spans([row.text for row in rows], length)
    return rows


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 2, 5, 13, 40, 61, 113, 171, 400]))
def test_sorts_suffixes_and_flags_ties(seed, depth):
    rng = random.Random(seed)
    data = bytearray(bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, 90))) * 1500)[
        :1500
    ]
    for _ in range(rng.randint(0, 4)):
        data[rng.randrange(len(data))] = rng.randrange(3)
    suffixes = np.arange(len(data) - depth + 1)
    buckets = SuffixSorter(bytes(data), depth).sorted_buckets(suffixes, bucket_size=100)
    suffix_array, differs_from_previous = map(np.concatenate, zip(*buckets))

    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(suffixes) and prefixes == sorted(prefixes)
    assert list(differs_from_previous) == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize("width", [1, 7, 30])
def test_equal_windows_share_bucket_regardless_of_offset(width):
    text = (corpus.generate_text(0, 7000) * 2 + "ab" * 500).encode()
    bucket_by_window, previous_stop = {}, 0
    for bucket, start, stop, may_repeat in Minimizers(40, width).runs(text):
        windows = {text[n : n + 40] for n in range(start, stop)}
        assert start == previous_stop and (may_repeat or len(windows) == stop - start)
        assert all(
            bucket_by_window.setdefault(window, bucket) == bucket for window in windows
        )
        previous_stop = stop
    assert previous_stop == len(text) - 39


def test_handles_edge_case_rows_and_boundary_conditions(cluster):
    def make_texts_with_shared_span(seed: str, size: int) -> list[str]:
        return [f"{n}{corpus.generate_text(seed, 200)[:size]}{n}" for n in range(2)]

    text_to_split = corpus.generate_text("halves", 200)[:600]
    repeated_span = corpus.generate_text("inner", 100)
    texts = [
        *make_texts_with_shared_span("short", 399),
        *make_texts_with_shared_span("exact", 400),
        text_to_split,
        text_to_split[:300],
        text_to_split[300:],
    ]
    texts += [
        f"{repeated_span}|{repeated_span}",
        "y" * 400,
        "z" * 401,
        "abc" * 300,
        f"{'é' * 199}xè",
        f"{'é' * 199}xê",
    ]
    docs = corpus.create_df(
        cluster, corpus.make_edge_case_documents() + list(enumerate(texts, 100))
    )
    rows = assert_removal_matches_reference(
        corpus.with_conflicting_columns(docs, "kept_bytes"), 400
    )
    assert all(
        row[name] == "mine" for row in rows for name in corpus.CONFLICTING_COLUMNS
    )


def test_splits_skewed_buckets_without_missing_repeated_spans(cluster):
    line = corpus.generate_text("line", 14)[:90]
    passage = corpus.generate_text("passage", 40)
    texts = [
        f"{corpus.generate_text(n, 25)} {(line, passage)[n % 2]} {corpus.generate_text(-n, 25)}"
        for n in range(150)
    ]
    docs = corpus.create_df(
        cluster, list(enumerate(texts + texts[:2] * 20 + ["a" * 500]))
    )
    assert_removal_matches_reference(docs, 120, bucket_bytes=1000)


def test_empty_input_returns_no_rows(spark):
    assert_removal_matches_reference(corpus.create_df(spark, []), 400)
