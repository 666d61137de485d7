import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartfold.llm import sql
from chartfold.llm.exact_duplicates import drop_duplicates, mark_duplicates
from chartfold.llm.quotient_filter import QuotientFilter
from tests.llm import corpus
from tests.support import to_multiset

ROWS = corpus.make_edge_case_documents() + [
    (n, f"Text {n % 150}") for n in range(100, 400)
]
ROWS += [(n, ("hot", "HOT", "hot ")[n % 3]) for n in range(400, 700)]


def reference_mark_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``mark_duplicates`` rows, each with its original text appended."""
    groups, marked_rows = defaultdict(list), []
    for doc_id, text in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        groups[(text or "").encode().lower()].append((doc_id, text))
    for normalized, members in groups.items():
        group, digest = (members[0][0], len(members)), hashlib.sha256(
            normalized
        ).hexdigest()
        marked_rows += [
            (doc_id, *group, n == 0, digest, text)
            for n, (doc_id, text) in enumerate(members)
        ]
    return marked_rows


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 62),
    st.lists(st.lists(st.integers(0, 2**62 - 1)), min_size=1, max_size=5),
)
def test_merged_filters_count_every_fingerprint(bits, partitions):
    partitions = [np.array(part + part[:2], np.int64) % 2**bits for part in partitions]
    merged = QuotientFilter.merge(
        [QuotientFilter.of(part, bits) for part in partitions]
    )
    assert list(zip(*merged.entries())) == sorted(
        Counter(np.concatenate(partitions)).items()
    )
    assert merged == QuotientFilter.of(np.concatenate(partitions), bits)


def test_quotient_filter_stores_fingerprints_compactly():
    fingerprints = np.random.default_rng(0).integers(0, 2**40, 60_000)
    quotient_filter = QuotientFilter.of(np.append(fingerprints, [7] * 10**6), 40)
    assert (
        sum(len(field) for field in quotient_filter if isinstance(field, bytes))
        < 3.5 * 60_000
    )


@pytest.mark.parametrize(
    "bits", [60, 6], ids=["long fingerprints", "colliding fingerprints"]
)
def test_deduplication_is_exact_regardless_of_fingerprint_collisions(cluster, bits):
    docs = corpus.with_conflicting_columns(
        corpus.create_df(cluster, ROWS), "kept", "text_sha256"
    )
    expected = reference_mark_duplicates(ROWS)
    assert to_multiset(mark_duplicates(docs, bits=bits)) == Counter(
        row[:-1] for row in expected
    )

    deduped_df = drop_duplicates(docs, bits=bits)
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(
        (r[0], r[-1]) for r in expected if r[3]
    )
    assert deduped_df.columns == docs.columns and corpus.preserves_conflicting_columns(
        deduped_df
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(corpus.create_df(spark, [])).collect() == []
