"""All credentials in this file are synthetic test data, mostly randomly generated."""

import hashlib
import random
import re
import string
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chartfold.llm import crf
from chartfold.llm.secret_patterns import find_pattern_spans
from chartfold.llm.secret_scan import (
    find_secrets,
    fit_secret_tagger,
    redact_secrets,
    predict_spans,
)
from tests.llm import corpus

FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſwd",
    "Secret",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "AKIA",
    "ABCDEFG",
    "0a1b2c3d",
]


def reference_find_secret_spans(text: str, group: int = 2) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [
        (*m.span(group), "assign")
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def compute_path_scores(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[(crf.OUTSIDE, *path[:-1]), path].sum()
        for path in product(crf.TAGS, repeat=len(scores))
    }


@pytest.fixture(scope="module")
def tagger(spark) -> crf.LinearChainCRF:
    rows = corpus.make_edge_case_documents() + [
        (n, corpus.generate_text(n, 80)) for n in range(100, 600)
    ]
    return fit_secret_tagger(corpus.create_df(spark, rows))


@pytest.mark.parametrize("tokens", range(1, 9))
def test_viterbi_finds_highest_scoring_path(tokens):
    for seed in range(5):
        scores, transitions = (
            np.random.default_rng([seed, n]).normal(0, 2, (n, 3)) for n in (tokens, 3)
        )
        path_scores = compute_path_scores(scores, transitions)
        assert path_scores[tuple(crf.viterbi(scores, transitions))] == pytest.approx(
            max(path_scores.values())
        )


def test_marginals_match_brute_force_enumeration():
    scores, transitions = (
        np.random.default_rng(n).normal(0, 1, (n, 3)) for n in (5, 3)
    )
    path_scores = compute_path_scores(scores, transitions)
    marginals = np.zeros((5, 3))
    counts = np.zeros((3, 3))
    for path, score in path_scores.items():
        probability = np.exp(score) / np.exp(list(path_scores.values())).sum()
        marginals[range(5), path] += probability
        np.add.at(counts, ((crf.OUTSIDE, *path[:-1]), path), probability)
    actual_marginals, actual_counts = crf.compute_marginals(
        scores[:, None], transitions, np.array([crf.OUTSIDE])
    )
    assert np.allclose(actual_marginals[:, 0], marginals) and np.allclose(
        actual_counts, counts
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_patterns_drop_short_matches_and_use_code_point_offsets(text):
    assert find_pattern_spans(text) == reference_find_secret_spans(text)


def test_tagger_detects_unseen_formats_with_few_false_positives(tagger):
    rng = random.Random(1)

    def random_token(length: int) -> str:
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    templates = ["é家 {} 🙂", "X-Auth: Bearer {}", "MYSQL_PWD='{}'"]
    secrets = [
        rng.choice(
            [
                f"npm_{random_token(36)}",
                f"SG.{random_token(22)}.{random_token(43)}",
                random_token(28),
            ]
        )
        for _ in range(300)
    ]
    texts = [
        f"{corpus.generate_text(-n, 40)} {templates[n % 3].format(s)} {corpus.generate_text(s, 40)}"
        for n, s in enumerate(secrets)
    ]
    predicted_spans = predict_spans([text.encode() for text in texts], tagger)
    exact_matches = [
        [text[s.start : s.end] for s in spans] == [secret]
        for text, spans, secret in zip(texts, predicted_spans, secrets)
    ]
    assert np.mean(exact_matches) >= 0.9

    non_secrets = [
        "v2.14.3",
        "2024-03-01",
        "ana.7@mail.example.com",
        "10.2.33.4",
        "getElementById",
        "the password policy",
    ]
    clean_texts = [
        f"{corpus.generate_text(-n, 200)} {non_secrets[n % 6]} so".encode()
        for n in range(300)
    ]
    assert sum(map(len, predict_spans(clean_texts, tagger))) <= 3


def test_weak_password_detection_depends_on_context(tagger):
    texts = [
        f"{corpus.generate_text(0, 30)} {name} = Winter2031 so".encode()
        for name in ("passphrase", "title")
    ]
    assert [len(spans) for spans in predict_spans(texts, tagger)] == [1, 0]


def test_edge_case_rows_keep_all_pattern_spans_and_can_be_redacted(spark, tagger):
    long_text = (
        f"{'é ' * 200_000}token = '{'1a' * 10}' and Bearer q8Zr2LmX0vTn5KdW7pYs3HgB, so"
    )
    docs = corpus.create_df(
        spark, [*corpus.make_edge_case_documents(), (99, long_text)]
    )
    scanned = find_secrets(corpus.with_conflicting_columns(docs, "secrets"), tagger)
    rows = scanned.withColumn(
        "safe", redact_secrets(col("text"), col("secrets"), "#")
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert [
            span for span in row.secrets if span.kind != "tagged"
        ] == reference_find_secret_spans(row.text or "")
        assert row.safe == (
            f"{'é ' * 200_000}token = '#' and Bearer #, so"
            if row.doc_id == 99
            else row.text
        )


def test_empty_input_returns_no_rows(spark):
    docs = corpus.create_df(spark, [])
    assert find_secrets(docs, fit_secret_tagger(docs, examples=50)).collect() == []
