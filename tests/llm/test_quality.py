import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from chartfold.llm.quality import (
    filter_by_quality,
    fit_quality_model,
    risk_gradient,
    score_quality,
)
from tests.llm import corpus
from tests.support import to_multiset

# Transformations that generate synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "?! "),
    lambda text: text.replace(" ", " ~~ "),
    lambda text: "\n".join([text[:40]] * 30),
    lambda text: " ".join(str(zlib.crc32(word.encode())) for word in text.split()),
]


def test_risk_gradient_matches_finite_differences_with_non_negative_correction():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def estimate_gradient(loss_func) -> list[float]:
        return [
            (loss_func(weights + step) - loss_func(weights - step)) / 2e-6
            for step in np.eye(3) * 1e-6
        ]

    def mean_score(features: np.ndarray, w: np.ndarray) -> float:
        return np.mean(1 / (1 + np.exp(-features @ w)))

    def negative_class_risk(w: np.ndarray, prior: float) -> float:
        return mean_score(unlabelled, w) - prior * mean_score(positives, w)

    assert negative_class_risk(weights, 0.3) > 0 > negative_class_risk(weights, 0.9)
    expected_gradient = estimate_gradient(
        lambda w: 0.3 * (1 - mean_score(positives, w)) + negative_class_risk(w, 0.3)
    )
    assert risk_gradient(weights, positives, unlabelled, 0.3) == pytest.approx(
        expected_gradient
    )
    correction_gradient = estimate_gradient(lambda w: -negative_class_risk(w, 0.9))
    assert risk_gradient(weights, positives, unlabelled, 0.9) == pytest.approx(
        correction_gradient
    )


@pytest.mark.parametrize("junk", [0, 150, 1800])
def test_estimates_prior_and_filters_low_quality_without_negative_labels(spark, junk):
    clean_rows = [(n, corpus.generate_text(n, 40 + n % 200)) for n in range(1200)]
    corrupted_rows = [
        (-1 - n, TEXT_CORRUPTIONS[n % 4](corpus.generate_text(-n, 100)))
        for n in range(junk)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, clean_rows + corrupted_rows), "score", "measures"
    )
    model = fit_quality_model(
        docs, docs.filter("doc_id BETWEEN 0 AND 599"), max_trusted=400
    )
    assert model.prior == pytest.approx(1200 / (1200 + junk), abs=0.03)

    filtered_df = filter_by_quality(docs, model)
    label_counts = to_multiset(filtered_df.select(col("doc_id") >= 0))
    assert (
        label_counts[True,] >= 0.99 * len(clean_rows)
        and label_counts[False,] <= 0.02 * junk
    )
    assert filtered_df.dtypes == docs.dtypes and corpus.preserves_conflicting_columns(
        filtered_df
    )


def test_keeps_clean_text_with_many_unlabelled_duplicates(spark):
    rows = [(n, corpus.generate_text(min(n, 600), 60)) for n in range(1200)]
    docs = corpus.create_df(
        spark, rows + [(-n, TEXT_CORRUPTIONS[1](rows[n][1])) for n in range(1, 80)]
    )
    filtered_df = filter_by_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id BETWEEN 0 AND 299"))
    )
    assert to_multiset(filtered_df) == Counter(rows)


@pytest.mark.parametrize(
    "trusted", ["doc_id >= 50 OR doc_id IS NULL", "text IS NULL", "false"]
)
def test_scores_every_edge_case_row(spark, trusted):
    docs = corpus.create_df(spark, corpus.make_edge_case_documents())
    rows = score_quality(docs, fit_quality_model(docs, docs.filter(trusted))).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        corpus.make_edge_case_documents()
    )
    for row in rows:
        assert (0 < row.score <= 1) if (row.text or "").strip() else row.score == 0
        assert row.score >= 0.7 or row.doc_id not in (50, 51)


def test_empty_input_returns_no_rows(spark):
    docs = corpus.create_df(spark, [])
    assert score_quality(docs, fit_quality_model(docs, docs)).collect() == []
