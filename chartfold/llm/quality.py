"""Document quality classifier trained with positive-unlabelled (PU) learning.

The corpus is a mixture of high-quality text, whose proportion is the class prior, and low-quality
text. The negative-class risk can therefore be estimated without negative examples, as the loss on
the corpus minus the prior times the loss on trusted text. Training minimises the resulting risk
while keeping that estimate non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017). It alternates
with estimating the prior from the top-scoring documents (Garg, Wu, Smola, Balakrishnan and Lipton,
2021).

Each pass uses every unlabelled document: tasks run gradient descent on their own rows, and their
weights are averaged. Only a bounded sample of trusted feature vectors is sent to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, lit, stddev_pop, xxhash64

from chartfold.llm.quality_features import FEATURES, measure
from chartfold.llm.sampling import sample_examples
from chartfold.llm.tasks import (
    flat_map_batches,
    checkpoint_and_free_shuffles,
    unpack_row,
    pack_row,
    with_text_result,
)
from chartfold.operators.keys import null_safe_join

MIN_QUALITY_SCORE = 0.7

_TRAINING_PASSES = 4
_INITIAL_PRIOR = 0.5
_MINIBATCH_SIZE = 512
_MIN_STEPS = 200
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = np.append(np.full(len(FEATURES), 1e-3), 0)
# Bin width and maximum absolute value of the margin histogram.
_BIN_WIDTH, _WIDEST_MARGIN = 0.1, 50.0
# Failure probability of the confidence bounds used to estimate the prior.
_PRIOR_RISK = 0.1
# Prevents small deviations in a low-variance feature from being scaled into outliers.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features. The last element of ``weights`` is the bias."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def accepting_all(cls) -> QualityModel:
        zeros = np.zeros(len(FEATURES))
        return cls(zeros, zeros + 1, np.append(zeros, _WIDEST_MARGIN), 1.0)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self.centre) / self.spread, np.ones(len(features))]
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread @ self.weights[
            :-1
        ] + self.weights[-1]

    def score(self, text: bytes) -> float:
        features = measure(text)
        return 0.0 if features is None else float(_sigmoid(self.margins(features)))


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_trusted: int = 20_000,
) -> QualityModel:
    """Fit a model on all ``docs``, using those whose key is in ``trusted`` as positive examples.

    At most ``max_trusted`` positives are sampled, by text hash. Texts are deduplicated so that
    frequent ones are not penalised as low quality. Texts with no words are ignored, and a null key
    is never trusted. If there are no positives, the model accepts every text that has at least one
    word.
    """
    texts_df = docs.select(key, text, xxhash64(text)).toDF("key", "text", "draw")
    features_df = with_text_result(
        texts_df, "measures", "ARRAY<FLOAT>", measure, "text"
    ).drop("text")
    trusted_keys_df = (
        trusted.select(col(key).alias("key"), lit(True).alias("good"))
        .dropna()
        .distinct()
    )
    labelled_df = null_safe_join(
        features_df.filter("measures IS NOT NULL"), trusted_keys_df, ["key"], "left"
    )
    # Partition and sort by hash so that every batch is an unbiased sample of the corpus.
    corpus_df = labelled_df.groupBy("draw", "measures").agg(
        bool_or("good").alias("good")
    )
    corpus_df = checkpoint_and_free_shuffles(corpus_df.sortWithinPartitions("draw"))

    positives_df = corpus_df.filter("good")
    positives = np.array(
        sample_examples(positives_df, col("draw"), col("measures"), max_trusted)
    )
    if not len(positives):
        return QualityModel.accepting_all()

    corpus_df = corpus_df.select("measures")
    mean, stddev = corpus_df.agg(
        _aggregate_elementwise(avg, "measures"),
        _aggregate_elementwise(stddev_pop, "measures"),
    ).first()
    initial_weights = np.zeros(len(FEATURES) + 1)
    model = QualityModel(
        np.array(mean),
        np.maximum(stddev, _MIN_FEATURE_SCALE),
        initial_weights,
        _INITIAL_PRIOR,
    )
    for _ in range(_TRAINING_PASSES):
        model = replace(
            model, weights=_train_and_average_weights(corpus_df, positives, model)
        )
        model = replace(model, prior=_estimate_prior(corpus_df, positives, model))
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace a 0-1 score column based only on the text. Null or blank texts score 0."""
    return with_text_result(docs, output, "DOUBLE", model.score, text)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    scored_df = score_quality(
        docs.select(pack_row(docs), col(text).alias("text")), model
    )
    return unpack_row(scored_df.filter(col("score") >= min_score))


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    A negative-class risk estimate below zero indicates overfitting. In that case, return the
    negated gradient of that estimate, so that the descent step increases it.
    """

    def mean_score_and_grad(inputs: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)

    (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
        mean_score_and_grad(positives),
        mean_score_and_grad(unlabelled),
    )
    negative_risk = unlabelled_score - prior * positive_score
    negative_grad = unlabelled_grad - prior * positive_grad
    return (
        negative_grad - prior * positive_grad if negative_risk >= 0 else -negative_grad
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _aggregate_elementwise(
    agg_func, col_name: str, length: int = len(FEATURES)
) -> Column:
    """Aggregate an array column elementwise, rounding off noise caused by summation order."""
    return array(
        *(F.round(agg_func(col(col_name)[index]), 5) for index in range(length))
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["measures"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _train_and_average_weights(
    corpus_df: DataFrame, positives: np.ndarray, model: QualityModel
) -> np.ndarray:
    """Run RMSProp on each batch independently and average the results, weighted by row count."""
    positive_inputs = model.inputs(positives).astype(np.float32)

    def train_on_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        unlabelled_inputs = model.inputs(_to_feature_matrix(batch))
        weights = model.weights
        mean_sq_grad = 0.0
        num_steps = max(math.ceil(batch.num_rows / _MINIBATCH_SIZE), _MIN_STEPS)
        for step in range(num_steps):
            indices = np.arange(_MINIBATCH_SIZE) + step * _MINIBATCH_SIZE
            minibatches = (
                inputs[indices % len(inputs)]
                for inputs in (positive_inputs, unlabelled_inputs)
            )
            grad = (
                risk_gradient(weights, *minibatches, model.prior)
                + _WEIGHT_DECAY * weights
            )
            mean_sq_grad += (grad @ grad - mean_sq_grad) * max(1 / (step + 1), 0.05)
            weights = weights - _LEARNING_RATE * grad / math.sqrt(mean_sq_grad + 1e-12)
        yield pa.record_batch(
            {"rows": [batch.num_rows], "sum": [weights * batch.num_rows]}
        )

    batch_weights_df = flat_map_batches(
        corpus_df, "rows BIGINT, sum ARRAY<DOUBLE>", train_on_batch
    )
    num_rows, weighted_sum = batch_weights_df.agg(
        F.sum("rows"), _aggregate_elementwise(F.sum, "sum", len(model.weights))
    ).first()
    return np.array(weighted_sum) / num_rows


def _estimate_prior(
    corpus_df: DataFrame, positives: np.ndarray, model: QualityModel
) -> float:
    """Estimate the class prior using best bin estimation.

    For a margin threshold that excludes all negatives, the prior is the fraction of the corpus
    above it divided by the fraction of positives above it. Other thresholds overestimate the prior,
    so the one with the lowest upper confidence bound is used.
    """
    last_bin = round(2 * _WIDEST_MARGIN / _BIN_WIDTH)

    def assign_bins(features: np.ndarray) -> np.ndarray:
        return np.clip(
            (_WIDEST_MARGIN - model.margins(features)) // _BIN_WIDTH, 0, last_bin
        ).astype(int)

    binned_df = flat_map_batches(
        corpus_df,
        "bin BIGINT",
        lambda batch: [
            pa.record_batch({"bin": assign_bins(_to_feature_matrix(batch))})
        ],
    )
    bin_indices, counts = zip(*binned_df.groupBy("bin").count().collect())
    unlabelled_tail = np.cumsum(np.bincount(bin_indices, counts, last_bin + 1))
    positive_tail = np.cumsum(
        np.bincount(assign_bins(positives), minlength=last_bin + 1)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * n[-1]))
        for n in (unlabelled_tail, positive_tail)
    )
    unlabelled_tail, positive_tail = (
        n[positive_tail > 0] / n[-1] for n in (unlabelled_tail, positive_tail)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)
