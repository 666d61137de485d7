"""Language identification that combines a page's text, markup and host using Bayes' rule.

    P(language | page) ~ P(text | language) P(declared | language) P(language | host)

The last two factors are estimated from the input by summing each page's text-based language
probabilities (its votes), so declarations that templates set incorrectly get little weight. The
host prior is hierarchical: the corpus smooths a suffix such as ``de``, the suffix a domain, and the
domain a host. Each level excludes the pages of the next, so no page is counted twice or used as
evidence for itself.

Long texts dominate the posterior, while short or empty ones fall back on the other signals. Texts
are read once and never shuffled. Sums are aggregated map-side, so large hosts do not cause skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, substring_index, when

from chartfold.llm.language_model import LanguageModel
from chartfold.llm.markup import declared_language, host_of, visible_text
from chartfold.llm.tasks import (
    checkpoint_and_free_shuffles,
    unpack_row,
    with_batch_result,
    with_text_result,
)
from chartfold.operators.keys import null_safe_join

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "language STRING, confidence DOUBLE, text_language STRING"
_PREDICTION_COLUMNS = ("language", "confidence", "text_language")
_HOST_LEVELS = ("suffix", "domain", "host")
# Pseudo-count (in pages) of the parent level's prior, and the prior reliability of a declaration.
_SMOOTHING_PAGES = 4.0
_EVIDENCE_RELIABILITY = 0.9
# Second-level public suffixes under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}$"


def extract_page_signals(
    pages: DataFrame, html: str = "html", url: str = "url"
) -> DataFrame:
    """Add or replace the ``text``, ``declared`` and ``host`` columns for ``identify_languages``."""
    html_col = col(html)
    return pages.withColumns(
        {
            "text": visible_text(html_col),
            "declared": declared_language(html_col),
            "host": host_of(col(url)),
        }
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``language``, ``confidence`` and ``text_language`` for every row.

    The input needs the nullable columns ``text``, ``declared`` and ``host``. ``confidence`` is the
    posterior probability of ``language``. ``text_language`` is the text-only prediction, or ``und``
    if the text has no letters. Rows without any signal get ``und`` with confidence 0, as do all
    rows if the model has no languages. Ties are broken alphabetically by language. Duplicate rows
    are counted separately.
    """
    num_languages = len(model.languages)
    signals = df.select(struct(*keep_cols).alias("row"), "text", "declared", "host")
    if not num_languages:
        defaults = zip(_PREDICTION_COLUMNS, map(lit, (UNDETERMINED, 0.0, UNDETERMINED)))
        return unpack_row(signals.withColumns(dict(defaults)), *_PREDICTION_COLUMNS)

    def score_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        scores = model.log_likelihoods(text)
        return (
            (np.zeros(num_languages), np.zeros(num_languages))
            if scores is None
            else (scores, _softmax(scores))
        )

    score_schema = "logs ARRAY<DOUBLE>, votes ARRAY<DOUBLE>"
    pages = with_text_result(signals, "read", score_schema, score_text, "text")
    pages = checkpoint_and_free_shuffles(
        pages.select("row", "declared", "host", "read.*")
    )

    vote_sums = array(*(F.sum(col("votes")[index]) for index in range(num_languages)))
    group_votes = pages.groupBy("host", "declared").agg(vote_sums.alias("votes"))
    group_votes = checkpoint_and_free_shuffles(
        group_votes.withColumns(_extract_domain_and_suffix(col("host")))
    )
    contexts = group_votes.drop("votes")
    for level in (*_HOST_LEVELS, "declared"):
        contexts = null_safe_join(
            contexts,
            group_votes.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
            [level],
        )
    totals = dict(
        group_votes.groupBy(col("declared").isNotNull()).agg(vote_sums).collect()
    )
    declaring_votes, undeclared_votes = (
        np.array(totals.get(flag, np.zeros(num_languages))) for flag in (True, False)
    )

    predictions = with_batch_result(
        null_safe_join(
            pages, checkpoint_and_free_shuffles(contexts), ["host", "declared"]
        ),
        "verdict",
        _PREDICTION_SCHEMA,
        _LanguageSignalCombiner(
            model.languages, declaring_votes + undeclared_votes, declaring_votes
        ),
        struct(
            "logs",
            "votes",
            "declared",
            "host",
            *(f"{n}_votes" for n in (*_HOST_LEVELS, "declared")),
        ),
    )
    return unpack_row(predictions.select("row", "verdict.*"), *_PREDICTION_COLUMNS)


class _LanguageSignalCombiner:
    """Predicts languages for a batch of pages from text scores and aggregated context votes."""

    def __init__(
        self,
        languages: Sequence[str],
        all_votes: np.ndarray,
        declaring_votes: np.ndarray,
    ):
        self._languages = np.array(languages)
        self._declaring_votes = declaring_votes
        self._corpus_prior = (all_votes + 1) / (all_votes + 1).sum()

    def __call__(self, pages: pa.StructArray) -> pa.StructArray:
        log_likelihoods = _field_to_matrix(pages, "logs")
        page_votes = _field_to_matrix(pages, "votes")
        has_text = page_votes.any(axis=1)
        has_host, has_declaration = (
            pages.field(name).is_valid().to_numpy(zero_copy_only=False)
            for name in ("host", "declared")
        )
        prior = np.where(
            has_host[:, None],
            self._address_prior(pages, page_votes),
            self._corpus_prior,
        )
        declaration_probs = np.where(
            has_declaration[:, None], self._declaration_chance(pages, page_votes), 1.0
        )
        posterior = _softmax(
            log_likelihoods + np.log(prior) + np.log(declaration_probs)
        )

        has_signal = has_text | has_host | has_declaration
        predictions = (
            np.where(
                has_signal, self._languages[posterior.argmax(axis=1)], UNDETERMINED
            ),
            np.where(has_signal, posterior.max(axis=1), 0.0),
            np.where(
                has_text, self._languages[log_likelihoods.argmax(axis=1)], UNDETERMINED
            ),
        )
        return pa.StructArray.from_arrays(predictions, _PREDICTION_COLUMNS)

    def _address_prior(
        self, pages: pa.StructArray, page_votes: np.ndarray
    ) -> np.ndarray:
        prior = self._corpus_prior
        levels = [_field_to_matrix(pages, f"{name}_votes") for name in _HOST_LEVELS]
        for level_votes, child_votes in zip(levels, [*levels[1:], page_votes]):
            smoothed = (
                np.maximum(level_votes - child_votes, 0) + _SMOOTHING_PAGES * prior
            )
            prior = smoothed / smoothed.sum(axis=1, keepdims=True)
        return prior

    def _declaration_chance(
        self, pages: pa.StructArray, page_votes: np.ndarray
    ) -> np.ndarray:
        """Return the leave-one-out estimate of P(declared | language) for each page."""
        declared = pages.field("declared").to_numpy(zero_copy_only=False)
        prior = np.where(
            declared[:, None] == self._languages,
            _EVIDENCE_RELIABILITY,
            (1 - _EVIDENCE_RELIABILITY) / page_votes.shape[1],
        )
        matching_votes = np.maximum(
            _field_to_matrix(pages, "declared_votes") - page_votes, 0
        )
        declaring_votes = np.maximum(self._declaring_votes - page_votes, 0)
        return (matching_votes + _SMOOTHING_PAGES * prior) / (
            declaring_votes + _SMOOTHING_PAGES
        )


def _extract_domain_and_suffix(host: Column) -> dict[str, Column]:
    three_label_domain = when(
        host.rlike(_SECOND_LEVEL_SUFFIX_PATTERN), substring_index(host, ".", -3)
    )
    domain = three_label_domain.otherwise(substring_index(host, ".", -2))
    return {"domain": domain, "suffix": substring_index(host, ".", -1)}


def _field_to_matrix(pages: pa.StructArray, name: str) -> np.ndarray:
    return pages.field(name).flatten().to_numpy().reshape(len(pages), -1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
