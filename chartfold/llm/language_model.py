"""A byte-trigram model that scores the likelihood of a text in each language."""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from chartfold.llm.tasks import flat_map_batches, utf8

MAX_LANGUAGES = 256

_NGRAM_HASH_BITS = 16
_NGRAM_SIZE = 3
# Interpolation weight of the all-language average in each language's trigram distribution.
_SMOOTHING_WEIGHT = 0.05
_CHUNK_SIZE = 2**16
# Lowercases ASCII letters and maps all other ASCII characters to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Stores ``log_chances[language, trigram]`` over a fixed number of trigram hash buckets."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return per-language log-likelihoods up to a constant; None if the text has no letters."""
        chunk_sums = [
            self.log_chances.take(trigrams, axis=1).sum(axis=1)
            for trigrams in _iter_trigram_hashes(text)
        ]
        # Each byte appears in three trigrams but should only be counted once.
        return (
            np.sum(chunk_sums, axis=0, dtype=float) / _NGRAM_SIZE
            if chunk_sums
            else None
        )


def fit_language_model(
    docs: DataFrame, language: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit a model from trigram counts, ignoring rows with no label or no letters.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels, to bound the model size.
    """
    labelled = docs.select(col(language).alias("language"), utf8(text).alias("bytes"))
    batch_counts = flat_map_batches(
        labelled.dropna(), "language STRING, gram BIGINT, n BIGINT", _count_trigrams
    )
    totals = batch_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    counts_table = totals.groupBy("language").agg(
        collect_list(struct("gram", "n")).alias("counts")
    )
    counts_table = counts_table.orderBy("language").limit(MAX_LANGUAGES + 1).toArrow()
    if counts_table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"{language} holds more than {MAX_LANGUAGES} languages")

    freqs = np.zeros((counts_table.num_rows, 2**_NGRAM_HASH_BITS))
    for language_freqs, entries in zip(freqs, counts_table["counts"]):
        trigrams, counts = (field.to_numpy() for field in entries.values.flatten())
        language_freqs[trigrams] = counts / counts.sum()
    # Trigrams unseen in training get the same score in every language.
    mean_freqs = (freqs.sum(axis=0) + 2.0 ** (-2 * _NGRAM_HASH_BITS)) / max(
        len(freqs), 1
    )
    ratios = (1 - _SMOOTHING_WEIGHT) * freqs / mean_freqs + _SMOOTHING_WEIGHT
    return LanguageModel(
        tuple(counts_table["language"].to_pylist()), np.log(ratios).astype(np.float32)
    )


def _iter_trigram_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Yield chunks of trigram hashes, after normalizing to single spaces around each word."""
    normalized = np.frombuffer(
        b" " + text.translate(_LETTER_TRANSLATION_TABLE) + b" ", np.uint8
    )
    is_letter = normalized != ord(" ")
    normalized = normalized[np.append(True, is_letter[1:] | is_letter[:-1])]
    for start in range(0, len(normalized) - _NGRAM_SIZE + 1, _CHUNK_SIZE):
        chunk = normalized[start : start + _CHUNK_SIZE + _NGRAM_SIZE - 1].astype(
            np.uint32
        )
        packed = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        yield (packed * np.uint32(0x9E3779B1) >> (32 - _NGRAM_HASH_BITS)).astype(
            np.intp
        )


def _count_trigrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts_by_language = defaultdict(list)
    for language, text in zip(*batch.to_pydict().values()):
        texts_by_language[language].append(text)
    for language, texts in texts_by_language.items():
        counts = np.zeros(2**_NGRAM_HASH_BITS, np.int64)
        for text in texts:
            for trigrams in _iter_trigram_hashes(text):
                np.add.at(counts, trigrams, 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "gram": seen,
                "n": counts[seen],
            }
        )
