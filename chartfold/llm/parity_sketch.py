"""Parity sketches of word shingles for Jaccard similarity joins.

Each shingle is hashed and XORed into a sketch. Shared shingles cancel out, so the number of
positions where two sketches differ is at most the size of the sets' symmetric difference.
There are two forms:

- The *wide* sketch XORs each shingle's full hash into one of many 64-bit buckets. With more buckets
  than the maximum symmetric difference of a matching pair, some buckets must be equal, so they can
  be used as join keys.
- The *compact* sketch flips one bit per shingle in a fixed-size bit vector. The Hamming distance
  between two compact sketches prunes most false candidate pairs without reading their texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from chartfold.llm.tasks import splitmix64_finalize

COMPACT_SKETCH_BITS = 4096

# Growth factor between the upper bounds of consecutive size bands.
_BAND_GROWTH = 1.5
# Buckets beyond the pigeonhole minimum allow each set to skip its most frequent join keys.
_EXTRA_PARTS_RATIO = 0.25
_EXTRA_PARTS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle contains ``words`` words. Texts are split on ASCII whitespace, with A-Z lowercased.
    A text with fewer words produces one shingle. A text with no words produces the empty set and
    never matches. The join is exact at any threshold, but pruning is less effective below about 0.7.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and the threshold above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.words, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash of each distinct shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_size = min(self.words, len(words))
        hashes = word_hashes[: len(words) - shingle_size + 1]
        for start in range(1, shingle_size):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[start : start + len(hashes)]
            )
        hashes = np.sort(splitmix64_finalize(hashes))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def most_different(self, size: int | np.ndarray, other_size: int | np.ndarray):
        """Return the maximum symmetric difference for a matching pair of sets of these sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def may_link(
        self, size, sketch: np.ndarray, other_size, other_sketch: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is False where set sizes or compact sketches rule out a match."""
        distance = np.bitwise_count(sketch ^ other_sketch).sum(axis=-1, dtype=np.int64)
        return np.maximum(distance, abs(size - other_size)) <= self.most_different(
            size, other_size
        )

    def join_keys(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield, per size band, the wide sketch's join keys and how many a match must share.

        A pair is compared in the band of the smaller set, so each set emits keys for every band
        that could contain a match of equal or smaller size.
        """
        size, max_diff_by_num_buckets = len(hashes), {}
        for upper_bound in _iter_size_bands(math.ceil(size * self.threshold), size):
            max_diff = self.most_different(upper_bound, upper_bound // self.threshold)
            num_buckets = math.ceil(max_diff * (1 + _EXTRA_PARTS_RATIO)) + _EXTRA_PARTS
            max_match_size = (
                upper_bound if upper_bound < size else size // self.threshold
            )
            max_diff_by_num_buckets[num_buckets] = self.most_different(
                size, max_match_size
            )
        for num_buckets, max_diff in max_diff_by_num_buckets.items():
            keys = splitmix64_finalize(
                np.arange(num_buckets, dtype=np.uint64) + np.uint64(num_buckets << 32)
            )
            np.bitwise_xor.at(
                keys, (hashes % np.uint64(num_buckets)).view(np.int64), hashes
            )
            yield keys.view(np.int64), num_buckets - max_diff


def build_compact_sketch(hashes: np.ndarray) -> bytes:
    bit_indices = (hashes >> np.uint64(32)).view(np.int64) % COMPACT_SKETCH_BITS
    return np.packbits(
        np.bincount(bit_indices, minlength=COMPACT_SKETCH_BITS) & 1
    ).tobytes()


def _iter_size_bands(min_size: int, max_size: int) -> Iterator[int]:
    """Yield the upper bound of each size band that overlaps ``[min_size, max_size]``."""
    upper_bound = 0
    while upper_bound < max_size:
        upper_bound = int(upper_bound * _BAND_GROWTH) + 1
        if upper_bound >= min_size:
            yield upper_bound
