"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

A fingerprint's leading bits (its quotient) are stored implicitly as an index into the ``occupied``
bitmap: the n-th set bit corresponds to the n-th run of sorted remainders. The filter is immutable,
so runs are contiguous with no free slots. Counters are stored only for counts greater than one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FILTER_SCHEMA = (
    "quotient_bits BIGINT, remainder_bits BIGINT, occupied BINARY, run_ends BINARY, "
    "remainders BINARY, has_counter BINARY, counters BINARY"
)


class QuotientFilter(NamedTuple):
    """An exact multiset of fingerprints, which are non-negative integers of up to 62 bits."""

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    has_counter: bytes
    counters: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> QuotientFilter:
        """Build a filter that counts ``fingerprints``, which must be less than ``2 ** bits``."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size by summing their counts.

        Resizing is lossless because remainder bits become quotient bits.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter is already sorted, and the stable sort merges presorted runs efficiently.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_sorted(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts), bits
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        quotient_bits = min(len(fingerprints).bit_length(), bits - 1)
        remainder_bits = bits - quotient_bits
        quotients, remainders = np.divmod(fingerprints, 1 << remainder_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        slots = remainders.astype("<i8").view(np.uint8).reshape(-1, 8)
        return cls(
            quotient_bits,
            remainder_bits,
            _pack_bits(occupied),
            _pack_bits(np.diff(quotients, append=-1) != 0),
            slots[:, : _bytes_for_bits(remainder_bits)].tobytes(),
            _pack_bits(counts > 1),
            counts[counts > 1].astype("<i8").tobytes(),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slot_bytes = _bytes_for_bits(self.remainder_bits)
        slots = np.zeros((len(self.remainders) // slot_bytes, 8), np.uint8)
        slots[:, :slot_bytes] = np.frombuffer(self.remainders, np.uint8).reshape(
            -1, slot_bytes
        )
        run_lengths = np.diff(_find_set_bits(self.run_ends), prepend=-1)
        quotients = np.repeat(_find_set_bits(self.occupied), run_lengths)
        counts = np.ones(len(slots), np.int64)
        counts[_find_set_bits(self.has_counter)] = np.frombuffer(self.counters, "<i8")
        return quotients << self.remainder_bits | slots.view("<i8").ravel(), counts


def _bytes_for_bits(bits: int) -> int:
    return -(-bits // 8)


def _pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _find_set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
