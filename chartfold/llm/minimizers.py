"""Suffix bucketing that co-locates equal suffixes and tends to keep adjacent ones together.

A suffix's bucket is its minimizer (Roberts et al., 2004): the minimum hash of the k-mers in its
first ``length`` bytes. It depends only on those bytes, and long runs of consecutive suffixes share
the same minimizer.
"""

from collections.abc import Iterator

import numpy as np

from chartfold.llm.tasks import splitmix64_finalize

# Number of suffixes hashed per chunk.
_CHUNK_SIZE = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15
# The minimizer never changes in periodic text, so runs are split after this many window widths.
_WIDTHS_PER_RUN = 4


class Minimizers:
    """Selects a minimizer from ``width`` k-mers per suffix. Width 1 hashes all ``length`` bytes."""

    def __init__(self, length: int, width: int):
        self._length, self._width = length, width
        size = _CHUNK_SIZE + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_mask = np.uint64(2 ** size.bit_length() - 1)

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int, bool]]:
        """Yield ``(bucket, start, stop, recurs)`` for each run of suffixes sharing a minimizer.

        Every suffix of at least ``length`` bytes belongs to exactly one run. Two suffixes in a run
        can be equal only if the minimizer ``recurs`` within it.
        """
        data = np.frombuffer(text, np.uint8)
        max_run_length = _WIDTHS_PER_RUN * self._width
        for offset in range(0, len(text) - self._length + 1, _CHUNK_SIZE):
            hashes, min_positions = self._choose(
                data[offset : offset + _CHUNK_SIZE + self._length - 1]
            )
            buckets = hashes[min_positions]
            boundaries = (np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist()
            for start, stop in zip([0, *boundaries], [*boundaries, len(buckets)]):
                bucket = buckets.item(start)
                recurs = min_positions.item(start) != min_positions.item(stop - 1)
                for run_start in range(start, stop, max_run_length):
                    yield bucket, offset + run_start, offset + min(
                        run_start + max_run_length, stop
                    ), recurs

    def _choose(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling k-mer hashes and the position of each suffix's minimizer."""
        kmer_size = self._length - self._width + 1
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = splitmix64_finalize(
            (prefix_sums[kmer_size:] - prefix_sums[:-kmer_size])
            * self._inverses[: len(prefix_sums) - kmer_size]
        )

        minima = hashes & ~self._position_mask | self._positions[: len(hashes)]
        span = 1
        while span < self._width:
            step = min(span, self._width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return hashes.view(np.int64), (minima & self._position_mask).view(np.int64)
