"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover modulo a period is a set of residues such that any two positions can be shifted
into the set by a common offset smaller than the period. Suffixes at these sample positions are
ranked first. Two suffixes that match for one period can then be compared with two rank lookups,
regardless of their common prefix length. Only the ranks and one bucket of suffixes are held in
memory at a time.
"""

from collections.abc import Iterator

import numpy as np

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes."""

    def __init__(self, data: bytes, depth: int):
        self._depth = depth
        self._period = period = max(
            period for period in DIFFERENCE_COVERS if 2 * period - 1 <= depth
        )
        self._cover = np.array(DIFFERENCE_COVERS[period])
        self._data = data + bytes(4 * period)
        self._heads = self._strings(period)

        residues = np.arange(period)
        in_cover = np.isin((residues[:, None] + residues) % period, self._cover)
        self._distance = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self._place_in_cover = np.searchsorted(self._cover, residues)
        self._sample_ranks = self._rank_samples(len(data))

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = 2**13
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield suffix array buckets in order, with masks of entries that differ from the previous.

        ``suffixes`` are start positions with at least ``depth`` bytes remaining. Splitters are
        sampled from their prefixes, so equal suffixes always fall in the same bucket.
        """
        prefixes = self._strings(min(self._depth, 2))
        prefixes = prefixes[suffixes].view(f">u{prefixes.itemsize}").astype(np.uint16)
        order = np.argsort(prefixes, kind="stable")
        splitters = np.unique(prefixes[order[bucket_size::bucket_size]])
        for bucket in np.split(
            suffixes[order], np.searchsorted(prefixes[order], splitters)
        ):
            if len(bucket):
                yield self._sort(bucket)

    def _strings(self, length: int) -> np.ndarray:
        """Return a sliding window view of the ``length`` bytes starting at each position."""
        return np.ndarray(
            len(self._data) - length + 1, f"S{length}", self._data, strides=(1,)
        )

    def _rank_samples(self, size: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling, up to ``depth`` minus the maximum shift."""
        period = self._period
        depth = self._depth - self._period + 1
        samples = (np.arange(0, size + 1, period)[:, None] + self._cover).ravel()
        prefix_length = period + depth % period
        ranks = _dense_ranks(self._strings(prefix_length)[samples])
        while prefix_length < depth:
            periods = min(prefix_length, depth - prefix_length) // period
            ranks = _dense_ranks(
                ranks * len(ranks) + np.roll(ranks, -periods * len(self._cover))
            )
            prefix_length += periods * period
        return ranks

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period, then break ties with a vectorized three-way quicksort."""
        suffixes = suffixes[np.argsort(self._heads[suffixes])]
        is_group_start = _differs_from_previous(self._heads[suffixes])
        tied = np.flatnonzero(_has_equal_neighbour(is_group_start))
        while len(tied):
            tied_suffixes = suffixes[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            sizes = np.diff(group_starts, append=len(tied))
            signs = self._compare(
                tied_suffixes,
                np.repeat(tied_suffixes[group_starts + sizes // 2], sizes),
            )
            groups = np.repeat(3 * group_starts, sizes) + signs
            order = np.argsort(groups, kind="stable")
            suffixes[tied], is_group_start[tied] = tied_suffixes[
                order
            ], _differs_from_previous(groups[order])
            tied = tied[
                (signs[order] != 0) & _has_equal_neighbour(is_group_start[tied])
            ]
        return suffixes, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first periods match, returning -1, 0 or 1 per pair."""
        shift = self._distance[left % self._period, right % self._period]
        signs = np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))
        # Ranks may stop up to one period short of the depth, so break ties on the trailing bytes.
        tied = np.flatnonzero((signs == 0) & (left != right))
        tails = self._heads[self._depth - self._period :]
        left_tails = tails[left[tied]]
        right_tails = tails[right[tied]]
        unequal = left_tails != right_tails
        signs[tied[unequal]] = np.where(
            left_tails[unequal] < right_tails[unequal], -1, 1
        )
        return signs

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(samples, self._period)
        return self._sample_ranks[
            periods * len(self._cover) + self._place_in_cover[residues]
        ]


def _has_equal_neighbour(is_group_start: np.ndarray) -> np.ndarray:
    """Flag entries equal to an adjacent entry, given where each group of equal values starts."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
