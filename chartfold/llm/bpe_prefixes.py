"""Encode pieces by finding the last token of each prefix, then backtracking to get the token IDs.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). Each prefix therefore has exactly one valid
last token: the candidate ending there that is compatible with the last token of the preceding
prefix. An Aho-Corasick automaton lists the candidates, longest first. Runtime is linear in the
piece length, even for very long pieces.
"""

from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartfold.llm.bpe_vocabulary import Vocabulary
from chartfold.llm.tasks import to_bytes_and_offsets

# Pieces up to this length are vectorized, one byte per step. Longer ones are too rare to benefit.
MAX_VECTORIZED_PIECE_LENGTH = 32

_MISSING_SENTINEL = np.iinfo(np.int32).max
_PAIR_CACHE_SIZE = 2**17
_SLOT_BITS = 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PrefixEncoder:
    """BPE encoder for pre-tokenized pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ids = {
            vocabulary.tokens[token_id]: token_id
            for token_id in vocabulary.reachable_tokens()
        }
        self._automaton = _VectorizedAutomaton(self._ids)
        self._merges = _PairHashTable(vocabulary.ranks)
        self._lengths = np.array(
            [len(token_bytes) for token_bytes in vocabulary.tokens]
        )
        self._ranks, self._left_parts, self._right_parts = map(
            np.array, zip(*vocabulary.origins)
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode non-empty pieces as token IDs. Adjacent pieces reuse work on a common prefix."""
        data, offsets = to_bytes_and_offsets(pieces)
        starts, stops = offsets[:-1], offsets[1:]
        # A piece has at most one token per byte, so its IDs fit within its byte range.
        ids = np.full(len(data), _MISSING_SENTINEL, np.int32)

        added_tokens = self._vocabulary.added
        added_indices = pc.index_in(pieces, pa.array(list(added_tokens), pieces.type))
        is_plain = added_indices.is_null().to_numpy(zero_copy_only=False)
        ids[starts[~is_plain]] = pa.array(added_tokens.values(), pa.int32()).take(
            added_indices.drop_null()
        )

        is_short = stops - starts <= MAX_VECTORIZED_PIECE_LENGTH
        self._encode_in_step(
            data, starts[is_plain & is_short], stops[is_plain & is_short], ids
        )
        for start, stop in zip(
            starts[is_plain & ~is_short], stops[is_plain & ~is_short]
        ):
            tokens = self._alone.encode(data[start:stop].tobytes())
            ids[start : start + len(tokens)] = tokens

        positions = np.flatnonzero(ids != _MISSING_SENTINEL)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), ids[positions]
        )

    @cached_property
    def _alone(self) -> "_LongPieceEncoder":
        return _LongPieceEncoder(self._vocabulary, self._ids)

    def _encode_in_step(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, ids: np.ndarray
    ) -> None:
        """Backtrack from the end of each piece, writing its tokens to ``ids`` in place."""
        last_tokens = self._last_tokens(data, starts, stops)
        while len(stops):
            ids[stops - 1] = tokens = last_tokens[stops - 1]
            stops = stops - self._lengths[tokens]
            starts, stops = _filter_arrays(starts < stops, starts, stops)

    def _last_tokens(
        self, data: np.ndarray, offsets: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the last token of the prefix ending at each byte of the given pieces."""
        last_tokens = np.zeros(len(data), np.int32)
        length = 0
        prefixes = np.zeros(len(offsets), np.int64)
        states = np.zeros(1, np.int64)
        while len(offsets):
            length += 1
            is_new_prefix = np.diff(prefixes * 256 + data[offsets], prepend=-1) != 0
            parent_prefixes, ends = _filter_arrays(is_new_prefix, prefixes, offsets)
            states = self._automaton.advance(states[parent_prefixes], data[ends])
            prefixes = np.cumsum(is_new_prefix) - 1
            last_tokens[offsets] = self._choose(
                self._automaton.longest[states], ends, length, last_tokens
            )[prefixes]
            offsets, stops, prefixes = _filter_arrays(
                offsets + 1 < stops, offsets + 1, stops, prefixes
            )
        return last_tokens

    def _choose(
        self, tokens: np.ndarray, ends: np.ndarray, length: int, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Select the longest compatible last token for each prefix of ``length`` bytes."""
        pending = np.flatnonzero(self._lengths[tokens] < length)
        while len(pending):
            candidates = tokens[pending]
            prev_tokens = last_tokens[ends[pending] - self._lengths[candidates]]
            pending = pending[~self._stay_apart(prev_tokens, candidates)]
            tokens[pending] = self._automaton.next_shorter[tokens[pending]]
        return tokens

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pairs for compatibility; a vectorized ``Vocabulary.stay_apart``."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = _MISSING_SENTINEL
        while len(pending):
            can_merge = self._merges.get(left, right) < rank_limit
            is_compatible[pending[can_merge]] = False
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            left_is_later = left_rank > right_rank
            rank_limit = np.maximum(left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right_parts[left], left)
            right = np.where(left_is_later, right, self._left_parts[right])
            is_active = ~can_merge & (left_is_later | (right_rank >= 0))
            pending, left, right, rank_limit = _filter_arrays(
                is_active, pending, left, right, rank_limit
            )
        return is_compatible


class _LongPieceEncoder:
    """Scalar version of the prefix algorithm, for one piece at a time."""

    def __init__(self, vocabulary: Vocabulary, ids: dict[bytes, int]):
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token_bytes, token_id in ids.items():
            self._automaton.add_word(
                token_bytes.decode("latin-1"), (token_id, len(token_bytes))
            )
        self._automaton.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        is_compatible = self._compatible
        # (ID, length) of the last token of the prefix ending at each byte.
        last_tokens = [None] * len(piece)
        for end, match in self._automaton.iter(piece.decode("latin-1")):
            if last_tokens[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible(last_tokens[prev_end][0], match[0]):
                    last_tokens[end] = match

        ids, end = [], len(piece) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]


class _VectorizedAutomaton:
    """Aho-Corasick automaton vectorized across pieces. States are token prefixes; 0 is the root.

    ``longest`` maps each state to the longest token ending there. ``next_shorter`` maps each token
    to its longest proper suffix that is also a token.
    """

    def __init__(self, ids: dict[bytes, int]):
        prefixes = {token[:size] for token in ids for size in range(1, len(token) + 1)}
        states = {b"": 0}
        edges = {}
        suffix_links = [0]
        longest = [_MISSING_SENTINEL]
        self.next_shorter = np.full(max(ids.values()) + 1, _MISSING_SENTINEL)
        for prefix in sorted(prefixes, key=len):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            states[prefix] = edges[states[prefix[:-1]], prefix[-1]] = len(suffix_links)
            suffix_links.append(states[suffix])
            longest.append(ids.get(prefix, longest[suffix_links[-1]]))
            if prefix in ids:
                self.next_shorter[ids[prefix]] = longest[suffix_links[-1]]
        self._edges = _PairHashTable(edges)
        self._links = np.array(suffix_links)
        self.longest = np.array(longest)

    def advance(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte. Every byte is a token, so the root always matches."""
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._edges.get(
                states, input_bytes[pending]
            )
            pending, states = _filter_arrays(
                targets == _MISSING_SENTINEL, pending, self._links[states]
            )
        return next_states


class _PairHashTable:
    """Hash table keyed by pairs of 32-bit integers, with vectorized lookups."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        hashes, slots = self._hash(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(
            np.fromiter(entries.values(), np.int64)[order], _MISSING_SENTINEL
        )
        self._firsts = np.searchsorted(slots[order], np.arange(2**_SLOT_BITS)).astype(
            np.int32
        )

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's value, or ``_MISSING_SENTINEL`` if it is absent.

        Only hashes greater than their slot's first entry need a binary search.
        """
        hashes, slots = self._hash(left, right)
        indices = self._firsts[slots].astype(np.int64)
        collisions = np.flatnonzero(self._hashes[indices] < hashes)
        indices[collisions] = np.searchsorted(self._hashes, hashes[collisions])
        return np.where(
            self._hashes[indices] == hashes, self._values[indices], _MISSING_SENTINEL
        )

    @staticmethod
    def _hash(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's collision-free hash and its slot (the hash's leading bits)."""
        hashes = (left.astype(np.int64) << 32 | right).view(
            np.uint64
        ) * _HASH_MULTIPLIER
        return hashes, (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array[indices] for array in arrays]
