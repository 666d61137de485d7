"""Tokenisation and feature extraction for the secret tagger.

A token is a run of ASCII letters and digits, a run of non-ASCII bytes, a line break or a single
punctuation character. A *candidate* is a run of adjacent tokens that could form one credential:
letters, digits and ``+/_.-``.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np

from chartfold.llm.tasks import sizes_to_offsets

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _JOINER, _SIGN, _FOREIGN = (
    1 << bit for bit in range(7)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_CHARACTERS_BY_FLAG = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _NOT_HEX: string.ascii_letters.encode().translate(None, string.hexdigits.encode()),
    _JOINER: b"+/_.-",
    _SIGN: string.punctuation.encode().translate(None, b"+/_.-") + b"\n",
    _FOREIGN: bytes(range(0x80, 0x100)),
}
_BYTE_FLAGS = bytes(
    sum(flag for flag, characters in _CHARACTERS_BY_FLAG.items() if byte in characters)
    for byte in range(256)
)
_LENGTH_CLASS = np.searchsorted(
    (2, 4, 8, 12, 16, 24, 40), np.arange(41), side="right"
).astype(np.int32)

_WORD_BITS = 16
_SHAPE_COUNT = 128 * 8 * 4
_STYLE_COUNT = 8
# The context window, as offsets from the current token.
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1)
# Pad each text with line breaks so that context windows never reach into another text.
_PADDING = b"\n" * len(_CONTEXT_OFFSETS)

# Each feature template has its own range of feature IDs.
_TEMPLATE_SIZE = 2**_WORD_BITS
FEATURE_COUNT = (len(_CONTEXT_OFFSETS) + 5) * _TEMPLATE_SIZE


class TokenSequence:
    """The tokens of several concatenated texts. Positions are byte offsets into the joined buffer."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = _PADDING.join([b"", *texts, bytes(8)])
        self.text_starts = sizes_to_offsets(
            [len(text) + len(_PADDING) for text in texts]
        ) + len(_PADDING)
        self._traits = flags = np.frombuffer(
            self._joined.translate(_BYTE_FLAGS), np.uint8
        )

        script = (flags & _FOREIGN) | ((flags & _ALPHANUMERIC) != 0)
        continues_token = np.append(
            False, (script[1:] == script[:-1]) & (script[1:] != 0)
        )
        self.starts = np.flatnonzero((flags != 0) & ~continues_token)
        self.ends = np.flatnonzero((flags[:-1] != 0) & ~continues_token[1:]) + 1
        self._first_bytes = np.frombuffer(self._joined, np.uint8)[self.starts]
        self.is_line_break = self._first_bytes == ord("\n")
        self.touches_previous = np.append(False, self.starts[1:] == self.ends[:-1])

    def templates(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature IDs for each feature template."""
        for index, values in enumerate(self._template_values()):
            yield values + np.int32(index * _TEMPLATE_SIZE)

    def _template_values(self) -> Iterator[np.ndarray]:
        token_hashes = self._words()
        for offset in _CONTEXT_OFFSETS:
            yield np.roll(token_hashes, -offset)

        char_classes = self._traits & _ALPHANUMERIC
        transitions = np.append(
            False,
            (char_classes[1:] != char_classes[:-1])
            & (char_classes[1:] != 0)
            & (char_classes[:-1] != 0),
        )
        transitions = np.add.reduceat(transitions, self.starts, dtype=np.int32)
        flags = np.bitwise_or.reduceat(self._traits, self.starts)
        lengths = self.ends - self.starts
        shapes = (
            _encode_token_shape(flags, lengths, transitions)
            + np.int32(_SHAPE_COUNT) * self.touches_previous
        )
        yield from (shapes, np.roll(shapes, 1), np.roll(shapes, -1))

        in_candidate = (flags & (_ALPHANUMERIC | _JOINER)) != 0
        is_start = ~(in_candidate & np.roll(in_candidate, 1) & self.touches_previous)
        candidate_starts = np.flatnonzero(is_start)
        candidate_shapes = _encode_token_shape(
            np.bitwise_or.reduceat(flags, candidate_starts),
            *(
                np.add.reduceat(values, candidate_starts)
                for values in (lengths, transitions)
            ),
        )
        position_codes = (
            is_start
            + np.int32(2) * np.roll(is_start, -1)
            + np.int32(4) * (flags == _JOINER)
        )
        yield np.repeat(
            candidate_shapes, np.diff(candidate_starts, append=len(is_start))
        ) + _SHAPE_COUNT * position_codes
        yield self._file_styles(flags) + _STYLE_COUNT * flags.astype(np.int32)

    def _words(self) -> np.ndarray:
        """Return a case-insensitive hash of each token's capped length and first eight bytes."""
        prefixes = np.ndarray(len(self._joined) - 7, "<u8", self._joined, strides=(1,))[
            self.starts
        ]
        lengths = np.minimum(self.ends - self.starts, 9).astype(np.uint64)
        unused_bits = np.uint64(64) - np.uint64(8) * np.minimum(lengths, np.uint64(8))
        lowercased = (
            (prefixes | np.uint64(0x2020202020202020)) << unused_bits
        ) >> unused_bits
        hashes = (lowercased * np.uint64(31) + lengths) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int32)

    def _file_styles(self, flags: np.ndarray) -> np.ndarray:
        """Encode, per token, whether its text is config-like, uppercase-heavy or symbol-heavy."""
        first_token_indices = np.searchsorted(
            self.starts, self.text_starts - len(_PADDING)
        )
        token_counts = np.diff(first_token_indices, append=len(flags))
        assignments = (self._first_bytes == ord("=")) | (self._first_bytes == ord(":"))
        uppercase, symbols = (flags & (_LOWER | _UPPER)) == _UPPER, flags == _SIGN
        lines, assignments, uppercase, symbols = (
            np.add.reduceat(mask, first_token_indices, dtype=np.int32)
            for mask in (self.is_line_break, assignments, uppercase, symbols)
        )
        is_config = (assignments > 2) & (2 * assignments > lines - len(_PADDING))
        styles = (
            is_config
            + 2 * (4 * uppercase > token_counts)
            + 4 * (3 * (symbols - lines) > token_counts)
        )
        return np.repeat(styles.astype(np.int32), token_counts)


def _encode_token_shape(
    flags: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Encode character classes, length and the case/digit transition rate (high in random text)."""
    transition_bins = np.minimum(7 * transitions // lengths, 3).astype(np.int32)
    return flags + 128 * (
        _LENGTH_CLASS.take(lengths, mode="clip") + 8 * transition_bins
    )
