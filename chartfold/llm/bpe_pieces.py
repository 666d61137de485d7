"""Byte-level pre-tokenization: split a batch of texts into independently encoded pieces.

A piece is an added token, an English contraction, or a run of one character class: letter, number,
whitespace or other. When whitespace precedes another class, its last character is split off. That
character is prepended to the next run if it is a space, and otherwise becomes its own piece.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import Regex, decoders

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Unicode character classes and contractions used by byte-level tokenizers.
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class PieceSplitter:
    """Vectorized pre-tokenizer for a batch of texts. Never splits ``added_tokens``."""

    def __init__(self, added_tokens: Iterable[str]):
        longest_first = sorted(map(str.encode, added_tokens), key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kind_of_character = _build_character_class_table()

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's start offset, then the total length. Texts must be valid UTF-8."""
        added_spans = [
            match.span()
            for start, stop in pairwise(text_offsets.tolist())
            for match in self._added.finditer(data.data, start, stop)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(added_spans, np.int64)] = True

        char_classes = self._kinds(data)
        is_split = is_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_trailing_spaces(data, char_classes == _SPACE, is_boundary, is_split)
        _split_contractions(data, is_boundary, is_split)
        for start, stop in added_spans:
            is_split[start + 1 : stop] = False
        return np.flatnonzero(is_split)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = self._kind_of_character[data]
        is_non_ascii = data >= 0x80
        code_points = _code_points(data[is_non_ascii].tobytes().decode())
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[is_non_ascii] = np.repeat(
            self._kind_of_character[code_points], widths
        )
        return char_classes


def _split_trailing_spaces(
    data: np.ndarray,
    is_space: np.ndarray,
    is_boundary: np.ndarray,
    is_split: np.ndarray,
) -> None:
    ends_run = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    joins_next = ends_run & (data[:-1] == ord(" "))
    is_split[:-2] |= joins_next
    is_split[1:-1] &= ~joins_next

    standalone_offsets = np.flatnonzero(ends_run & ~joins_next)
    while (is_continuation_byte := (data[standalone_offsets] & 0xC0) == 0x80).any():
        standalone_offsets -= is_continuation_byte
    is_split[standalone_offsets] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    """Mark contractions as pieces in ``is_split``, only where the apostrophe starts a piece."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            starts = starts[~is_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using the tokenizers library.

    Regex engines support different Unicode versions, so another engine would split recently added
    scripts differently.
    """
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    for char_class, pattern in _CLASSES.items():
        table[
            _code_points(
                decoders.Replace(Regex(f"[^{pattern}]+"), "").decode([characters])
            )
        ] = char_class
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
