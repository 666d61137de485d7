"""Language-agnostic, document-level features for the quality classifier."""

import math
import string

import numpy as np

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_SHORT_WORD, _LONG_WORD = 3, 24

FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    "brevity",
)


def measure(text: bytes) -> np.ndarray | None:
    """Return a text's ``FEATURES`` vector, with values in [0, 1], or None if it has no words."""
    words = text.split()
    if not words:
        return None
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    trigram_hashes = np.sort(
        word_hashes[:-2] + 31 * word_hashes[1:-1] + 31**2 * word_hashes[2:]
    )
    lines = list(filter(None, text.splitlines()))
    ratios = [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / len(text),
        np.count_nonzero(word_lengths <= _SHORT_WORD) / len(words),
        np.count_nonzero(word_lengths >= _LONG_WORD) / len(words),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(words),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / len(words),
        1 - len(set(lines)) / len(lines),
        1 / math.sqrt(len(words)),
    ]
    # The square root spreads out small ratios, which is where the decision boundary lies.
    return np.sqrt(np.array(ratios, np.float32))
