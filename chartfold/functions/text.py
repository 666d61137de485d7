"""Column expressions for free text and category labels."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    sha2,
    translate,
    trim,
    unhex,
    when,
)

_DIGEST_BYTES = 32


def clean_label(label: Column) -> Column:
    """Trim and lowercase a category label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def label_or_unknown(label: Column) -> Column:
    return coalesce(clean_label(label), lit("unknown"))


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z only. ``upper`` would also map some non-ASCII letters to ASCII ones."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def text_bytes(text: Column) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def word_count(text: Column, word: str) -> Column:
    """Count matches of ``word`` with no adjacent Unicode letter or digit, ignoring ASCII case."""
    # Java lookbehind only matches whole code points if the pattern contains one above U+FFFF.
    alphanumeric = "[\\p{L}\\p{N}\U00010000]"
    escaped = re.escape(word)
    pattern = f"(?i){escaped}(?<!{alphanumeric}{escaped})(?!{alphanumeric})"
    return regexp_count(text, lit(pattern))


def fingerprint(text: Column) -> Column:
    """Return a comparison key of at most 32 bytes, to avoid shuffling the full text.

    Short texts are cast to binary and long ones are hashed with SHA-256. Nulls are preserved.
    """
    is_short = octet_length(text) < _DIGEST_BYTES
    return when(is_short, text.cast("binary")).otherwise(unhex(sha2(text, 256)))
