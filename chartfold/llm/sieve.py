"""Bitmap prefiltering for selective joins, to avoid shuffling rows that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chartfold.operators.keys import null_safe_join

# Maximum bitmap size in 64-bit words, regardless of table size.
MAX_WORDS = 2**21


def prefiltered_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a ``null_safe_join`` that shuffles only the rows passing ``prefilter_by_key``.

    Supports inner, left, semi and anti joins.
    """
    joined = null_safe_join(
        prefilter_by_key(rows, lookup_df, key), lookup_df, [key], how
    )
    if how in ("left", "left_anti"):
        return joined.unionByName(
            prefilter_by_key(rows, lookup_df, key, False), allowMissingColumns=True
        )
    return joined


def prefilter_by_key(
    rows: DataFrame, lookup_df: DataFrame, key: str, keep_candidates: bool = True
) -> DataFrame:
    """Return the rows whose ``key`` may be in ``lookup_df``, using a broadcast bitmap of key hashes.

    If ``keep_candidates`` is false, return the rows that cannot match instead. The key must have
    the same type on both sides. Beyond a few hundred million keys the bitmap saturates and every
    row becomes a candidate.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(MAX_WORDS))
    mask = expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set == keep_candidates).drop("_word", "_bits")
