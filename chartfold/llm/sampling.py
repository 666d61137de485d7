"""Deterministic, size-limited sampling of training examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def sample_examples(df: DataFrame, key: Column, example: Column, limit: int) -> list:
    """Collect ``example`` from a sample of at most ``limit`` rows, independent of partitioning.

    Rows are sampled by a hash of ``key`` and deduplicated. The input is prefiltered to about twice
    the limit before any example is computed or shuffled.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 1)
    candidates_df = df.filter(key_hash <= 2.0**63 * 2 * limit / max(df.count(), 1))
    examples_df = candidates_df.select(
        key_hash.alias("draw"), example.alias("example")
    ).distinct()
    return (
        examples_df.orderBy("draw", "example")
        .limit(limit)
        .toArrow()["example"]
        .to_pylist()
    )
