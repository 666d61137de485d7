"""Detect, summarize and remove rows with duplicate primary keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, count, struct, when
from pyspark.sql.types import StringType

from chartfold.functions.text import fingerprint
from chartfold.operators.keys import (
    select_non_null,
    first_per_key,
    semi_join,
    null_safe_join,
    materialize_distinct_keys,
    anti_join,
    repeated_keys,
    union_all,
)


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Replace each string column with a short fingerprint that preserves equality."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: fingerprint(col(name)) for name in string_cols})


def summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return row count ``n``, distinct ``variants`` and ``differing_columns`` per duplicate key."""
    duplicates = semi_join(with_fingerprints(df), repeated_keys(df, [key]), [key])
    variants = duplicates.groupBy(*df.columns).agg(count("*").alias("_copies"))
    differing_cols = (
        when(_has_conflicting_values(name), name) for name in df.columns if name != key
    )
    return variants.groupBy(key).agg(
        F.sum("_copies").alias("n"),
        count("*").alias("variants"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )


def _has_conflicting_values(column: str) -> Column:
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | (F.min(column) != F.max(column))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that appear in more than one row, reading only the key column."""
    return materialize_distinct_keys(
        repeated_keys(select_non_null(df, key), [key]), [key]
    )


def deduplicate_by_key(
    df: DataFrame, key: str, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per non-null key, ordered by all columns ascending with nulls last.

    Only rows with duplicate keys are sorted. Pass the result of ``find_duplicate_keys`` as
    ``duplicate_keys`` to avoid recomputing it.
    """
    duplicate_keys = (
        find_duplicate_keys(df, key) if duplicate_keys is None else duplicate_keys
    )
    keyed_rows = df.filter(col(key).isNotNull())
    deduplicated = _select_first_row_per_key(
        semi_join(keyed_rows, duplicate_keys, [key]), key
    )
    return anti_join(keyed_rows, duplicate_keys, [key]).unionByName(deduplicated)


def _select_first_row_per_key(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df, [key], *map(asc_nulls_last, df.columns))


def get_rejected_rows(
    df: DataFrame, key: str, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``deduplicate_by_key`` drops, with a rejection ``reason``.

    The reason is 'null_id', 'exact_copy' or 'conflict'. Exact duplicates are aggregated first, and
    ``copies`` is the number of source rows that each output row represents.
    """
    has_key = col(key).isNotNull()
    duplicate_keys = (
        find_duplicate_keys(df, key) if duplicate_keys is None else duplicate_keys
    )
    duplicates = semi_join(df.filter(has_key), duplicate_keys, [key])
    variants = duplicates.groupBy(*df.columns).agg(count("*").alias("copies"))
    retained_rows = _select_first_row_per_key(variants, key).select(
        key, struct(*df.columns).alias("_winner")
    )
    is_retained = struct(*df.columns) == col("_winner")
    rejected_rows = null_safe_join(variants, retained_rows, [key]).select(
        *df.columns,
        when(is_retained, "exact_copy").otherwise("conflict").alias("reason"),
        (col("copies") - is_retained.cast("long")).alias("copies"),
    )
    null_key_rows = df.filter(~has_key).selectExpr(
        "*", "'null_id' AS reason", "1L AS copies"
    )
    return union_all([rejected_rows.filter("copies > 0"), null_key_rows])
