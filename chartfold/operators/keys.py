"""Null-safe joins and key checks that treat null as a regular key value.

A null-safe join reshuffles both sides even if one was just grouped by the same key. That plan
shape lets adaptive query execution split a skewed partition across many tasks, so prefer these
joins even where nulls have already been filtered out.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, struct
from pyspark.sql.types import NumericType, StringType

from chartfold.workspace import materialize

# Key sets up to this size are broadcast so that joins against them avoid a shuffle.
MAX_BROADCAST_KEYS = 2_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {name: f"_other_{name}" for name in join_keys}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def null_safe_key_columns(df: DataFrame, key: str) -> dict[str, Column]:
    """Encode ``key`` as non-null columns whose equality matches null-safe equality on the key.

    Unlike a null-safe join, a join on these columns reuses the partitioning of a groupBy on them.
    """
    value = col(key)
    data_type = df.schema[key].dataType
    if isinstance(data_type, NumericType | StringType):
        return {
            "_key": coalesce(value, lit(0).cast(data_type)),
            "_key_is_null": value.isNull(),
        }
    # A struct would work for every type, but Spark sorts primitive values much faster.
    return {"_key": struct(value.alias("key"))}


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key appears in ``right``, without duplicating them."""
    return null_safe_join(
        left, right.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not appear in ``right``."""
    return null_safe_join(
        left, right.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def materialize_distinct_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys, adding a broadcast hint if there are few enough.

    Without the hint, Spark would shuffle the wide side of a join before it knows the key set's size.
    """
    keys = materialize(df.select(*key_cols).distinct())
    return broadcast(keys) if is_broadcastable(keys) else keys


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether the key set is small enough to broadcast."""
    return keys.count() <= MAX_BROADCAST_KEYS


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and drop rows where any of them is null.

    Unlike ``dropna``, this uses a predicate that Spark can push down to the scan.
    """
    return df.select(*columns).filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: Column
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``.

    Spark also applies the one-row limit before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return keys that appear in multiple rows, with their row count ``n`` and any ``agg_exprs``."""
    return df.groupBy(*key_cols).agg(count("*").alias("n"), *agg_exprs).filter("n > 1")
