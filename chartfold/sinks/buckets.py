"""Hash bucketing of files into subdirectories, for efficient lookups of small key sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod
from pyspark.sql.types import StructField

from chartfold.filesystem import FileSystem
from chartfold.operators.keys import (
    MAX_BROADCAST_KEYS,
    null_safe_join,
    null_safe_key_columns,
)

BUCKET = "_bucket"

# Up to this many keys are pushed down as a scan filter, which also skips data within files.
MAX_LISTED_KEYS = 256


def bucket_id(rows: DataFrame, key: str, num_buckets: int) -> Column:
    """Return each row's bucket id, also the shuffle partition where ``nest`` builds its document."""
    return pmod(
        F.hash(*null_safe_key_columns(rows, key).values()), lit(num_buckets)
    ).alias(BUCKET)


def cluster_by_bucket(
    rows: DataFrame, key: str, num_buckets: int, clustered: bool
) -> DataFrame:
    """Sort each partition by bucket and key for writing, shuffling first unless ``clustered``."""
    rows = rows.select("*", bucket_id(rows, key, num_buckets))
    return (rows if clustered else rows.hint("rebalance", BUCKET)).sortWithinPartitions(
        BUCKET, key
    )


@dataclass(frozen=True)
class KeyFilter:
    """Lookup keys, which may include duplicates or nulls, and the buckets they hash to."""

    keys: DataFrame
    count: int
    buckets: frozenset[int]

    @classmethod
    def of(cls, rows: DataFrame, key: StructField, num_buckets: int) -> KeyFilter:
        keys = rows.select(col(key.name).cast(key.dataType))
        bucket_counts = dict(
            keys.groupBy(bucket_id(keys, key.name, num_buckets)).count().collect()
        )
        return cls(keys, sum(bucket_counts.values()), frozenset(bucket_counts))

    def subfolders(self, folder: str) -> list[str]:
        existing_names = FileSystem(self.keys.sparkSession, folder).names_in(folder)
        bucket_names = {f"{BUCKET}={bucket}" for bucket in self.buckets}
        return [f"{folder}/{name}" for name in existing_names if name in bucket_names]

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a lookup key. Duplicate keys do not duplicate rows."""
        (key,) = self.keys.columns
        if self.count <= MAX_LISTED_KEYS:
            return rows.filter(
                null_safe_isin(key, {value for (value,) in self.keys.collect()})
            )
        keys = (
            broadcast(self.keys)
            if self.count <= MAX_BROADCAST_KEYS
            else self.keys.distinct()
        )
        return null_safe_join(rows, keys, [key], "left_semi")


def null_safe_isin(column: str, values: set) -> Column:
    """Like ``isin``, but null matches null."""
    is_in_values = col(column).isin(list(values - {None}))
    return is_in_values | col(column).isNull() if None in values else is_in_values
