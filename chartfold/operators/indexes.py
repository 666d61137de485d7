"""Inverted indexes that map a nested value to the documents containing it.

Spark cannot push array predicates down to a Parquet scan. To enable predicate pushdown, an index
is a flat table of distinct ``(value, document id)`` entries, sorted by value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    col,
    explode,
    lit,
    when,
)

from chartfold.functions.nested import values_at
from chartfold.operators.keys import union_all

VALUE_COLUMN = "value"


def build_index_entries(documents: DataFrame, path: str, id_field: str) -> DataFrame:
    """Return ``(value, id)`` for each distinct non-null value at ``path`` in each document."""
    values = explode(array_distinct(values_at(path))).alias(VALUE_COLUMN)
    return documents.select(values, id_field).filter(col(VALUE_COLUMN).isNotNull())


def build_sorted_index(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and sort them by value in a single shuffle.

    Range partitioning includes the ID, so a frequent value can span multiple partitions.
    """
    partitioned = entries.repartitionByRange(*entries.columns)
    return partitioned.distinct().sortWithinPartitions(*entries.columns)


def diff_index_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return entries present on only one side, with ``kind`` set to 'add' or 'remove'."""
    entries_by_kind = {"remove": before, "add": after}
    tagged = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in entries_by_kind.items()
    )
    is_added = col("kind") == "add"
    kind = when(bool_and(is_added), "add").when(~bool_or(is_added), "remove")
    return (
        tagged.groupBy(*before.columns)
        .agg(kind.alias("kind"))
        .filter("kind IS NOT NULL")
    )
