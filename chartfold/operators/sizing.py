"""Compute BSON document sizes without building the documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from chartfold.functions.bson_size import (
    DOCUMENT_OVERHEAD_BYTES,
    array_bytes,
    entry_overhead_bytes,
    value_bytes,
)
from chartfold.operators.keys import null_safe_join, union_all
from chartfold.operators.tree import Node, conform_tables


def with_stored_bytes(tree: Node, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the root table with ``stored_bytes``, the exact BSON size of each row's document.

    Sizes are aggregated bottom-up, so only keys and numbers are shuffled, and a document far too
    large to build costs no more to measure than any other.
    """
    return _compute_subtree_bytes(tree, conform_tables(tree, tables))


def base_element_bytes(node: Node, df: DataFrame) -> Column:
    """Return the BSON size of a row's element with all child arrays empty."""
    element = node.element()
    empty_array_bytes = sum(
        entry_overhead_bytes(child.name) + DOCUMENT_OVERHEAD_BYTES
        for child in node.children
    )
    return (
        value_bytes(element, df.select(element).schema[0].dataType) + empty_array_bytes
    )


def _compute_subtree_bytes(node: Node, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[node.table]
    df = df.withColumn("stored_bytes", base_element_bytes(node, df))
    if not node.children:
        return df
    payload_bytes = (
        array_bytes(count("*"), F.sum("stored_bytes")) - DOCUMENT_OVERHEAD_BYTES
    )
    array_sizes = union_all(
        _compute_subtree_bytes(child, tables)
        .groupBy(col(child.link).alias(node.key))
        .agg(payload_bytes.alias("_content"))
        for child in node.children
    )
    payload_totals = array_sizes.groupBy(node.key).agg(
        F.sum("_content").alias("_content")
    )
    total_bytes = col("stored_bytes") + coalesce("_content", lit(0))
    sized_df = null_safe_join(df, payload_totals, [node.key], "left").withColumn(
        "stored_bytes", total_bytes
    )
    return sized_df.drop("_content")
