"""Nest flat tables into documents.

The same rules apply at every level:

* A parent without children gets ``[]``, and sibling arrays are populated independently.
* Null foreign keys match null parent keys. Orphan rows and their descendants are dropped.
* Nothing is deduplicated: parents that share a key each get all of that key's children.
* Arrays are sorted ascending by their fields, so output is independent of input order and
  partitioning.

Documents are built bottom-up. All children of a level are aggregated together by their immediate
parent's key, so the branches of one large document are assembled by many tasks. Each level with
children costs three shuffles, one of which carries only keys. Orphans are dropped before
aggregation. Those with a null foreign key, often a very large group, are dropped before any shuffle.

A document is always a single row. One that exceeds the row size limit fails the job with an error
reporting its key. Callers can opt in to ``operators.parts`` to build the same content in parts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    collect_list,
    format_string,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import BinaryType, StringType

from chartfold.functions.nested import coalesce_to_empty_array
from chartfold.operators.keys import null_safe_join, null_safe_key_columns, union_all
from chartfold.operators.tree import Node, conform_tables
from chartfold.workspace import materialize

# Spark stores each row in a single byte array, which limits its size.
MAX_ROW_BYTES = 2**31 - 1

_BYTES_PER_FIELD = 8


def project(node: Node, rows: DataFrame) -> DataFrame:
    """Project one level's rows to flat documents by selecting, renaming and ordering its fields."""
    flat_node = node.without(*(child.name for child in node.children))
    return nest(flat_node, {node.table: rows})


def group_to_array(rows: DataFrame, key: str, element: Column, name: str) -> DataFrame:
    """Collect ``element`` into a sorted array for each key, including the null key."""
    # Wrap elements in a struct because ``collect_list`` skips nulls.
    wrapped = collect_list(struct(element.alias("element")))
    return rows.groupBy(key).agg(sort_array(wrapped["element"]).alias(name))


def nest(tree: Node, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one document per root row, partitioned and sorted by its ``null_safe_key_columns``."""
    rows = _with_child_arrays(tree, conform_tables(tree, tables))
    return rows.select(*_document_columns(tree))


def _document_columns(node: Node) -> list[Column]:
    child_arrays = [
        col(f"_array_{child.name}").alias(child.name) for child in node.children
    ]
    return [*(field.value() for field in node.fields), *child_arrays]


def _with_child_arrays(node: Node, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a level's rows with their nested child arrays and the arrays' size in ``_bytes``."""
    parents = tables[node.table]
    if not node.children:
        return parents.withColumn("_bytes", lit(0).cast("long"))

    join_keys = null_safe_key_columns(parents, node.key)
    children = union_all(_build_elements(child, tables) for child in node.children)
    if parents.filter(col(node.key).isNull()).isEmpty():
        children = children.filter("_link IS NOT NULL")
    # The ``inline`` generator stops Spark from joining each union branch separately and reshuffling.
    foreign_key = struct(
        *(
            value.alias(name)
            for name, value in null_safe_key_columns(children, "_link").items()
        )
    )
    children = children.select("*", inline(array(foreign_key)))
    parents = parents.withColumns(join_keys)
    matched_children = children.join(
        parents.select(*join_keys), list(join_keys), "left_semi"
    )

    # Check sizes before aggregating: a window can spill to disk, but a collected list cannot.
    sized_children = matched_children.withColumn(
        "_bytes", F.sum("_bytes").over(Window.partitionBy(*join_keys))
    )
    error_message = format_string(
        f"what belongs to {node.key} %s in {node.table} is too large for one row; "
        "store these documents in parts",
        col("_link").cast("string"),
    )
    validated_children = sized_children.filter(
        assert_true(col("_bytes") <= MAX_ROW_BYTES, error_message).isNull()
    )
    array_sources = {f"_array_{child.name}": child.name for child in node.children}
    child_arrays = validated_children.groupBy(*join_keys).agg(
        F.max("_bytes").alias("_bytes"),
        *(
            sort_array(collect_list(child)).alias(name)
            for name, child in array_sources.items()
        ),
    )
    joined = parents.join(child_arrays.hint("merge"), list(join_keys), "left")
    return joined.withColumns(
        {name: coalesce_to_empty_array(col(name)) for name in array_sources}
    ).fillna({"_bytes": 0})


def _build_elements(node: Node, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row's foreign key ``_link``, nested struct and minimum size in ``_bytes``."""
    rows = _with_child_arrays(node, tables)
    byte_lengths = (
        coalesce(octet_length(field.column), lit(0))
        for field in node.fields
        if isinstance(
            tables[node.table].schema[field.column].dataType, StringType | BinaryType
        )
    )
    min_bytes = sum(byte_lengths, col("_bytes") + _BYTES_PER_FIELD * len(node.fields))
    element = struct(*_document_columns(node)).alias(node.name)
    return rows.select(
        col(node.link).alias("_link"), element, min_bytes.alias("_bytes")
    )


def key_column(node: Node) -> str:
    """Return the name of the column in which ``attach_ancestor_keys`` stores the key of ``node``."""
    return f"_key_{node.name}"


def attach_ancestor_keys(
    tree: Node, tables: Mapping[str, DataFrame], few_roots: bool = False
) -> dict[str, DataFrame]:
    """Map each level name to its source rows reachable from a root, with ancestor keys attached.

    A row appears once per distinct path of ancestor keys, even if those ancestors are duplicated.
    With ``few_roots``, the matched parents are materialized at each level. Spark then knows that
    they are small and scans the large child tables without shuffling them.
    """
    tables = conform_tables(tree, tables)
    rows_by_level = {tree.name: tables[tree.table]}
    for node in tree.walk():
        if not node.children:
            continue
        key = key_column(node)
        rows_by_level[node.name] = rows_by_level[node.name].withColumn(
            key, col(node.key)
        )
        key_paths = (
            rows_by_level[node.name]
            .select(*map(key_column, tree.lineage(node.name)))
            .distinct()
        )
        # The root's children already have the full key path, and a semi join keeps their size estimate.
        join_type = "left_semi" if node is tree else "inner"
        for child in node.children:
            child_rows = tables[child.table].withColumn(key, col(child.link))
            matched = null_safe_join(child_rows, key_paths, [key], join_type)
            rows_by_level[child.name] = (
                materialize(matched) if few_roots and child.children else matched
            )
    return rows_by_level
