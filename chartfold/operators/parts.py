"""Split documents into size-bounded parts, for stores with a document size limit.

Each part is a document with a subset of the descendants, plus two metadata fields. ``part`` is the
1-based part number. ``continued`` is added to every level that has arrays, and is true when an
element is repeated from an earlier part to hold more of its children. Concatenating the arrays of
continued elements reconstructs the full document. Single-part documents also have these fields, so
the schema does not depend on the data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, size, struct

from chartfold.functions.bson_size import entry_overhead_bytes
from chartfold.functions.nested import elements_at
from chartfold.operators.keys import semi_join, null_safe_join, anti_join, union_all
from chartfold.operators.nesting import attach_ancestor_keys, key_column, nest
from chartfold.operators.packing import pack_into_buckets
from chartfold.operators.sizing import base_element_bytes, with_stored_bytes
from chartfold.operators.tree import Field, Node
from chartfold.workspace import map_concurrently, materialize

PART = "part"
CONTINUED = "continued"

# Per-item BSON array overhead, assuming the longest possible array index.
_ITEM_BYTES = entry_overhead_bytes(str(2**31))


def with_part_fields(tree: Node) -> Node:
    """Return the tree with the ``part`` and ``continued`` fields added."""
    part_tree = tree.with_field(tree.name, Field(PART, PART))
    for node in tree.walk():
        if node.children:
            part_tree = part_tree.with_field(node.name, Field(CONTINUED, CONTINUED))
    return part_tree


def find_oversized_keys(
    tree: Node, tables: Mapping[str, DataFrame], max_bytes: int
) -> DataFrame:
    """Return the root keys whose single-part document would exceed ``max_bytes`` as BSON."""
    single_part_tables = {
        name: tables[name].withColumns(_single_part_columns()) for name in tree.tables
    }
    sized_df = with_stored_bytes(with_part_fields(tree), single_part_tables)
    return materialize(
        sized_df.filter(col("stored_bytes") > max_bytes).select(tree.key)
    )


def nest_in_parts(
    tree: Node,
    tables: Mapping[str, DataFrame],
    oversized_keys: DataFrame,
    max_part_bytes: int,
) -> DataFrame:
    """Build documents like ``nest``, splitting those of ``oversized_keys`` into multiple parts.

    No part exceeds ``max_part_bytes``, unless a single source row with its ancestors does. Parts
    are built independently, so even a heavily skewed key is distributed across the cluster.
    """
    root_df = tables[tree.table]
    unsplit_by_level = attach_ancestor_keys(
        tree, {**tables, tree.table: anti_join(root_df, oversized_keys, [tree.key])}
    )
    oversized_tables = {
        **tables,
        tree.table: materialize(semi_join(root_df, oversized_keys, [tree.key])),
    }
    assigned_by_level = _assign_parts(
        tree,
        attach_ancestor_keys(tree, oversized_tables, few_roots=True),
        max_part_bytes,
    )
    for name, df in unsplit_by_level.items():
        assigned_by_level[name] = union_all(
            [df.withColumns(_single_part_columns()), assigned_by_level[name]]
        )

    # Join children to parents on a composite key of the ancestor keys and the part number.
    part_tree = with_part_fields(tree)
    parents = {node.name: node for node in tree.walk() if node.children}
    assigned_by_level |= map_concurrently(
        root_df.sparkSession, parents, lambda name: materialize(assigned_by_level[name])
    )
    for node in parents.values():
        join_key = f"_place_{node.name}"
        part_tree = part_tree.linked_by(node.name, join_key)
        for level in (node, *node.children):
            assigned_by_level[level.name] = assigned_by_level[level.name].withColumn(
                join_key, struct(*_ancestor_key_columns(tree, node), PART)
            )
    return nest(
        part_tree, {node.table: assigned_by_level[node.name] for node in tree.walk()}
    )


def count_started_elements(tree: Node, level: str) -> Column:
    """Count a part's elements at a nested ``level``, excluding continued elements."""
    elements = elements_at(tree.path(level))
    if tree.lineage(level)[-1].children:
        elements = F.filter(elements, lambda element: ~element[CONTINUED])
    return size(elements).cast("long")


def _single_part_columns() -> dict[str, Column]:
    return {PART: lit(1).cast("long"), CONTINUED: lit(False)}


def _assign_parts(
    tree: Node, keyed_by_level: Mapping[str, DataFrame], max_part_bytes: int
) -> dict[str, DataFrame]:
    """Assign each leaf row to one part, and replicate parent rows to every part that needs them."""
    root_key, *nested_keys = (key_column(node) for node in tree.walk() if node.children)
    units_df = materialize(_build_packing_units(tree, keyed_by_level))
    packed_df = pack_into_buckets(
        units_df,
        [root_key],
        [*nested_keys, "_depth", "_level"],
        "_bytes",
        max_part_bytes,
        PART,
    )
    packed_df = materialize(packed_df)

    assigned_by_level = {}
    for node in tree.walk():
        ancestor_keys = _ancestor_key_columns(tree, node)
        is_current_level = col("_level") == node.name
        if node.children:
            subtree_df = packed_df.filter(
                col("_level").isin([level.name for level in node.walk()])
            )
            assignments = subtree_df.groupBy(*ancestor_keys, PART).agg(
                (~bool_or(is_current_level)).alias(CONTINUED)
            )
            assigned_by_level[node.name] = null_safe_join(
                keyed_by_level[node.name], assignments, ancestor_keys
            )
        else:
            assigned_by_level[node.name] = packed_df.filter(is_current_level).select(
                *ancestor_keys, PART, f"{node.name}.*"
            )
    return assigned_by_level


def _build_packing_units(
    tree: Node, keyed_by_level: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the units to pack into parts: one per leaf row and one per key of a parent level.

    ``_bytes`` is the size of a document containing only that unit, so its sum over a part is an
    upper bound on the part's size. ``_copies`` is the fan-out caused by duplicate parent keys.
    """
    root_bytes = F.max(base_element_bytes(tree, keyed_by_level[tree.name])).alias(
        "_bytes"
    )
    grouped_roots = keyed_by_level[tree.name].groupBy(key_column(tree))
    units = {tree.name: grouped_roots.agg(root_bytes, lit(1).alias("_copies"))}
    for parent in tree.walk():
        for node in parent.children:
            df = null_safe_join(
                keyed_by_level[node.name],
                units[parent.name],
                _ancestor_key_columns(tree, parent),
            )
            added_bytes = col("_copies") * (base_element_bytes(node, df) + _ITEM_BYTES)
            if node.children:
                units[node.name] = df.groupBy(*_ancestor_key_columns(tree, node)).agg(
                    (F.max("_bytes") + F.sum(added_bytes)).alias("_bytes"),
                    F.sum("_copies").alias("_copies"),
                )
            else:
                units[node.name] = df.select(
                    *_ancestor_key_columns(tree, node),
                    (col("_bytes") + added_bytes).alias("_bytes"),
                    struct(*dict.fromkeys(f.column for f in node.fields)).alias(
                        node.name
                    ),
                )
    return union_all(
        df.withColumns({"_level": lit(name), "_depth": lit(len(tree.lineage(name)))})
        for name, df in units.items()
    ).drop("_copies")


def _ancestor_key_columns(tree: Node, node: Node) -> list[str]:
    """Return the key columns of ``node``'s ancestors, plus its own if it has children."""
    return [key_column(level) for level in tree.lineage(node.name) if level.children]
