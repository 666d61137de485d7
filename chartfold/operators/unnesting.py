"""Flatten nested documents into source rows and count their elements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, size, struct

from chartfold.functions.nested import elements_at
from chartfold.operators.tree import Node
from chartfold.workspace import materialize


def unnest(tree: Node, documents: DataFrame, level: str) -> DataFrame:
    """Return one source row per element of ``level``, restoring the foreign key from its parent.

    The documents only need the fields listed by ``unnest_paths``.
    """
    lineage = tree.lineage(level)
    elements = _root_elements(documents)
    for parent, child in zip(lineage, lineage[1:]):
        elements = _explode_child_elements(elements, parent, child)
    return _as_source_rows(elements, lineage[-1])


def reconstruct_source_tables(tree: Node, documents: DataFrame) -> dict[str, DataFrame]:
    """Reconstruct the tables from which ``nest`` would build exactly these documents.

    The input must include every document for each root key it contains. Parents with the same key
    hold the same children, so they are deduplicated by key before their arrays are exploded.
    """
    elements = {tree.name: _root_elements(documents)}
    for node in tree.walk():
        if node.children:
            keyed_df = elements[node.name].withColumn(
                "key", col("element")[node.key_field()]
            )
            parents = keyed_df.dropDuplicates(["key"])
            if len(node.children) > 1:
                parents = materialize(parents)
            elements |= {
                child.name: _explode_child_elements(parents, node, child)
                for child in node.children
            }
    return {
        node.table: _as_source_rows(elements[node.name], node) for node in tree.walk()
    }


def unnest_paths(tree: Node, level: str) -> list[str]:
    """Return the document paths that ``unnest`` reads for ``level``."""
    *ancestors, node = tree.lineage(level)
    key_paths = [
        tree.path(ancestor.name, ancestor.key_field()) for ancestor in ancestors
    ]
    return key_paths + [tree.path(level, field.name) for field in node.fields]


def element_count(tree: Node, level: str) -> Column:
    """Count a document's elements at ``level``. The root level always counts as 1."""
    count = lit(1) if level == tree.name else size(elements_at(tree.path(level)))
    return count.cast("long")


def counting_paths(tree: Node) -> list[str]:
    """Return the minimal projection needed to count elements: one field per level."""
    return [tree.path(node.name, node.fields[0].name) for node in tree.walk()]


def _root_elements(documents: DataFrame) -> DataFrame:
    return documents.select(struct("*").alias("element"))


def _explode_child_elements(
    elements: DataFrame, parent: Node, child: Node
) -> DataFrame:
    return elements.select(
        col("element")[parent.key_field()].alias("link"),
        explode(col("element")[child.name]).alias("element"),
    )


def _as_source_rows(elements: DataFrame, node: Node) -> DataFrame:
    columns = {node.link: col("link")} if "link" in elements.columns else {}
    for field in node.fields:
        value = col("element")[field.name]
        columns[field.column] = value.cast("date") if field.date_as_text else value
    return elements.select(*(value.alias(name) for name, value in columns.items()))
