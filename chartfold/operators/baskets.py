"""Market basket analysis. The input is always distinct ``(basket, item)`` rows.

Infrequent items are pruned first, since they cannot appear in a frequent itemset. This bounds the
basket size by the number of frequent items. Identical baskets are then aggregated into one row
with a ``weight``.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    sort_array,
)

from chartfold.operators.keys import semi_join, null_safe_join, union_all
from chartfold.workspace import materialize, spread

_TILE_SIDE = 128


def count_co_occurrences(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return item pairs in at least ``min_baskets`` baskets, with pair and item counts and lift."""
    items = materialize(items)
    total_baskets = _count_baskets(items)
    item_counts = materialize(_count_frequent_items(items, min_baskets))
    pairs = _find_frequent_pairs(
        _build_weighted_baskets(items, item_counts), min_baskets
    )
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    count_product = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("baskets") * float(total_baskets) / count_product
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return ``(items, baskets, support)`` for each frequent itemset of two or more items.

    An itemset is frequent if it appears in at least ``min_baskets`` baskets and in at least a
    ``min_support`` fraction of all baskets. Itemsets grow by one item per iteration. For each
    frequent ``prefix``, a basket keeps only the later items that are still frequent with it, so
    baskets shrink quickly. Unlike Spark ML's FP-growth, no task builds an FP-tree, which could
    exhaust memory on a common item or a long basket.
    """
    items = materialize(items)
    total_baskets = _count_baskets(items)
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    baskets = _build_weighted_baskets(items, _count_frequent_items(items, min_count))
    baskets = materialize(baskets.withColumn("prefix", F.slice("items", 1, 0)))
    itemset_dfs = []
    while not (itemset_dfs and baskets.isEmpty()):
        itemset_dfs.append(
            materialize(_find_frequent_pairs(baskets, min_count, "prefix"))
        )
        baskets = materialize(_extend_prefixes(baskets, itemset_dfs[-1]))
    return union_all(itemset_dfs).select(
        concat("prefix", array("item_a", "item_b")).alias("items"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def _count_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    return items.groupBy("item").count().filter(col("count") >= min_baskets)


def _build_weighted_baskets(items: DataFrame, frequent_items: DataFrame) -> DataFrame:
    return (
        semi_join(items, frequent_items, ["item"])
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )


def _find_frequent_pairs(
    baskets: DataFrame, min_baskets: int, *group_cols: str
) -> DataFrame:
    """Sum the baskets' co-occurrence matrices and keep pairs in at least ``min_baskets`` baskets.

    Each matrix is split into tiles of bounded size that are distributed across the cluster. Tile
    cells feed directly into a map-side aggregation, so only partial counts are shuffled.
    """
    tiles = (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(items), {_TILE_SIDE})) AS row"
        )
        .selectExpr("*", f"explode(sequence(row, size(items), {_TILE_SIDE})) AS column")
        .selectExpr(
            *group_cols,
            "weight",
            f"slice(items, row, {_TILE_SIDE}) AS down",
            f"slice(items, column, {_TILE_SIDE}) AS across",
        )
    )
    return (
        spread(tiles, *group_cols, "down", "across")
        .selectExpr("*", "explode(down) AS item_a")
        .selectExpr("*", "explode(across) AS item_b")
        .filter("item_a < item_b")
        .groupBy(*group_cols, "item_a", "item_b")
        .agg(F.sum("weight").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _extend_prefixes(baskets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Extend the prefix with each basket item, keeping the later items that are frequent with it."""
    join_keys = ["prefix", "item_a"]
    extensions = frequent_pairs.groupBy(*join_keys).agg(
        sort_array(collect_list("item_b")).alias("partners")
    )
    candidates = baskets.selectExpr("*", "posexplode(items) AS (position, item_a)")
    candidates = candidates.selectExpr(
        *join_keys, "weight", "slice(items, position + 2, size(items)) AS later"
    )
    return (
        null_safe_join(
            candidates.filter("size(later) > 1"),
            extensions.filter("size(partners) > 1"),
            join_keys,
        )
        .groupBy(
            array_append("prefix", col("item_a")).alias("prefix"),
            array_intersect("partners", "later").alias("items"),
        )
        .agg(F.sum("weight").alias("weight"))
        .filter("size(items) > 1")
    )
