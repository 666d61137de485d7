"""An exact Jaccard similarity join that avoids an all-pairs comparison.

With items sorted by ascending frequency, the k-th item shared by two similar sets falls within a
short prefix of both (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Sets are bucketed by
each item that could be the first shared one. Oversized buckets are split by the item that could be
the second, and so on, so no bucket is truncated and no pair is missed.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chartfold.operators.keys import null_safe_join, union_all
from chartfold.workspace import materialize

MAX_BUCKET_SIZE = 256


def find_similar_sets(
    items: DataFrame,
    threshold: Fraction,
    min_size: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(owner_a, owner_b, shared, similarity)`` for pairs with similarity >= ``threshold``.

    ``items`` holds distinct ``(owner, item)`` rows from a bounded vocabulary. Owners with fewer
    than ``min_size`` items are excluded. Identical sets are deduplicated before the search, using
    the lowest owner as the set id.
    """
    owner_sets = materialize(
        _collect_items_by_frequency(materialize(items)).filter(
            size("items") >= min_size
        )
    )
    sets = owner_sets.groupBy("items").agg(
        F.min("owner").alias("id"), count("*").alias("crowd")
    )
    sets = materialize(
        sets.withColumns({"size": size("items"), "bits": _bit_mask("items")})
    )
    set_owners = materialize(
        null_safe_join(owner_sets, sets, ["items"]).select(
            "id", "owner", "crowd", "size"
        )
    )

    identical_pairs = _self_join_buckets(
        set_owners, "id", "owner", max_bucket_size
    ).selectExpr(
        "a.owner AS owner_a",
        "b.owner AS owner_b",
        "a.size AS shared",
        "a.size AS either",
    )
    candidates = _candidates(sets.drop("crowd"), threshold, min_size, max_bucket_size)
    similar_pairs = _verify_candidates(candidates, sets, threshold)
    for side in ("a", "b"):
        owners = set_owners.selectExpr(f"id AS id_{side}", f"owner AS owner_{side}")
        similar_pairs = null_safe_join(similar_pairs, owners, [f"id_{side}"])
    return union_all([identical_pairs, similar_pairs]).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        col("shared").cast("long"),
        (col("shared") / col("either")).alias("similarity"),
    )


def _collect_items_by_frequency(items: DataFrame) -> DataFrame:
    items_with_counts = null_safe_join(
        items, materialize(items.groupBy("item").count()), ["item"]
    )
    sorted_items = sort_array(collect_list(struct("count", "item")))["item"]
    return items_with_counts.groupBy("owner").agg(sorted_items.alias("items"))


def _bit_mask(items_col: str) -> Column:
    """Hash a set to a 64-bit mask. Hamming distance lower-bounds the symmetric difference size."""
    return expr(
        f"aggregate({items_col}, 0L, (bits, item) -> bits ^ shiftleft(1L, hash(item) & 63))"
    )


def _candidates(
    sets: DataFrame, threshold: Fraction, min_size: int, max_bucket_size: int
) -> DataFrame:
    """Return distinct ``(id_a, id_b)`` candidates, a superset of all similar pairs."""
    p, q = threshold.numerator, threshold.denominator
    max_unshared = f"((size * {q - p}) div {q})"
    max_depth = math.ceil(min_size * threshold)
    sets_to_split = sets.withColumns(
        {"bucket": lit(0).cast("long"), "position": lit(0)}
    )
    final_entries = []
    for depth in range(1, max_depth + 1):
        positions = expr(f"explode(sequence(position + 1, {max_unshared} + {depth}))")
        entries = materialize(
            sets_to_split.withColumn("next", positions)
            .withColumn("bucket", expr("xxhash64(bucket, items[int(next) - 1])"))
            .selectExpr(
                "bucket", "id", "size", "bits", "next AS position", f"{depth} AS depth"
            )
        )
        oversized_buckets = entries.groupBy("bucket").agg(count("*").alias("crowd"))
        oversized_buckets = materialize(
            oversized_buckets.filter(col("crowd") > max_bucket_size)
        )
        entries = null_safe_join(entries, oversized_buckets, ["bucket"], "left")
        if depth == max_depth or oversized_buckets.isEmpty():
            final_entries.append(entries)
            break
        final_entries.append(entries.filter("crowd IS NULL"))
        sets_to_split = entries.filter("crowd IS NOT NULL").join(
            sets.select("id", "items"), "id"
        )

    # Positional filter: in the bucket of their first shared items, any further overlap between two
    # sets must come from their suffixes.
    max_overlap = "a.depth + least(a.size - a.position, b.size - b.position)"
    return (
        _self_join_buckets(union_all(final_entries), "bucket", "id", max_bucket_size)
        .filter(f"({max_overlap}) * {p + q} >= (a.size + b.size) * {p}")
        .filter(f"bit_count(a.bits ^ b.bits) * {p + q} <= (a.size + b.size) * {q - p}")
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )


def _self_join_buckets(
    df: DataFrame, bucket_col: str, id_col: str, rows_per_salt: int
) -> DataFrame:
    """Self-join each bucket as ``a`` and ``b``, salting those with a large size (``crowd``)."""
    num_salts = ceil(coalesce("crowd", lit(1)) / rows_per_salt)
    salted_df = df.withColumn("own", pmod(xxhash64(id_col), num_salts))
    replicated_df = salted_df.withColumn(
        "other", explode(sequence(lit(0), num_salts - 1))
    )
    keys_match = (
        f"a.{bucket_col} = b.{bucket_col} AND a.own = b.other AND a.other = b.own"
    )
    join_condition = expr(f"{keys_match} AND a.{id_col} < b.{id_col}")
    return replicated_df.alias("a").join(
        replicated_df.alias("b").hint("merge"), join_condition
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        set_items = sets.selectExpr(f"id AS id_{side}", f"items AS items_{side}")
        candidates = null_safe_join(candidates, set_items, [f"id_{side}"])
    return (
        candidates.withColumn("shared", size(array_intersect("items_a", "items_b")))
        .selectExpr(
            "id_a", "id_b", "shared", "size(items_a) + size(items_b) - shared AS either"
        )
        .filter(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
    )
