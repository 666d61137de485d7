"""Count the other owners that each interval owner overlaps, without a per-key self-join.

Two owners may overlap more than once, so pairs must be enumerated and deduplicated before counting.
Only pairs that actually overlap are generated, excluding those within a key's *clique* (``crowd``
in column names): the intervals active at the key's peak concurrency, if there are enough of them.
All intervals in a clique overlap each other, so a count is sufficient.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    struct,
)

from chartfold.operators.keys import null_safe_join, union_all
from chartfold.operators.ordering import OrderedGroups, preceding
from chartfold.workspace import materialize

_ROSTER_SIZE = 256


def count_overlaps(intervals: DataFrame, min_clique_size: int = 1000) -> DataFrame:
    """Return ``(owner, others)``, counting the distinct other owners that strictly overlap each one.

    ``intervals`` must contain distinct ``(owner, key, start, end)`` rows with no nulls and positive
    durations. Only intervals with the same key can overlap. Owners with no overlaps may be omitted.
    """
    ranges = materialize(_rank_ranges(intervals, min_clique_size))
    clique_members = ranges.filter("in_crowd").groupBy("owner")
    memberships = materialize(
        clique_members.agg(sort_array(collect_set("key")).alias("crowds"))
    )

    pair_cols = least("owner", "other").alias("a"), greatest("owner", "other").alias(
        "b"
    )
    pairs = (
        _sparse_overlap_pairs(ranges)
        .filter("owner != other")
        .select(*pair_cols)
        .distinct()
    )
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs, memberships.toDF(side, f"crowds_{side}"), [side], "left"
        )
    non_clique_pairs = pairs.filter("arrays_overlap(crowds_a, crowds_b) IS NOT TRUE")
    non_clique_counts = non_clique_pairs.selectExpr(
        "explode(array(a, b)) AS owner", "1L AS others"
    )
    overlap_counts = union_all([non_clique_counts, _count_clique_overlaps(memberships)])
    return overlap_counts.groupBy("owner").agg(F.sum("others").alias("others"))


def _rank_ranges(intervals: DataFrame, min_clique_size: int) -> DataFrame:
    """Count the intervals started before each interval's start (``low``) and end (``high``).

    Returns two rows per interval: one counts clique intervals (``of_crowd``), the other the rest.
    """
    events = intervals.selectExpr("*", "stack(2, start, 1L, end, -1L) AS (at, step)")
    groups = OrderedGroups.of(events, ["key"], ["at", "step", "owner", "end"])
    is_start = col("step") > 0
    start_events = groups.with_running(present=preceding(F.sum, "step")).rows.filter(
        is_start
    )
    peak_candidates = start_events.filter(
        col("present") + 1 >= min_clique_size
    ).groupBy("key")
    peaks = materialize(peak_candidates.agg(max_by("at", "present").alias("peak")))

    in_clique = expr("(start <= peak AND peak < end) IS TRUE")
    groups = replace(
        groups, sliced=null_safe_join(groups.sliced, peaks, ["key"], "left")
    ).with_running(
        crowd=preceding(F.sum, (is_start & in_clique).cast("long")),
        rest=preceding(F.sum, (is_start & ~in_clique).cast("long")),
    )
    return (
        groups.rows.selectExpr(
            "*", "stack(2, true, crowd, false, rest) AS (of_crowd, started)"
        )
        .groupBy(*intervals.columns, in_clique.alias("in_crowd"), "of_crowd")
        .agg(F.min("started").alias("low"), F.max("started").alias("high"))
        .drop("start", "end")
    )


def _sparse_overlap_pairs(ranges: DataFrame) -> DataFrame:
    """Return ``(owner, other)`` for each overlapping interval pair, unless both are in the clique.

    When ranked by start time, an interval overlaps exactly the later-ranked intervals that start
    before it ends. These are looked up in fixed-size buckets, spreading a hot key over many tasks.
    """
    bucket_keys = ["key", "of_crowd", "roster"]
    buckets = (
        ranges.filter("of_crowd = in_crowd")
        .withColumn("roster", expr(f"low div {_ROSTER_SIZE}"))
        .groupBy(*bucket_keys)
        .agg(sort_array(collect_list(struct("low", "owner")))["owner"].alias("owners"))
    )
    bucket_ids_sql = f"sequence(low div {_ROSTER_SIZE}, (high - 1) div {_ROSTER_SIZE})"
    probes = (
        ranges.filter("NOT (of_crowd AND in_crowd)")
        .withColumn("low", expr("low + int(of_crowd = in_crowd)"))
        .filter("low < high")
        .withColumn("roster", explode(expr(bucket_ids_sql)))
    )
    bucket_offset = col("roster") * _ROSTER_SIZE
    start_index = greatest(col("low") - bucket_offset, lit(0)).cast("int")
    end_index = least(col("high") - bucket_offset, lit(_ROSTER_SIZE)).cast("int")
    other_owners = explode(F.slice("owners", start_index + 1, end_index - start_index))
    return null_safe_join(probes, buckets, bucket_keys).select(
        "owner", other_owners.alias("other")
    )


def _count_clique_overlaps(memberships: DataFrame) -> DataFrame:
    """Count the other owners sharing a clique with each owner, once per distinct set of cliques."""
    clique_sets = (
        memberships.groupBy("crowds").count().withColumn("key", explode("crowds"))
    )
    intersecting_sets = clique_sets.drop("count").join(
        clique_sets.withColumnRenamed("crowds", "other_kind"), "key"
    )
    other_count = (F.sum("count") - 1).alias("others")
    overlap_counts = (
        intersecting_sets.drop("key").distinct().groupBy("crowds").agg(other_count)
    )
    return null_safe_join(memberships, overlap_counts, ["crowds"]).drop("crowds")
