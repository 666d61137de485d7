"""Per-key time interval operations that avoid quadratic self-joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct, when

from chartfold.functions.times import duration_micros, epoch_micros, micros_between
from chartfold.operators.keys import select_non_null, union_all
from chartfold.operators.ordering import OrderedGroups, following, preceding
from chartfold.workspace import materialize

# Pass as ``max_gap`` to require a strict overlap; intervals that only touch are not grouped.
MUST_OVERLAP = timedelta(microseconds=-1)

_MAX_TIME = 2**63 - 1


def assign_interval_groups(
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    name: str,
) -> DataFrame:
    """Number each key's interval groups from 1 in time order (gaps and islands).

    An interval begins a new group if it starts more than ``max_gap`` after all earlier ones end.
    """
    gap = micros_between(col("_reach"), col(start))
    new_group_flag = coalesce(gap > duration_micros(max_gap), lit(True)).cast("long")
    tiebreak_cols = [
        column for column in intervals.columns if column not in (*key, start)
    ]
    groups = (
        OrderedGroups.of(intervals, key, [start, *tiebreak_cols])
        .with_running(_reach=preceding(F.max, end))
        .with_running(_runs=preceding(F.sum, new_group_flag))
    )
    return groups.rows.withColumn(name, col("_runs") + new_group_flag).drop(
        "_reach", "_runs"
    )


def with_next_start(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    identity: str,
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Add the earliest ``start`` in ``candidates`` at or after each row's ``end``.

    A match must have the same ``key`` and a different ``identity``; nulls never match. If the next
    start has the row's own identity, the first later start with a different identity is used.
    """
    starts = (
        select_non_null(candidates, key, identity, start)
        .groupBy(key, col(start).alias(end))
        .agg(when(F.min(identity) == F.max(identity), F.min(identity)).alias(identity))
    )
    events = union_all(
        [
            df.withColumn("_is_start", lit(False)),
            starts.withColumn("_is_start", lit(True)),
        ]
    )
    is_start = col("_is_start")
    next_start = col("_upcoming")
    same_identity = next_start[identity].eqNullSafe(col(identity))
    groups = (
        OrderedGroups.of(events, [key], [end, "_is_start", identity])
        .with_running(_upcoming=following(F.min, when(is_start, struct(end, identity))))
        .with_running(
            _handover=following(F.min, when(is_start & ~same_identity, next_start[end]))
        )
    )
    can_match = col(end).isNotNull() & col(identity).isNotNull()
    matched_start = when(same_identity, col("_handover")).otherwise(next_start[end])
    return groups.rows.filter(~is_start).select(
        *df.columns, when(can_match, matched_start).alias(name)
    )


def max_covering_value(
    points: DataFrame, intervals: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the maximum ``value`` of the intervals containing each ``(key, time_col)`` point.

    ``intervals`` has the key, ``start``, ``end`` (exclusive; null if open-ended) and ``value``.
    Points outside every interval are omitted.

    Timestamps are replaced by their rank among the key's interval endpoints. As in a segment tree,
    each interval is split into aligned blocks of 1, 2, 4, ... positions, and a point probes only
    the block of each size that contains it. The cost is O(n log n), however many intervals overlap.
    """
    epoch_intervals = intervals.select(
        key,
        "value",
        epoch_micros(col("start")).alias("start"),
        coalesce(epoch_micros(col("end")), lit(_MAX_TIME)).alias("end"),
    )
    epoch_intervals = epoch_intervals.filter("start < end").distinct()
    endpoints = epoch_intervals.withColumn("at", explode(array("start", "end")))
    events = union_all(
        [
            endpoints,
            points.select(key, time_col, epoch_micros(col(time_col)).alias("at")),
        ]
    )
    # Endpoints have a null ``time_col``, so they sort before points with the same timestamp.
    is_endpoint = col(time_col).isNull()
    groups = OrderedGroups.of(events, [key], ["at", time_col, "value"])
    ranked = materialize(
        groups.with_running(edges=preceding(F.sum, is_endpoint.cast("long"))).rows
    )

    blocks = (
        ranked.filter(is_endpoint)
        .groupBy(key, "start", "end", "value")
        .agg((F.min("edges") + 1).alias("low"), (F.max("edges") + 1).alias("high"))
        .withColumn("level", expr("explode(sequence(0, length(bin(high - low)) - 1))"))
        .withColumn("first", expr("shiftright(low - 1, level) + 1"))
        .withColumn("last", expr("shiftright(high, level) - 1"))
        .filter("first <= last")
        .withColumn("block", explode(array("first", "last")))
        .groupBy(key, "level", "block")
        .agg(F.max("value").alias("value"))
    )
    probes = (
        ranked.filter(~is_endpoint & (col("edges") > 0))
        .withColumn("level", expr("explode(sequence(0, length(bin(edges)) - 1))"))
        .select(key, time_col, "level", expr("shiftright(edges, level)").alias("block"))
    )
    matches = probes.join(blocks, [key, "level", "block"])
    return matches.groupBy(key, time_col).agg(F.max("value").alias("value"))
