"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by key sends each group to a single task. Here, rows are first range
partitioned by (key, order) into slices of roughly equal size, so a large group spans many slices.
Windows are evaluated within each slice, then combined with the group's aggregates from other
slices using a lookup table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from chartfold.operators.keys import null_safe_join
from chartfold.workspace import materialize

SLICE = "_slice"

_COPIES_PER_STEP = 65_536
# ``monotonically_increasing_id`` stores the row position in this many bits, below the partition ID.
_POSITION_BITS = 33


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


_COMBINE_FUNCTIONS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """A sum, minimum or maximum over the rows preceding or following the current row."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    direction: Callable[[str], Column]

    def over(
        self,
        value: Column | str,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def preceding(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over a group's preceding rows. An empty sum is 0."""
    return RunningAggregate(aggregate, value, asc)


def following(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> RunningAggregate:
    """Define ``F.sum``, ``F.min`` or ``F.max`` over a group's following rows. An empty sum is 0."""
    return RunningAggregate(aggregate, value, desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted ascending by ``order``, nulls first.

    ``cut_keys`` holds the first key of each slice, which includes every key that spans slices. It
    is None when all rows fit in one slice.
    """

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    cut_keys: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        # Range boundaries are resampled on each evaluation, so materialize to keep slices stable.
        partitioned = rows.repartitionByRange(*key, *order_cols)
        sliced = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
        if len(sliced.inputFiles()) <= 1:
            return cls(sliced, key, order_cols, None)
        first_keys = sliced.groupBy(SLICE).agg(F.min(struct(*key)).alias("first"))
        return cls(sliced, key, order_cols, first_keys.select("first.*"))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def cut_rows(self) -> DataFrame:
        """Return the rows of groups that may span slices, including their slice ID."""
        if self.cut_keys is None:
            return self.sliced.limit(0)
        return null_safe_join(
            self.sliced, broadcast(self.cut_keys), self.key, "left_semi"
        )

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregate columns, which subsequent calls can reference."""
        partition_cols = [*self.key, SLICE]
        rows = self.sliced.withColumns(
            {
                name: agg.over(agg.value, partition_cols, self.order)
                for name, agg in columns.items()
            }
        )
        carryover = dict.fromkeys(columns, lit(None))
        if self.cut_keys is not None:
            rows = null_safe_join(
                rows, broadcast(self._carried(columns)), partition_cols, "left"
            )
            carryover = {name: col("_carried")[name] for name in columns}
        totals = {
            name: _COMBINE_FUNCTIONS[agg.aggregate](col(name), carryover[name])
            for name, agg in columns.items()
        }
        return replace(self, sliced=rows.withColumns(totals).drop("_carried"))

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each slice of a group from its other slices."""
        grouped = self.cut_rows().groupBy(*self.key, SLICE)
        subtotals = grouped.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        )
        carryover = (
            agg.over(name, self.key, [SLICE]).alias(name)
            for name, agg in columns.items()
        )
        return subtotals.select(*self.key, SLICE, struct(*carryover).alias("_carried"))


def add_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a consecutive zero-based row index, in arbitrary order, without shuffling the rows.

    Positions within partitions are materialized, so indexes are stable across task retries. Only
    one count per partition is collected to the driver.
    """
    indexed = materialize(rows.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return indexed.withColumn(
        name, offset + col(name).bitwiseAND(2**_POSITION_BITS - 1)
    )


def add_duplicate_index(rows: DataFrame, name: str) -> DataFrame:
    """Number identical rows from 0 so that range partitioning can split them across slices."""
    chunk_starts = expr(f"explode(sequence(0L, _total - 1, {_COPIES_PER_STEP}))")
    indices = expr(
        f"explode(sequence(_step, least(_step + {_COPIES_PER_STEP}, _total) - 1))"
    )
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("_total"))
    return (
        row_counts.withColumn("_step", chunk_starts)
        .withColumn(name, indices)
        .drop("_total", "_step")
    )
