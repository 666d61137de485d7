"""Pack ordered rows into buckets of bounded size (next-fit bin packing).

Each bucket boundary depends on the previous one, so the algorithm is sequential and cannot be
expressed as a window function. Large groups are still packed in parallel, because a slice depends
only on the remaining capacity of the last bucket before it. Each slice first computes a transition
table covering every possible remaining capacity. Applying these small tables in order gives each
slice its start state, and all slices are then packed concurrently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from chartfold.operators.keys import (
    semi_join,
    null_safe_join,
    materialize_distinct_keys,
    anti_join,
)
from chartfold.operators.ordering import SLICE, OrderedGroups, add_duplicate_index
from chartfold.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Initial remaining capacity. It is negative so that even a row of size 0 starts the first bucket.
_NO_CAPACITY = -1


def pack_into_buckets(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    size_col: str,
    capacity: int,
    name: str,
) -> DataFrame:
    """Add the column ``name`` with each row's bucket number, starting from 1 for each key.

    Rows are sorted by ``order_cols``, nulls first, and then by ``size_col``. A row starts a new
    bucket if adding it to the current one would exceed ``capacity``, so an oversized row gets its
    own bucket.
    """
    totals = df.groupBy(*key_cols).agg(F.sum(size_col).alias("_total"))
    oversized_keys = materialize_distinct_keys(
        totals.filter(col("_total") > capacity), key_cols
    )
    single_bucket_rows = anti_join(df, oversized_keys, key_cols).withColumn(
        name, lit(1).cast("long")
    )

    # Tied rows are interchangeable; ``_hash`` and ``_copy`` only allow splitting them across slices.
    columns, order_cols = df.columns, [*order_cols, size_col]
    rows_to_pack = semi_join(df, oversized_keys, key_cols).withColumn(
        "_hash", xxhash64(*columns)
    )
    groups = OrderedGroups.of(
        add_duplicate_index(rows_to_pack, "_copy"),
        key_cols,
        [*order_cols, "_hash", "_copy"],
    )

    def assign_buckets(table: pa.Table) -> pa.Table:
        table = _sort_table(table, order_cols)
        is_bucket_start = _mark_bucket_starts(
            table[size_col].to_numpy(), table["_room"][0].as_py(), capacity
        )
        bucket_ids = table["_opened"][0].as_py() + np.cumsum(
            is_bucket_start, dtype=np.int64
        )
        return table.select(columns).append_column(name, pa.array(bucket_ids))

    start_states = broadcast(
        _compute_slice_start_states(groups, order_cols, size_col, capacity)
    )
    slices = null_safe_join(groups.sliced, start_states, [*key_cols, SLICE], "left")
    slices = slices.fillna({"_room": _NO_CAPACITY, "_opened": 0})
    schema = slices.select(*columns, col("_opened").alias(name)).schema
    return single_bucket_rows.unionByName(
        slices.groupBy(*key_cols, SLICE).applyInArrow(assign_buckets, schema)
    )


def _compute_slice_start_states(
    groups: OrderedGroups, order_cols: Sequence[str], size_col: str, capacity: int
) -> DataFrame:
    """Compute the start state of each slice for groups that may span slices.

    The state is the remaining capacity (``_room``) and the number of buckets so far (``_opened``).
    """
    partition_cols = [*groups.key, SLICE]
    partition_schema = groups.sliced.select(*partition_cols).schema.toDDL()

    def summarize_slice(table: pa.Table) -> pa.Table:
        sizes = _sort_table(table, order_cols)[size_col].to_numpy()
        summary = table.select(partition_cols).slice(0, 1)
        transitions = pa.array(
            [list(_compute_packing_transitions(sizes, capacity))],
            pa.list_(pa.list_(pa.int64())),
        )
        summary = summary.append_column("total", pa.array([sizes.sum()], pa.int64()))
        return summary.append_column("outcomes", transitions)

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SLICE)
        remaining, bucket_offsets = [_NO_CAPACITY], [0]
        for total, transitions in zip(
            summaries["total"].to_pylist(), summaries["outcomes"]
        ):
            end_offsets, bucket_counts, remaining_after = transitions.as_py()
            overflow_index = np.searchsorted(end_offsets, remaining[-1], side="right")
            all_fit = overflow_index == len(end_offsets)
            bucket_offsets.append(
                bucket_offsets[-1] + (0 if all_fit else bucket_counts[overflow_index])
            )
            remaining.append(
                remaining[-1] - total if all_fit else remaining_after[overflow_index]
            )
        states = summaries.select(partition_cols).append_column(
            "_room", pa.array(remaining[:-1])
        )
        return states.append_column("_opened", pa.array(bucket_offsets[:-1]))

    return (
        groups.cut_rows()
        .select(*partition_cols, *order_cols)
        .groupBy(*partition_cols)
        .applyInArrow(
            summarize_slice,
            f"{partition_schema}, total BIGINT, outcomes ARRAY<ARRAY<BIGINT>>",
        )
        .groupBy(*groups.key)
        .applyInArrow(
            propagate_states, f"{partition_schema}, _room BIGINT, _opened BIGINT"
        )
    )


def _sort_table(table: pa.Table, order_cols: Sequence[str]) -> pa.Table:
    return table.sort_by(
        [(name, "ascending") for name in order_cols], null_placement="at_start"
    )


def _find_next_bucket_starts(
    sizes: np.ndarray, end_offsets: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the next bucket's start index for each row, assuming that row starts a bucket."""
    overflow_indices = np.searchsorted(
        end_offsets, end_offsets - sizes + capacity, side="right"
    )
    return np.maximum(overflow_indices, np.arange(1, len(sizes) + 1))


def _mark_bucket_starts(
    sizes: np.ndarray, remaining_capacity: int, capacity: int
) -> np.ndarray:
    """Flag the rows that start a bucket, given the previous bucket's ``remaining_capacity``."""
    end_offsets = np.cumsum(sizes)
    next_starts = _find_next_bucket_starts(sizes, end_offsets, capacity)
    is_bucket_start = np.zeros(len(sizes), dtype=bool)
    row_index = np.searchsorted(end_offsets, remaining_capacity, side="right")
    while row_index < len(sizes):
        is_bucket_start[row_index] = True
        row_index = next_starts[row_index]
    return is_bucket_start


def _compute_packing_transitions(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a slice's transition table, which has at most ``capacity + 2`` entries.

    For each row that could start the slice's first new bucket, return the cumulative size through
    that row, the number of buckets started from it onward, and the last bucket's remaining capacity.
    """
    end_offsets = np.cumsum(sizes)
    start_offsets = end_offsets - sizes
    next_starts = _find_next_bucket_starts(sizes, end_offsets, capacity)
    candidates = np.union1d(
        [0], np.flatnonzero((sizes > 0) & (start_offsets <= capacity))
    )
    last_starts = candidates.copy()
    bucket_counts = np.ones(len(candidates), dtype=np.int64)
    while (has_next := next_starts[last_starts] < len(sizes)).any():
        last_starts[has_next] = next_starts[last_starts[has_next]]
        bucket_counts += has_next
    return (
        end_offsets[candidates],
        bucket_counts,
        capacity - (end_offsets[-1] - start_offsets[last_starts]),
    )
