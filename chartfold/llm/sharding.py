"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), in pure Spark SQL.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's
weight. A key is assigned to the shard with the lowest score, so shards receive keys in proportion
to their weights. Scores are independent across shards, so adding, removing or reweighting a shard
only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from chartfold.llm.tasks import unpack_row, pack_row
from chartfold.operators.ordering import OrderedGroups, add_duplicate_index, preceding

# A mapping from shard ID to weight, or a count of equally weighted shards numbered from 0.
Shards = Mapping[int, float] | int

_FRACTION_BITS = 52


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard ID for a key.

    Keys are cast to string, so 7 and "7" map to the same shard. All null keys map to one shard.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shard_structs = (
        f"struct({int(n)} AS shard, {float(w)!r}D AS weight)"
        for n, w in weights.items()
    )

    def score_shard(entry: Column) -> Column:
        hashed = xxhash64(key.cast("string"), entry["shard"])
        uniform = (
            shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return struct(-log(uniform) / entry["weight"], entry["shard"].alias("shard"))

    return array_min(
        transform(expr(f"array({', '.join(shard_structs)})"), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key_col: str = "doc_id", output_col: str = "shard"
) -> DataFrame:
    """Add or replace the shard ID column without a shuffle. Equal keys get the same shard."""
    return df.withColumn(output_col, shard_for_key(col(key_col), shards))


def find_reassigned_rows(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with ``from_shard`` and ``to_shard`` columns."""
    shard_cols = {
        "from_shard": shard_for_key(col(key_col), old_shards),
        "to_shard": shard_for_key(col(key_col), new_shards),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")


def assign_slots(
    manifest: DataFrame, key_col: str = "doc_id", shard_col: str = "shard"
) -> DataFrame:
    """Add or replace ``slot``, a contiguous zero-based row number within each shard.

    Rows are sorted by key, nulls first, with ties broken by a row hash. Duplicate rows each get
    their own slot, so the result is deterministic. Numbering a shard is distributed across tasks.
    All columns are shuffled, so drop text columns first.
    """
    packed = manifest.select(
        col(shard_col).alias("shard"), col(key_col).alias("key"), pack_row(manifest)
    )
    indexed = add_duplicate_index(packed, "copy").withColumn(
        "tie", xxhash64(to_json("row"))
    )
    ordered = OrderedGroups.of(indexed, ["shard"], ["key", "tie", "copy"])
    return unpack_row(ordered.with_running(slot=preceding(F.sum, lit(1))).rows, "slot")


def write_shards(
    df: DataFrame, shards: Shards, output_dir: str, key_col: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, with one ``shard=N`` partition per non-empty shard.

    Spark splits large shards across multiple tasks and files as needed.
    """
    sharded = assign_shards(df, shards, key_col)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
