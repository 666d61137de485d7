"""Duplicate key detection for large datasets in which most keys are unique."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, xxhash64

from chartfold.llm.tasks import flat_map_batches


def mark_shared_key_entries(
    df: DataFrame,
    schema: str,
    build_entries: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Build entries from each batch of ``df`` and flag duplicate ``key`` values in ``shared``.

    This shuffles the entries once, whereas counting keys and joining back would shuffle them twice.
    In each batch, only the first two entries per key go to the partition that counts that key.
    The rest are known duplicates and are salted to avoid skew from hot keys.
    """

    def build_salted_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        entries = build_entries(batch)
        keys = entries["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        indices_to_salt = order[2:][keys[order[2:]] == keys[order[:-2]]]
        salts = np.zeros(len(keys), np.int32)
        salts[indices_to_salt] = indices_to_salt
        yield entries.append_column("salt", pa.array(salts))

    # Sort deterministically so that a retried task produces the same batches and salts.
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    entries = flat_map_batches(sorted_df, f"{schema}, salt INT", build_salted_entries)
    key_count = count("*").over(Window.partitionBy("key", "salt"))
    return entries.withColumn("shared", (col("salt") > 0) | (key_count > 1)).drop(
        "salt"
    )
