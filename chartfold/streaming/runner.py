"""Read feeds as streams and apply their micro-batches to a store exactly once.

Source rows can arrive months late and must not be dropped, so no stream here sets a watermark.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartfold.plans.records import SCHEMAS
from chartfold.sinks.store import Store, Update
from chartfold.workspace import materialize, scratch_scope

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, object]

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})


@dataclass(frozen=True)
class Feeds:
    """A streaming source of Parquet files under ``folder``, with one subfolder per table.

    ``every`` is the trigger interval, such as "5 minutes". Without it, a job processes the
    available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    every: str | None = None

    @property
    def trigger(self) -> Trigger:
        return {"processingTime": self.every} if self.every else AVAILABLE_NOW_TRIGGER

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table's feed as a streaming DataFrame with its declared schema."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        reader = spark.readStream.schema(SCHEMAS[table]).options(**options)
        return reader.parquet(f"{self.folder}/{table}")


def start_update_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Update, DataFrame], None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Call ``apply_batch`` for each micro-batch of ``stream_df`` and commit its writes.

    The checkpoint is saved in the store under ``name``, so restarting the stream resumes it.
    Each batch ID is committed atomically with its writes. If Spark replays a committed batch after
    a crash, it is not applied a second time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.update() as update:
            # Materializing computes the batch once, even on replay, as stateful operators require.
            # Joins in the store's session then know its size and can adapt to skew.
            batch_df = materialize(batch_df, store.spark)
            if batch_id > update.batches.get(name, -1):
                apply_batch(update, batch_df)
                update.batches[name] = batch_id

    return _start_query(stream_df.writeStream, store, name, process_batch, trigger)


def start_upsert_stream(
    aggregate_df: DataFrame,
    store: Store,
    name: str,
    key: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Keep the dataset ``name`` in sync with a streaming aggregate by upserting changed rows.

    Upserts are idempotent, so a replayed batch needs no special handling.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.update() as update:
            update.upsert(name, batch_df, key)

    return _start_query(
        aggregate_df.writeStream.outputMode("update"),
        store,
        name,
        process_batch,
        trigger,
    )


def _start_query(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
