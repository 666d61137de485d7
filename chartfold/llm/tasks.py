"""Helpers for processing text in Python within Spark tasks, with bounded memory and disk usage."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartfold.workspace import materialize

BatchBuilder = Callable[[Iterable[tuple]], pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_row`` and append ``extra_cols``, replacing any columns of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_names
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def with_batch_result(
    df: DataFrame,
    output_col: str,
    kind: str,
    func: Callable[..., pa.Array],
    *input_cols: Column | str
) -> DataFrame:
    """Add or replace a column of type ``kind`` by applying ``func`` as an Arrow UDF."""
    _limit_arrow_batch_size(df.sparkSession)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_memory()
        return result

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for each column reference.
    return df.withColumn(
        output_col, arrow_udf(compute_batch, kind).asNondeterministic()(*input_cols)
    )


def with_text_result(
    df: DataFrame,
    output_col: str,
    kind: str,
    func: Callable[[bytes], object],
    text_col: Column | str,
) -> DataFrame:
    """Add or replace a column of type ``kind`` by applying ``func`` to each text's UTF-8 bytes."""
    result_type = arrow_type(kind)

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in texts.to_pylist()], result_type)

    return with_batch_result(df, output_col, kind, compute_batch, utf8(text_col))


def flat_map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df`` and flatten the results."""
    _limit_arrow_batch_size(df.sparkSession)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(batch)
        _release_memory()

    return df.mapInArrow(compute_partition, schema)


def arrow_type(kind: str) -> pa.DataType:
    """Convert a Spark DDL type to Arrow. Requires a SparkSession, so call it on the driver."""
    return to_arrow_type(DataType.fromDDL(kind))


def make_batch_builder(schema: str) -> BatchBuilder:
    """Return a function that converts tuples to an Arrow batch with the given Spark SQL schema."""
    arrow_schema = pa.schema(arrow_type(schema))

    def build_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*rows)) or [()] * len(arrow_schema), schema=arrow_schema
        )

    return build_batch


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the user has already configured it.

    Text processing uses many times the input size in memory, so Spark's 64 MB default is too high.
    Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused memory from Arrow's pool and the C allocator (used by NumPy) to the OS.

    Spark reuses Python workers, and idle workers would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and have Spark clean up its upstream shuffle files.

    A pipeline of such steps tolerates executor loss, and needs only enough shuffle space for its
    largest step rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and offsets. The last offset is the total size."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
