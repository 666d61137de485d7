"""Utilities for shared scratch storage and running independent Spark actions concurrently."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartfold.filesystem import FileSystem

T = TypeVar("T")

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/chartfold/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a Parquet scratch table in the shared directory and read it back.

    This truncates lineage, and the result survives executor loss. Unlike a checkpoint, it supports
    column pruning and gives Spark accurate size statistics for join planning. The result is bound
    to ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` created within this context.

    This keeps a long-running streaming query from filling the shared directory.
    """
    scratch_paths = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).delete_folder(path)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition to the shuffle partition count so AQE won't coalesce small, CPU-heavy data."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish before raising the first failure, so none is left running.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run ``action`` concurrently for each name and return the results keyed by name."""
    actions = {name: partial(action, name) for name in names}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))
