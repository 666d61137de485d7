"""A versioned store that publishes the datasets in a target folder atomically.

Spark's overwrite mode deletes the old files first, so a failed job leaves nothing to read. Here
every write goes to a new folder, and a small versioned manifest lists the current folders::

    <root>/_versions/0000000002.json
    <root>/patients/2-<random>/_bucket=7/part-*.parquet

Writes become visible only when the manifest is committed. An interrupted run leaves unreferenced
folders, so no cleanup is needed before the next run. A run deletes only on request, and only
folders that it wrote itself; ``Store.unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from chartfold.filesystem import FileSystem
from chartfold.functions.nested import prune_schema
from chartfold.operators.keys import (
    MAX_BROADCAST_KEYS,
    semi_join,
    null_safe_join,
    union_all,
)
from chartfold.sinks.buckets import BUCKET, KeyFilter, cluster_by_bucket
from chartfold.workspace import map_concurrently, new_scratch_path

# Readers open every patch of a dataset, so the newest patches are merged at this limit.
MAX_PATCHES = 8
# Compaction reclusters the rows once the average file count per bucket exceeds this limit.
MAX_FILES_PER_BUCKET = 8

# Documents take about a third less space with Zstandard than with Spark's default, Snappy.
_DEFAULT_OPTIONS = {"parquet": {"compression": "zstd"}}
_TOMBSTONE_COLUMN = "_removed"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]{32}")

_written_by_this_run: set[str] = set()


class ConcurrentUpdateError(RuntimeError):
    """Another run published to the same target first."""


@dataclass(frozen=True)
class Dataset:
    """A dataset's manifest entry: its base folders and its upsert patches with their row counts.

    ``loaded`` is the version of the last full load. Upserts and compaction leave it unchanged.
    """

    folders: list[str]
    file_format: str
    schema: dict | None = None
    options: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    bucket_by: str | None = None
    buckets: int = 0
    loaded: int = 0
    key: list[str] = field(default_factory=list)
    patches: dict[str, int] = field(default_factory=dict)

    @property
    def has_few_patched_keys(self) -> bool:
        return sum(self.patches.values()) <= MAX_BROADCAST_KEYS


@dataclass
class Snapshot:
    """One version of a store. ``batches`` maps each stream to its last committed batch ID."""

    spark: SparkSession
    root: str
    version: int = 0
    datasets: dict[str, Dataset] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def folder(self, name: str) -> str:
        """Return the path of a dataset's base files."""
        return f"{self.root}/{self._dataset(name).folders[0]}"

    def read(self, name: str, paths: Iterable[str] | None = None) -> DataFrame:
        """Read a dataset, pruning the scan to the nested fields in ``paths`` if given."""
        return self._read(self._dataset(name), paths, lambda folder: [folder])

    def fetch(self, name: str, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` occurs in ``keys_df``, as in a null-safe semi join.

        If the dataset is bucketed by that key, only the matching buckets are listed and read.
        """
        dataset = self._dataset(name)
        if dataset.bucket_by != key:
            return semi_join(self.read(name), keys_df, [key])
        key_filter = KeyFilter.of(
            keys_df, StructType.fromJson(dataset.schema)[key], dataset.buckets
        )
        return key_filter.among(self._read(dataset, None, key_filter.subfolders))

    def _dataset(self, name: str) -> Dataset:
        if name not in self:
            raise KeyError(f"no dataset {name} is published in {self.root}")
        return self.datasets[name]

    def _read(
        self,
        dataset: Dataset,
        paths: Iterable[str] | None,
        get_scan_paths: Callable[[str], list[str]],
    ) -> DataFrame:
        schema = StructType.fromJson(dataset.schema)
        if paths is not None:
            schema = prune_schema(schema, [*paths, *dataset.key])
        base_paths = [
            path
            for folder in dataset.folders
            for path in get_scan_paths(f"{self.root}/{folder}")
        ]
        base_df = self._scan(dataset, base_paths, schema)
        patch_paths = [
            scan_paths
            for folder in dataset.patches
            if (scan_paths := get_scan_paths(f"{self.root}/{folder}"))
        ]
        if not patch_paths:
            return base_df
        patch_dfs = [
            self._scan(dataset, scan_paths, _with_tombstone_field(schema))
            for scan_paths in patch_paths
        ]
        broadcast_keys = dataset.has_few_patched_keys
        keys_df = union_all(patch_dfs).select(*dataset.key)
        keys_df = broadcast(keys_df) if broadcast_keys else keys_df.distinct()
        merged_df = _merge_patches(patch_dfs, dataset.key, broadcast_keys)
        upserts_df = merged_df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        return null_safe_join(base_df, keys_df, dataset.key, "left_anti").unionByName(
            upserts_df
        )

    def _scan(
        self, dataset: Dataset, folders: list[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", bool(dataset.bucket_by))
        return reader.load(folders, dataset.file_format, schema)


class Update(Snapshot):
    """A transaction that stages the next version. Only it can read its uncommitted writes."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        bucket_by: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite a dataset with ``rows``.

        ``bucket_by`` is the lookup key for ``fetch``; there is one bucket per shuffle partition.
        Rows already ``clustered`` by that key, such as the output of ``nest``, need no shuffle.
        """
        num_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) if bucket_by else 0
        )
        layout = dict(options or {}), list(partition_by), bucket_by, num_buckets
        dataset = Dataset(
            [], file_format, rows.schema.jsonValue(), *layout, loaded=self.version
        )
        self.datasets[name] = replace(
            dataset, folders=[self._write(name, dataset, rows, clustered)]
        )

    def replace_files(
        self, name: str, file_format: str, write: Callable[[str], None]
    ) -> None:
        """Replace a non-tabular artifact, such as a model, by calling ``write`` with a new path."""
        folder = self._new_folder(name)
        write(f"{self.root}/{folder}")
        self.datasets[name] = Dataset([folder], file_format, loaded=self.version)

    def replace_all(
        self, datasets: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite several datasets concurrently."""
        map_concurrently(
            self.spark,
            datasets,
            lambda name: self.replace(name, datasets[name], file_format),
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows with the same key, and delete the ``removed`` keys.

        Only these changes are written, regardless of dataset size. A key in both inputs keeps its
        new rows. The operation is idempotent and creates the dataset if it does not exist.
        """
        if name not in self:
            self.replace(name, rows)
            return
        dataset = self.datasets[name]
        schema = self._schema_for(name, rows)
        if dataset.patches and dataset.key != list(key):
            raise ValueError(f"{name} is already keyed by {', '.join(dataset.key)}")

        def read_patch(folder: str) -> DataFrame:
            return self._scan(
                dataset, [f"{self.root}/{folder}"], _with_tombstone_field(schema)
            )

        patch_df = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            patch_df = union_all(
                [patch_df, removed.select(*key, lit(True).alias(_TOMBSTONE_COLUMN))]
            )
        patches_to_merge = _select_patches_to_merge(dataset.patches)
        folder = self._write(
            name,
            dataset,
            _merge_patches([*map(read_patch, patches_to_merge), patch_df], key),
        )
        patches = {
            path: size
            for path, size in dataset.patches.items()
            if path not in patches_to_merge
        }
        patches[folder] = read_patch(folder).count()
        self.datasets[name] = replace(dataset, key=list(key), patches=patches)

    def rewrite(self, name: str, rows: DataFrame, clustered: bool = False) -> None:
        """Replace a dataset's base files and patches with ``rows``, preserving its layout.

        Rows already ``clustered`` by bucket, such as ``nest`` or scan output, need no shuffle.
        """
        dataset = self._dataset(name)
        self._schema_for(name, rows)
        self.datasets[name] = replace(
            dataset, folders=[self._write(name, dataset, rows, clustered)], patches={}
        )

    def compact(self, name: str) -> None:
        """Merge a dataset's patches into base files sorted by key, so that reads need no join."""
        dataset, df = self._dataset(name), self.read(name)
        if not dataset.patches:
            return
        if dataset.bucket_by:
            # A read preserves bucket clustering unless it has to shuffle by another key.
            is_clustered = dataset.has_few_patched_keys or dataset.key == [
                dataset.bucket_by
            ]
            is_fragmented = (
                len(df.inputFiles()) > MAX_FILES_PER_BUCKET * dataset.buckets
            )
            self.rewrite(name, df, clustered=is_clustered and not is_fragmented)
        else:
            self.rewrite(name, df.orderBy(*dataset.key))

    def withdraw(self, name: str) -> None:
        """Drop a dataset from the new version if it exists."""
        self.datasets.pop(name, None)

    def _schema_for(self, name: str, rows: DataFrame) -> StructType:
        """Return a dataset's schema, raising ``ValueError`` if ``rows`` does not match it."""
        schema = StructType.fromJson(self._dataset(name).schema)
        if rows.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{name} is {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return schema

    def _write(
        self, name: str, dataset: Dataset, rows: DataFrame, clustered: bool = False
    ) -> str:
        folder = self._new_folder(name)
        partition_columns = dataset.partition_by
        if dataset.bucket_by:
            rows = cluster_by_bucket(
                rows, dataset.bucket_by, dataset.buckets, clustered
            )
            partition_columns = [BUCKET]
        options = _DEFAULT_OPTIONS.get(dataset.file_format, {}) | dataset.options
        writer = rows.write.format(dataset.file_format).options(**options)
        writer.partitionBy(*partition_columns).save(f"{self.root}/{folder}")
        return folder

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{self.version}-{uuid.uuid4().hex}"
        _written_by_this_run.add(f"{self.root}/{folder}")
        return folder


class Store:
    """A versioned store at ``root``, by default a new path in the session's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "target")).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def latest_version(self) -> int:
        """Return the latest published version, or 0 for a new store.

        Versions are contiguous, so a binary search avoids listing a long history.
        """

        def is_unpublished(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a published version, by default the latest, isolated from later updates."""
        if version is None:
            version = self.latest_version()
        if version == 0:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        datasets = {
            name: Dataset(**entry) for name, entry in manifest["datasets"].items()
        }
        return Snapshot(self.spark, self.root, version, datasets, manifest["batches"])

    def read(self, name: str, paths: Iterable[str] | None = None) -> DataFrame:
        return self.snapshot().read(name, paths)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        base = self.snapshot()
        update = Update(
            self.spark,
            self.root,
            base.version + 1,
            dict(base.datasets),
            dict(base.batches),
        )
        yield update
        if (update.datasets, update.batches) == (base.datasets, base.batches):
            update.version = base.version
        else:
            self._publish(update)

    def publish(
        self, datasets: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> Snapshot:
        """Overwrite the given datasets atomically and return the new snapshot."""
        with self.update() as update:
            update.replace_all(datasets, file_format)
        return update

    def folders_of(self, name: str) -> dict[str, int]:
        """Map each existing folder of a dataset to the version it was written for."""
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, self._files.names_in(f"{self.root}/{name}")
        )
        return {
            f"{self.root}/{name}/{match[0]}": int(match[1])
            for match in matches
            if match
        }

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders not needed by the last ``keep_versions`` versions or by a run in progress.

        This includes folders of datasets that were dropped or never published.
        """
        if keep_versions < 1:
            raise ValueError("the newest version is always kept")
        latest_version = self.latest_version()
        referenced_folders = {
            f"{self.root}/{folder}"
            for version in range(latest_version + 1)[-keep_versions:]
            for dataset in self.snapshot(version).datasets.values()
            for folder in (*dataset.folders, *dataset.patches)
        }
        return [
            folder
            for name in self._files.names_in(self.root)
            if not name.startswith("_")
            for folder, version in self.folders_of(name).items()
            if folder not in referenced_folders and version <= latest_version
        ]

    def remove_own_unused_folders(self) -> list[str]:
        """Delete the unused folders written by this run and return the remaining unused folders.

        Earlier versions cannot be read afterwards.
        """
        unused = self.unused_folders()
        for folder in _written_by_this_run.intersection(unused):
            self._files.delete_folder(folder)
        return [folder for folder in unused if folder not in _written_by_this_run]

    def _publish(self, update: Update) -> None:
        datasets = {
            name: asdict(dataset) for name, dataset in sorted(update.datasets.items())
        }
        temp_path = f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
        self._files.write_text(
            temp_path, json.dumps({"datasets": datasets, "batches": update.batches})
        )
        if not self._files.rename_if_absent(
            temp_path, self._manifest_path(update.version)
        ):
            raise ConcurrentUpdateError(
                f"version {update.version} of {self.root} already exists"
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


def _with_tombstone_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_TOMBSTONE_COLUMN, BooleanType())])


def _select_patches_to_merge(patches: Mapping[str, int]) -> list[str]:
    """Select the newest patches to merge once ``MAX_PATCHES`` is reached.

    Selection stops at a patch over twice their combined size, so large ones are rarely rewritten.
    """
    if len(patches) < MAX_PATCHES:
        return []
    folders = list(patches)
    sizes = list(patches.values())
    start = len(sizes) - 1
    while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return folders[start:]


def _merge_patches(
    patches: Sequence[DataFrame], key: Sequence[str], broadcast_keys: bool = False
) -> DataFrame:
    """Merge patches into one, keeping each key's rows from the latest patch that contains it."""
    if len(patches) == 1:
        return patches[0]
    rows = union_all(
        patch_df.withColumn("_patch", lit(i)) for i, patch_df in enumerate(patches)
    )
    latest_df = rows.groupBy(*key).agg(F.max("_patch").alias("_last"))
    joined_df = null_safe_join(
        rows, broadcast(latest_df) if broadcast_keys else latest_df, key
    )
    return joined_df.filter("_patch = _last").drop("_patch", "_last")
