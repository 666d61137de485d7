"""Write, index, patch and read the stored collections."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from chartfold.functions.json_text import to_json
from chartfold.operators.indexes import (
    VALUE_COLUMN,
    diff_index_entries,
    build_index_entries,
    build_sorted_index,
)
from chartfold.operators.keys import repeated_keys
from chartfold.operators.nesting import nest, project
from chartfold.operators.tree import Node
from chartfold.operators.unnesting import (
    counting_paths,
    element_count,
    unnest,
    unnest_paths,
)
from chartfold.plans.records import (
    COUNT_NAMES,
    DICTIONARY,
    DICTIONARY_KEY,
    PATIENT_ID,
    PATIENT_PATHS,
    PATIENTS,
)
from chartfold.sinks.store import Snapshot, Store, Update
from chartfold.sources.files import Source, Tables, read_table, read_tables
from chartfold.workspace import run_concurrently, map_concurrently, materialize

log = logging.getLogger(__name__)

# Prefix of the state datasets that incremental jobs keep until the next full patients load.
INCREMENT_PREFIX = "patients_increment_"

# Files are sorted by patient id, and a Bloom filter skips row groups that lack the requested id.
_PATIENT_FILE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{PATIENT_ID}": "true",
    f"parquet.bloom.filter.expected.ndv#{PATIENT_ID}": "100000",
}


def load_patients(
    spark: SparkSession, source: Source, target: str | None = None
) -> Snapshot:
    """Replace the target's patients collection and rebuild its existing indexes."""
    with Store(spark, target).update() as update:
        paths = indexed_paths(update)
        stage_patients(update, source)
        stage_indexes(update, paths)
    return update


def ensure_patients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    paths: Sequence[str] = (),
) -> Snapshot:
    """Return a target snapshot, building the patients and their indexes on ``paths`` if missing."""
    with Store(spark, target).update() as update:
        stage_missing_patients(update, source, paths)
    return update


def ensure_dictionary(
    spark: SparkSession, source: Source, target: str | None = None
) -> Snapshot:
    """Return a target snapshot, loading the dictionary without deduplication if it is missing."""
    with Store(spark, target).update() as update:
        stage_missing_dictionary(update, source)
    return update


def stage_missing_patients(
    update: Update, source: Source, paths: Sequence[str] = ()
) -> None:
    if PATIENTS.name not in update:
        _write_patients(update, source)
    stage_indexes(update, [path for path in paths if index_name(path) not in update])


def stage_missing_dictionary(update: Update, source: Source) -> None:
    if DICTIONARY.name not in update:
        df = read_table(update.spark, source, DICTIONARY.table)
        stage_dictionary(update, project(DICTIONARY, df))


def stage_collections(update: Update, tables: Tables) -> None:
    """Replace the dictionary and patients collections concurrently."""
    run_concurrently(
        update.spark,
        lambda: stage_dictionary(update, project(DICTIONARY, tables[DICTIONARY.table])),
        lambda: stage_patients(update, tables),
    )


def stage_patients(update: Update, source: Source) -> None:
    """Stage a full refresh of the patients, dropping existing indexes and incremental state."""
    drop_increments(update)
    _write_patients(update, source)


def drop_increments(update: Update) -> None:
    for name in list(update.datasets):
        if name.startswith(INCREMENT_PREFIX):
            update.withdraw(name)


def _write_patients(update: Update, source: Source) -> None:
    documents = nest(PATIENTS, read_tables(update.spark, source, PATIENTS.tables))
    update.replace(
        PATIENTS.name,
        documents,
        options=_PATIENT_FILE_OPTIONS,
        bucket_by=PATIENT_ID,
        clustered=True,
    )
    for path in PATIENT_PATHS:
        update.withdraw(index_name(path))


def has_unique_keys(dictionary: DataFrame) -> bool:
    """Check that dictionary keys are unique before loading, and log one duplicate if not."""
    duplicate = repeated_keys(dictionary, DICTIONARY_KEY).first()
    if duplicate:
        log.warning(
            "refusing to load a dictionary with repeated keys: %s", duplicate.asDict()
        )
    return duplicate is None


def stage_dictionary(update: Update, documents: DataFrame) -> None:
    """Replace the dictionary, sorting it by key so that it needs no separate index."""
    update.replace(DICTIONARY.name, documents.orderBy(*DICTIONARY_KEY))


def index_name(path: str) -> str:
    return f"{PATIENTS.name}_by_{path}"


def indexed_paths(snapshot: Snapshot) -> list[str]:
    return [path for path in PATIENT_PATHS if index_name(path) in snapshot]


def stage_indexes(update: Update, paths: Iterable[str]) -> None:
    """Rebuild indexes from the staged patients, reading only the id and indexed field for each."""

    def rebuild_index(path: str) -> None:
        documents = update.read(PATIENTS.name, [PATIENT_ID, path])
        update.replace(
            index_name(path),
            build_sorted_index(build_index_entries(documents, path, PATIENT_ID)),
        )

    map_concurrently(update.spark, paths, rebuild_index)


def replace_patients(
    update: Update, old_df: DataFrame, new_df: DataFrame, same_ids: bool = False
) -> dict[str, DataFrame]:
    """Replace the documents in ``old_df`` with ``new_df`` and return the index diffs by path.

    ``old_df`` must include every stored document for its patient ids. Each stored index is patched
    with the diff without being read. Set ``same_ids`` when both inputs have the same patient ids,
    so that no document deletes need to be recorded.
    """
    paths = indexed_paths(update)
    if paths:
        new_df = materialize(new_df)

    def patch_index(path: str) -> DataFrame:
        old_and_new_entries = (
            build_index_entries(documents, path, PATIENT_ID)
            for documents in (old_df, new_df)
        )
        changes = diff_index_entries(*old_and_new_entries)
        added = changes.filter("kind = 'add'").drop("kind")
        removed = changes.filter("kind = 'remove'")
        update.upsert(index_name(path), added, [VALUE_COLUMN, PATIENT_ID], removed)
        return changes

    index_diffs, _ = run_concurrently(
        update.spark,
        lambda: map_concurrently(update.spark, paths, patch_index),
        lambda: update.upsert(
            PATIENTS.name, new_df, [PATIENT_ID], removed=None if same_ids else old_df
        ),
    )
    return index_diffs


def read_stored_rows(
    snapshot: Snapshot, level: str, tree: Node = PATIENTS
) -> DataFrame:
    """Read one level of the stored documents as source rows, pruning unneeded fields."""
    return unnest(tree, snapshot.read(tree.name, unnest_paths(tree, level)), level)


def read_for_counting(
    snapshot: Snapshot, *paths: str, name: str = PATIENTS.name
) -> DataFrame:
    """Read the stored patients with only ``paths`` and the fields needed to count elements."""
    return snapshot.read(name, [*counting_paths(PATIENTS), *paths])


def element_counts() -> list[Column]:
    """Return an element count column for each nested level of a patient document."""
    return [
        element_count(PATIENTS, level).alias(name)
        for level, name in COUNT_NAMES.items()
    ]


def as_json(documents: DataFrame) -> DataFrame:
    """Return ``patientId`` and the full ``document`` serialized as JSON."""
    return documents.select(PATIENT_ID, to_json(struct("*")).alias("document"))


def arrays_as_json(tree: Node, documents: DataFrame) -> DataFrame:
    """Return the documents as flat rows, with each child array serialized as JSON."""
    return documents.withColumns(
        {node.name: to_json(col(node.name)) for node in tree.children}
    )
