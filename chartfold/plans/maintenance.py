"""Maintenance jobs for a target: compaction, patient erasure and syncing from a new extract.

Compaction and erasure supersede folders, but delete only those written by the current run. This
library never deletes folders from earlier runs: the jobs log a warning, and ``superseded_folders``
lists them for a retention job. An erasure is complete only once that list is empty.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, from_json, lit, size, when

from chartfold.functions.text import fingerprint
from chartfold.operators.keys import (
    is_broadcastable,
    select_non_null,
    semi_join,
    null_safe_join,
    materialize_distinct_keys,
    anti_join,
    union_all,
)
from chartfold.operators.nesting import nest
from chartfold.plans.collection import (
    as_json,
    replace_patients,
    index_name,
    indexed_paths,
    read_stored_rows,
    drop_increments,
)
from chartfold.plans.increments import CURRENT_ADMISSIONS
from chartfold.plans.migration import document_counts
from chartfold.plans.records import (
    ADMISSIONS,
    COUNT_NAMES,
    PATIENT_ID,
    PATIENTS,
    STANDALONE_ADMISSIONS,
)
from chartfold.plans.variants import NOTE_OVERFLOW, RELEASED
from chartfold.sinks.store import Snapshot, Store, Update
from chartfold.sources.files import Source, Tables, read_table, read_tables
from chartfold.workspace import run_concurrently, map_concurrently, materialize

log = logging.getLogger(__name__)

_PATIENT_COLUMNS = (PATIENT_ID, "patient_id")
_ADMISSION_COLUMNS = ("admissionId", "admission_id")


def compact_collection(spark: SparkSession, target: str) -> DataFrame:
    """Compact all pending patches into the patients, their indexes and every other dataset.

    Query results are unchanged, and an interrupted run is safe to retry. Returns the documents
    with ``stored_copies``, the number of rows with the same id across all remaining files.
    """
    store = Store(spark, target)
    with store.update() as update:
        patched = [name for name, dataset in update.datasets.items() if dataset.patches]
        map_concurrently(spark, patched, update.compact)
    _vacuum_store(store)

    reader = spark.read.schema(update.read(PATIENTS.name, [PATIENT_ID]).schema)
    stored_ids = reader.parquet(
        *store.folders_of(PATIENTS.name), recursiveFileLookup=True
    )
    copy_counts = stored_ids.groupBy(PATIENT_ID).agg(count("*").alias("stored_copies"))
    # Every document is stored at least once, so only duplicate ids need to be joined.
    duplicates = materialize_distinct_keys(
        copy_counts.filter("stored_copies > 1"), copy_counts.columns
    )
    documents = as_json(update.read(PATIENTS.name))
    return null_safe_join(documents, duplicates, [PATIENT_ID], "left").fillna(
        {"stored_copies": 1}
    )


def superseded_folders(
    spark: SparkSession, target: str, keep_versions: int = 1
) -> DataFrame:
    """List the folders not referenced by the target's latest ``keep_versions`` versions."""
    folders = Store(spark, target).unused_folders(keep_versions)
    return spark.tvf.explode(lit(folders).cast("array<string>")).toDF("folder")


def erase_patients(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Atomically delete the patients listed in ``erasure_requests`` from all tables in a target.

    A row is deleted if it references one of these patients or, in tables without a patient column,
    an admission that belongs only to them. Only the requests are read from the source. Models and
    notes landed by ``stream_note_ingest`` are not covered. Returns record counts per owner before
    and after erasure for the collections, their indexes and the note overflow.
    """
    requests = select_non_null(
        read_table(spark, source, "erasure_requests"), "patient_id"
    )
    patient_ids = materialize_distinct_keys(requests, ["patient_id"])
    store = Store(spark, target)
    snapshot = store.snapshot()
    counts_before, admission_ids = run_concurrently(
        spark,
        lambda: materialize(_count_records_per_owner(snapshot, "records_before")),
        lambda: materialize_distinct_keys(
            _find_exclusive_admissions(patient_ids, snapshot), ["admission_id"]
        ),
    )
    # Small id sets are matched during the scan, which preserves bucketing and range partitioning.
    can_broadcast = is_broadcastable(patient_ids) and is_broadcastable(admission_ids)

    def erase_from_dataset(name: str) -> None:
        df = update.read(name)
        join_key = _find_patient_column(df)
        ids_to_erase = patient_ids
        if join_key is None:
            join_key = _find_admission_column(df)
            ids_to_erase = admission_ids
        if join_key is None:
            return
        retained = anti_join(
            df.withColumn("_owner", join_key), ids_to_erase.toDF("_owner"), ["_owner"]
        )
        if name in map(index_name, indexed_paths(snapshot)):
            retained = (
                retained.sortWithinPartitions if can_broadcast else retained.orderBy
            )(*df.columns)
        update.rewrite(name, retained.drop("_owner"), clustered=can_broadcast)

    with store.update() as update:
        map_concurrently(
            spark,
            [name for name, dataset in update.datasets.items() if dataset.schema],
            erase_from_dataset,
        )
    _vacuum_store(store)
    counts_after = _count_records_per_owner(update, "records_after")
    return null_safe_join(
        counts_before, counts_after, ["dataset", "owner_id"], "left"
    ).fillna({"records_after": 0})


def sync_from_extract(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Sync the stored patients to match a full build of a new extract, writing only differences.

    Documents are compared by digest, so no change log is needed. Indexes are patched in the same
    commit, and later incremental loads start from this extract. Returns each patient id's
    ``action``, with its document and element counts after the sync.
    """
    tables = read_tables(spark, source, PATIENTS.tables)
    store = Store(spark, target)
    with store.update() as update:
        actions = materialize(
            _compute_sync_actions(update.read(PATIENTS.name), nest(PATIENTS, tables))
        )
        changed_ids = materialize(
            actions.filter("action != 'unchanged'").select(PATIENT_ID)
        )
        if not changed_ids.isEmpty():
            _rebuild_documents(update, tables, changed_ids)
        drop_increments(update)

    count_columns = ["documents", *COUNT_NAMES.values()]
    counts = document_counts(update).withColumn("documents", lit(1))
    totals = counts.groupBy(PATIENT_ID).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return null_safe_join(actions, totals, [PATIENT_ID], "left").fillna(
        0, count_columns
    )


def _rebuild_documents(update: Update, tables: Tables, ids: DataFrame) -> None:
    """Rebuild the documents for the given patient ids, deleting those absent from ``tables``."""

    def filter_table(name: str) -> DataFrame:
        return materialize(
            semi_join(tables[name], ids.toDF("patient_id"), ["patient_id"])
        )

    filtered_tables = {
        **tables,
        **map_concurrently(
            update.spark, [PATIENTS.table, ADMISSIONS.table], filter_table
        ),
    }
    old_documents = materialize(update.fetch(PATIENTS.name, ids, PATIENT_ID))
    replace_patients(update, old_documents, nest(PATIENTS, filtered_tables))


def _vacuum_store(store: Store) -> None:
    if remaining_folders := store.remove_own_unused_folders():
        log.warning(
            "%d folders of earlier runs still hold old records in %s; see superseded_folders",
            len(remaining_folders),
            store.root,
        )


def _find_patient_column(rows: DataFrame) -> Column | None:
    if rows.dtypes == [("value", "string")]:
        return from_json("value", f"{PATIENT_ID} BIGINT")[PATIENT_ID]
    return next((col(name) for name in _PATIENT_COLUMNS if name in rows.columns), None)


def _find_admission_column(rows: DataFrame) -> Column | None:
    # Keep the change ledger, otherwise replaying the log would restore erased admissions.
    if rows.columns == ["admission_id", "change_id"]:
        return None
    return next(
        (col(name) for name in _ADMISSION_COLUMNS if name in rows.columns), None
    )


def _find_exclusive_admissions(patients: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the stored admission ids that belong exclusively to ``patients``."""
    admission_dfs = [read_stored_rows(snapshot, ADMISSIONS.name)]
    if STANDALONE_ADMISSIONS.name in snapshot:
        admission_dfs.append(
            read_stored_rows(
                snapshot, STANDALONE_ADMISSIONS.name, STANDALONE_ADMISSIONS
            )
        )
    if CURRENT_ADMISSIONS in snapshot:
        admission_dfs.append(snapshot.read(CURRENT_ADMISSIONS))
    admission_patients = union_all(
        df.select("admission_id", "patient_id") for df in admission_dfs
    )
    flagged = null_safe_join(
        admission_patients,
        patients.distinct().withColumn("named", lit(1)),
        ["patient_id"],
        "left",
    )
    exclusivity = flagged.groupBy("admission_id").agg(
        (count("named") == count("*")).alias("theirs")
    )
    return select_non_null(exclusivity.filter("theirs"), "admission_id")


def _count_records_per_owner(snapshot: Snapshot, total: str) -> DataFrame:
    labels = {
        PATIENTS.name: "patients",
        RELEASED: "release",
        STANDALONE_ADMISSIONS.name: "admissions",
    }
    labels |= dict.fromkeys(map(index_name, indexed_paths(snapshot)), "indexes")
    count_dfs = [
        snapshot.read(name, [PATIENT_ID]).select(lit(label), PATIENT_ID, lit(1))
        for name, label in labels.items()
        if name in snapshot
    ]
    if NOTE_OVERFLOW in snapshot:
        buckets = snapshot.read(NOTE_OVERFLOW, ["admissionId", "notes.noteId"])
        count_dfs.append(buckets.select(lit("overflow"), "admissionId", size("notes")))
    counts = union_all(df.toDF("dataset", "owner_id", total) for df in count_dfs)
    return counts.groupBy("dataset", "owner_id").agg(F.sum(total).alias(total))


def _compute_sync_actions(
    old_documents: DataFrame, new_documents: DataFrame
) -> DataFrame:
    """Classify each patient id as inserted, deleted, unchanged or replaced.

    Document arrays are always sorted, so equal documents have equal digests.
    """
    digest = fingerprint(col("document")).alias("digest")
    digests = union_all(
        as_json(documents).select(PATIENT_ID, digest, lit(1).alias(side))
        for side, documents in (("old", old_documents), ("new", new_documents))
    )
    digest_counts = digests.groupBy(PATIENT_ID, "digest").agg(
        *(count(side).alias(side) for side in ("old", "new"))
    )
    action = (
        when(F.sum("old") == 0, "inserted")
        .when(F.sum("new") == 0, "deleted")
        .when(bool_and(col("old") == col("new")), "unchanged")
        .otherwise("replaced")
    )
    return digest_counts.groupBy(PATIENT_ID).agg(action.alias("action"))
