import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartfold.plans import sql
from chartfold.plans.changes import (
    document_diff,
    incremental_patient_documents,
    merge_admission_changes,
    update_lookup_indexes,
    upsert_dictionary,
)
from chartfold.plans.collection import (
    as_json,
    index_name,
    load_patients,
    read_stored_rows,
)
from chartfold.plans.increments import add_notes, apply_changes, prepare_increments
from chartfold.plans.lookups import index_entries_as_text
from chartfold.plans.records import ADMIT_TIME, NOTE_TIME, NOTES
from chartfold.sinks.store import Snapshot, Store
from tests.odd_rows import make_edge_case_rows
from tests.support import (
    assert_matches_sql,
    to_multiset,
    measure_shuffle_bytes,
    make_long_note_tables,
    write_source,
)


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record which folders from earlier versions are scanned during updates."""
    original_scan = Snapshot._scan
    scanned_folders = set()

    def record_scan(snapshot: Snapshot, dataset, folders: list[str], schema):
        scanned_folders.update(
            folder for folder in folders if f"/{snapshot.version}-" not in folder
        )
        return original_scan(snapshot, dataset, folders, schema)

    monkeypatch.setattr(Snapshot, "_scan", record_scan)
    return scanned_folders


def test_merge_handles_out_of_order_change_batches(
    spark, odd_source, odd_tables, target
):
    for batch_filter in ("change_id >= 500", "change_id < 600", "true"):
        changes = odd_tables["admission_changes"].filter(batch_filter)
        tables = {**odd_tables, "admission_changes": changes}
        merged = merge_admission_changes(spark, tables, target)
    assert_matches_sql(merged, odd_source, sql.MERGED_ADMISSIONS)
    # One version for the initial load and one per batch; replaying the full log is a no-op.
    assert Store(spark, target).latest_version() == 3


def test_refresh_preserves_notes_added_after_initial_load(
    spark, odd_source, odd_tables, target
):
    notes = odd_tables["note_events"]
    store = Store(spark, target)
    initial_tables = {**odd_tables, "note_events": notes.filter("has_error IS NULL")}
    prepare_increments(spark, initial_tables, target)
    for batch_filter in ("has_error", "NOT has_error"):
        with store.update() as update:
            add_notes(update, notes.filter(batch_filter))
    documents = incremental_patient_documents(spark, initial_tables, target)
    assert_matches_sql(documents, odd_source, sql.DOCUMENTS_AFTER_CHANGES)


@pytest.mark.parametrize(
    "earlier_jobs",
    [
        (incremental_patient_documents, load_patients),
        (load_patients, merge_admission_changes),
    ],
    ids=["undone by a full load", "merged into the table only"],
)
def test_refresh_applies_changes_missing_from_documents(
    spark, odd_source, target, earlier_jobs
):
    for job in earlier_jobs:
        job(spark, odd_source, target)
    documents = incremental_patient_documents(spark, odd_source, target)
    assert_matches_sql(documents, odd_source, sql.DOCUMENTS_AFTER_CHANGES)


def test_dictionary_upsert_is_idempotent(spark, odd_source, target):
    first, second = (upsert_dictionary(spark, odd_source, target) for _ in range(2))
    assert to_multiset(first.drop("outcome")) == to_multiset(second.drop("outcome"))
    assert set(to_multiset(second.select("outcome"))) == {("kept",), ("unchanged",)}


def test_orphaned_notes_are_attached_when_admission_is_reinserted(
    spark, odd_source, odd_tables, target
):
    notes = odd_tables["note_events"]
    changes = odd_tables["admission_changes"]
    store = prepare_increments(
        spark, {**odd_tables, "note_events": notes.filter("has_error")}, target
    )
    deletes = changes.withColumn("change_id", -changes.change_id).replace(
        ["I", "U"], "D", "op"
    )
    with store.update() as update:
        apply_changes(update, deletes)
        add_notes(update, notes.filter("has_error IS NOT TRUE"))
        apply_changes(update, changes)
    assert_matches_sql(
        as_json(store.read("patients")), odd_source, sql.DOCUMENTS_AFTER_CHANGES
    )


def test_single_row_batch_reads_one_bucket_per_table_and_no_index(
    spark, odd_source, odd_tables, target, opened
):
    changes = odd_tables["admission_changes"]
    with prepare_increments(spark, odd_source, target, [ADMIT_TIME]).update() as update:
        apply_changes(update, changes)

    opened.clear()
    with Store(spark, target).update() as update:
        apply_changes(
            update,
            spark.createDataFrame(
                [(1000, None, "D", 100, *[None] * 7)], changes.schema
            ),
        )
    scanned_buckets = {
        re.fullmatch(f"{target}/(.*)/.*/_bucket=(.*)", folder).groups()
        for folder in opened
    }
    assert len(scanned_buckets) == len(dict(scanned_buckets)) and "patients" in dict(
        scanned_buckets
    )


def test_read_amplification_stays_bounded_across_small_batches(
    spark, sample_source, target, opened
):
    store = prepare_increments(spark, sample_source, target)
    stored_notes = read_stored_rows(store.snapshot(), NOTES.name)
    unique_notes = (
        stored_notes.dropna()
        .groupBy(*stored_notes.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )
    note = spark.createDataFrame(
        unique_notes.orderBy("note_id").limit(1).toArrow(), stored_notes.schema
    )

    rows_read = []
    for _ in range(20):
        opened.clear()
        with store.update() as update:
            add_notes(update, note)
        files = {file for folder in opened for file in Path(folder).rglob("*.parquet")}
        rows_read.append(sum(pq.read_metadata(file).num_rows for file in files))

    assert 0 < max(rows_read) <= 1.2 * rows_read[1]
    assert (
        read_stored_rows(store.snapshot(), NOTES.name).count()
        == stored_notes.count() + 20
    )


def test_index_update_and_diff_use_existing_target(spark, odd_source, target):
    initial_snapshot = load_patients(spark, odd_source, target)
    assert_matches_sql(
        document_diff(spark, odd_source, target), odd_source, sql.ADMISSION_DIFFERENCES
    )
    assert (
        Store(spark, target).snapshot().datasets["patients"]
        == initial_snapshot.datasets["patients"]
    )

    assert_matches_sql(
        update_lookup_indexes(spark, odd_source, target), odd_source, sql.INDEX_CHANGES
    )
    assert update_lookup_indexes(spark, odd_source, target).isEmpty()
    assert document_diff(spark, odd_source, target).isEmpty()


def test_large_batches_shuffle_new_notes_twice_and_stored_notes_once(
    cluster, tmp_path, target
):
    long_note_tables, text_bytes = make_long_note_tables()
    tables = {
        name: rows + long_note_tables.get(name, [])
        for name, rows in make_edge_case_rows().items()
    }
    batch = cluster.read.parquet(
        f"{write_source(tmp_path / 'batch', tables)}/note_events.parquet"
    )
    initial_source = write_source(tmp_path / "start", tables | {"note_events": []})
    final_source = write_source(
        tmp_path / "end", tables | {"note_events": tables["note_events"] * 2}
    )

    with prepare_increments(
        cluster, initial_source, target, [NOTE_TIME]
    ).update() as update:
        for expected_shuffles in (2, 3):
            shuffle_bytes = measure_shuffle_bytes(
                cluster, lambda: add_notes(update, batch)
            )
            assert text_bytes < shuffle_bytes < (expected_shuffles + 0.5) * text_bytes
    assert not update.datasets["patients"].patches
    assert_matches_sql(
        as_json(update.read("patients")), final_source, sql.WHOLE_DOCUMENTS
    )
    entries = index_entries_as_text({NOTE_TIME: update.read(index_name(NOTE_TIME))})
    assert_matches_sql(
        entries,
        final_source,
        f"FROM ({sql.INDEX_ENTRIES}) WHERE index_path = '{NOTE_TIME}'",
    )
