from pathlib import Path

import duckdb
from pyspark.sql.functions import count_distinct

from chartfold.plans import sql, variants
from chartfold.plans.collection import as_json, ensure_patients, index_name
from chartfold.plans.exports import export_extended_json
from chartfold.plans.increments import apply_changes, prepare_increments
from chartfold.plans.lookups import (
    build_lookup_indexes,
    index_entries_as_text,
    lookup_icd_code,
)
from chartfold.plans.maintenance import (
    compact_collection,
    erase_patients,
    superseded_folders,
    sync_from_extract,
)
from chartfold.plans.records import ICD_CODE
from chartfold.sinks.store import Store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    measure_shuffle_bytes,
    make_long_note_tables,
    write_source,
)


def test_compaction_rewrites_files_and_preserves_data(
    spark, odd_source, odd_tables, target
):
    store = prepare_increments(spark, odd_source, target, [ICD_CODE])
    changes_df = odd_tables["admission_changes"]
    store.publish({"withdrawn": changes_df})
    for batch_filter in ("change_id >= 500", "change_id < 500"):
        with store.update() as update:
            apply_changes(update, changes_df.filter(batch_filter))
            update.withdraw("withdrawn")
    lookup_before = to_multiset(lookup_icd_code(spark, {}, target))
    assert not superseded_folders(spark, target).isEmpty()

    assert_matches_sql(
        compact_collection(spark, target), odd_source, sql.COMPACTED_DOCUMENTS
    )
    assert to_multiset(lookup_icd_code(spark, {}, target)) == lookup_before
    assert superseded_folders(spark, target).isEmpty() and not list(
        Path(target, "withdrawn").iterdir()
    )

    compacted_snapshot = store.snapshot()
    assert not any(dataset.patches for dataset in compacted_snapshot.datasets.values())
    with store.update() as update:
        apply_changes(update, changes_df.filter("change_id < 500"))
    assert store.snapshot() == compacted_snapshot


def test_retrying_interrupted_erasure_removes_all_copies(
    spark, odd_source, odd_tables, target, monkeypatch
):
    for job in (
        build_lookup_indexes,
        variants.release_documents,
        variants.admission_documents,
        variants.note_overflow_buckets,
        export_extended_json,
    ):
        job(spark, odd_source, target)
    requests = {"erasure_requests": odd_tables["erasure_requests"]}
    requested_ids = {
        patient_id for patient_id, _ in requests["erasure_requests"].collect()
    } - {None}

    def find_requested_ids_on_disk() -> set:
        parquet_scan = f"read_parquet('{target}/**/*.parquet', union_by_name = true)"
        json_scan = f"read_json('{target}/**/*.txt', columns = {{patientId: BIGINT}})"
        stored_rows = duckdb.sql(
            f"SELECT patientId FROM {parquet_scan} UNION FROM {json_scan}"
        ).fetchall()
        return requested_ids & {row[0] for row in stored_rows}

    with monkeypatch.context() as patcher:
        patcher.setattr(Store, "remove_own_unused_folders", Store.unused_folders)
        report_df = erase_patients(spark, requests, target)
    assert_matches_sql(report_df, odd_source, sql.ERASURE_RECORD_COUNTS)
    assert find_requested_ids_on_disk()
    assert (
        erase_patients(spark, requests, target)
        .filter("records_before != records_after")
        .isEmpty()
    )
    assert not find_requested_ids_on_disk()


def test_sync_writes_only_changed_documents(spark, odd_source, odd_tables, target):
    patients_df = odd_tables["patients"]
    diagnoses_df = odd_tables["diagnosis_icd"]
    initial_overrides = {
        "patients": patients_df.filter("patient_id > 4"),
        "diagnosis_icd": diagnoses_df.union(
            diagnoses_df.filter("admission_id BETWEEN 101 AND 110")
        ),
    }
    new_extract = odd_tables | {
        "patients": patients_df.filter("(patient_id > 20) IS NOT TRUE")
    }
    ensure_patients(spark, odd_tables | initial_overrides, target, [ICD_CODE])
    old_sql = sql.nested_sql(
        "(FROM patients WHERE patient_id > 4)",
        diagnosis_icd="""(FROM diagnosis_icd
            UNION ALL FROM diagnosis_icd WHERE admission_id BETWEEN 101 AND 110)""",
    )
    new_sql = sql.nested_sql("(FROM patients WHERE (patient_id > 20) IS NOT TRUE)")

    actions_df = sync_from_extract(spark, new_extract, target)
    store = Store(spark, target)
    assert_matches_sql(actions_df, odd_source, sql.sync_actions_sql(old_sql, new_sql))
    assert actions_df.select(count_distinct("action")).first() == (4,)
    assert_matches_sql(
        as_json(store.read("patients")), odd_source, new_sql + sql.CHARTS_AS_JSON
    )
    index_entries_sql = f"""FROM ({sql.INDEX_ENTRIES})
        WHERE index_path = '{ICD_CODE}' AND (patientId > 20) IS NOT TRUE"""
    assert_matches_sql(
        index_entries_as_text({ICD_CODE: store.read(index_name(ICD_CODE))}),
        odd_source,
        index_entries_sql,
    )

    (patch,) = store.snapshot().datasets["patients"].patches
    written_ids = set(
        to_multiset(spark.read.parquet(f"{target}/{patch}").select("patientId"))
    )
    assert written_ids == set(
        to_multiset(actions_df.filter("action != 'unchanged'").select("patientId"))
    )
    assert (
        sync_from_extract(spark, new_extract, target)
        .filter("action != 'unchanged'")
        .isEmpty()
    )
    assert store.latest_version() == 2


def test_erasure_does_not_shuffle_documents(cluster, tmp_path, target):
    tables, text_bytes = make_long_note_tables()
    source = write_source(
        tmp_path / "source", tables | {"erasure_requests": [(1007, None)]}
    )
    ensure_patients(cluster, source, target)
    shuffle_bytes = measure_shuffle_bytes(
        cluster, lambda: erase_patients(cluster, source, target)
    )
    assert shuffle_bytes < text_bytes / 10
    remaining_df = Store(cluster, target).read("patients").select("patientId")
    assert to_multiset(remaining_df) == {
        (n,): 1 for n, *_ in tables["patients"] if n != 1007
    }


def test_compaction_and_report_do_not_shuffle_documents(cluster, tmp_path, target):
    tables, text_bytes = make_long_note_tables()
    tables["admission_changes"] = [(1, None, "U", 1007, 1008, *[None] * 6)]
    source = write_source(tmp_path / "source", tables)
    with prepare_increments(cluster, source, target).update() as update:
        apply_changes(
            update, cluster.read.parquet(f"{source}/admission_changes.parquet")
        )

    def compact_and_verify() -> None:
        assert_matches_sql(
            compact_collection(cluster, target), source, sql.COMPACTED_DOCUMENTS
        )

    assert measure_shuffle_bytes(cluster, compact_and_verify) < text_bytes / 10
