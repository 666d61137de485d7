"""Tests for job side outputs: quarantine tables, overflow documents and samples."""

import math
from collections import Counter

from pyspark.sql.functions import col

from chartfold.audits.integrity import orphan_quarantine
from chartfold.operators.duplicates import get_rejected_rows, deduplicate_by_key
from chartfold.operators.nesting import attach_ancestor_keys
from chartfold.plans.records import ADMISSIONS, PATIENTS
from chartfold.plans.variants import (
    NOTE_OVERFLOW,
    note_overflow_buckets,
    sample_patients,
)
from chartfold.sinks.store import Store
from chartfold.sources.files import read_tables
from tests.support import assert_matches_sql, to_multiset, run_duckdb_query


def test_every_row_is_nested_or_quarantined(spark, odd_tables, target):
    orphan_quarantine(spark, odd_tables, target)
    matched_tables = attach_ancestor_keys(PATIENTS, odd_tables)
    for node in ADMISSIONS.walk():
        source_df = odd_tables[node.table]
        matched_rows = to_multiset(matched_tables[node.name].select(*source_df.columns))
        orphan_rows = to_multiset(
            Store(spark, target).read(f"orphans_{node.table}").drop("reason")
        )
        assert orphan_rows == {
            row: count
            for row, count in to_multiset(source_df).items()
            if row not in matched_rows
        }


def test_deduplicated_and_rejected_rows_reconcile_with_source(cluster, odd_tables):
    deduplicated_rows = to_multiset(
        deduplicate_by_key(odd_tables["icu_stays"], "icu_stay_id")
    )
    all_rows = deduplicated_rows.copy()
    for *row, reason, count in get_rejected_rows(
        odd_tables["icu_stays"], "icu_stay_id"
    ).collect():
        all_rows[tuple(row)] += count
        if row[0] is None:
            assert reason == "null_id"
        else:
            assert reason == (
                "exact_copy" if tuple(row) in deduplicated_rows else "conflict"
            )
    assert all_rows == to_multiset(odd_tables["icu_stays"])
    assert max(Counter(row[0] for row in deduplicated_rows.elements()).values()) == 1


def test_overflow_documents_preserve_note_content_and_order(
    cluster, odd_tables, target
):
    note_overflow_buckets(cluster, odd_tables, target)
    buckets = (
        Store(cluster, target)
        .read(NOTE_OVERFLOW)
        .orderBy("admissionId", "bucket")
        .collect()
    )
    notes = [
        (note[0], bucket.admissionId, *note[1:])
        for bucket in buckets
        for note in bucket.notes
    ]
    assert Counter(notes) == to_multiset(
        odd_tables["note_events"].filter("admission_id IS NOT NULL")
    )
    sort_keys = [
        (note[1], note[0] or 0, len((note[-1] or "").encode())) for note in notes
    ]
    assert sort_keys == sorted(sort_keys)


def test_sample_is_about_ten_percent_and_depends_only_on_patient_id(
    spark, large_source
):
    tables = read_tables(spark, large_source, PATIENTS.tables)
    sampled_ids = {row.patient_id for row in sample_patients(spark, tables).collect()}
    patient_ids_sql = "SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL ORDER BY 1"
    ids = [row[0] for row in run_duckdb_query(large_source, patient_ids_sql).fetchall()]
    lower_half = ids[: len(ids) // 2]
    for group in (ids, lower_half):
        assert abs(
            len(sampled_ids.intersection(group)) - len(group) / 10
        ) <= 1.5 * math.sqrt(len(group))

    subset_df = (
        tables["patients"]
        .filter(col("patient_id") <= lower_half[-1])
        .repartition(3, "gender")
    )
    resampled_df = sample_patients(spark, {**tables, "patients": subset_df})
    assert {
        row.patient_id for row in resampled_df.collect()
    } == sampled_ids.intersection(lower_half)


def test_sample_includes_all_rows_for_sampled_patients(cluster, odd_source, target):
    counts_df = sample_patients(cluster, odd_source, target, fraction=0.5)
    sampled_ids = [row.patient_id for row in counts_df.collect()]

    def build_child_query(table: str, patient_filter: str) -> str:
        return f"""FROM {table} c WHERE EXISTS (FROM admission a WHERE a.patient_id {patient_filter}
            AND a.admission_id IS NOT DISTINCT FROM c.admission_id)"""

    for node in PATIENTS.walk():
        direct_filter_sql = f"FROM {node.table} WHERE patient_id IN {sampled_ids}"
        expected_rows_sql = (
            direct_filter_sql
            if node.children
            else build_child_query(node.table, f"IN {sampled_ids}")
        )
        assert_matches_sql(
            Store(cluster, target).read(f"sample_{node.table}"),
            odd_source,
            expected_rows_sql,
        )

    expected_counts_sql = f"""
        SELECT patient_id, count(*) AS patient_rows,
          (SELECT count(*) FROM admission WHERE patient_id = p.patient_id) AS admissions,
          (SELECT count(*) {build_child_query("icu_stays", "= p.patient_id")}) AS icu_stays,
          (SELECT count(*) {build_child_query("note_events", "= p.patient_id")}) AS notes,
          (SELECT count(*) {build_child_query("diagnosis_icd", "= p.patient_id")}) AS diagnoses
        FROM patients p WHERE patient_id IN {sampled_ids} GROUP BY patient_id"""
    assert assert_matches_sql(counts_df, odd_source, expected_counts_sql) > 0
