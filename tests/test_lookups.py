import pytest

from chartfold.plans import sql
from chartfold.plans.collection import (
    as_json,
    ensure_patients,
    index_name,
    read_for_counting,
)
from chartfold.plans.lookups import build_lookup_indexes, find_by_values, find_where
from chartfold.plans.records import ADMISSION_ID, ICD_CODE, NOTE_TIME, PATIENT_ID
from chartfold.plans.search import code_posting_buckets, note_text_search
from chartfold.sinks import buckets
from chartfold.sinks.store import Snapshot
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    write_source,
)


@pytest.fixture(scope="module")
def stored(spark, odd_source) -> Snapshot:
    return ensure_patients(spark, odd_source, paths=[ADMISSION_ID, ICD_CODE])


def test_selective_lookup_pushes_down_filter_without_shuffle(stored):
    plan = get_physical_plan(
        find_where(stored, ADMISSION_ID, lambda admission_id: admission_id == 100)
    )
    assert "EqualTo(patientId,1)" in plan
    assert "Exchange" not in plan


def test_lookup_with_many_matches_does_not_shuffle_documents(
    stored, odd_source, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", 1)
    matches = find_where(stored, ICD_CODE, lambda code: code == "C201")
    assert "Exchange hash" not in get_physical_plan(
        matches
    ) and "exists" not in get_physical_plan(matches)
    assert_matches_sql(as_json(matches), odd_source, sql.DOCUMENTS_BY_ICD_CODE)


def test_lookup_prunes_files_regardless_of_match_count(spark, tmp_path):
    ids = spark.range(3000)
    expected_ids = [
        row.id
        for row in ids.filter(buckets.bucket_id(ids, "id", 8).isin(2, 5)).collect()
    ]
    tables = {
        "patients": [(n, None, None, None, None) for n in range(3000)],
        "admission": [(n, n, *[None] * 6) for n in range(3000)],
        "diagnosis_icd": [(n, n, "C201", *[None] * 4) for n in expected_ids],
    }
    snapshot = ensure_patients(spark, write_source(tmp_path, tables), paths=[ICD_CODE])
    matches = find_where(snapshot, ICD_CODE, lambda code: code == "C201")
    assert sorted(row.patientId for row in matches.collect()) == expected_ids
    assert len(expected_ids) > buckets.MAX_LISTED_KEYS
    scanned_files = [file for file in matches.inputFiles() if "/patients/" in file]
    assert (len(scanned_files), len(snapshot.read("patients").inputFiles())) == (2, 8)


def test_large_value_list_falls_back_to_join(
    stored, odd_source, odd_tables, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(buckets, "MAX_BROADCAST_KEYS", 1)
    lookup_keys = (
        odd_tables["admission_changes"].filter("op = 'D'").select("admission_id")
    )
    matches = find_by_values(stored, ADMISSION_ID, lookup_keys)
    assert_matches_sql(as_json(matches), odd_source, sql.DOCUMENTS_BY_ADMISSION_ID)


def test_unknown_value_returns_no_rows(stored):
    assert find_where(stored, ICD_CODE, lambda code: code == "no such code").isEmpty()


def test_indexing_and_counting_never_read_note_text(stored):
    assert "noteText" not in get_physical_plan(
        stored.read("patients", [PATIENT_ID, NOTE_TIME])
    )
    assert "noteText" not in get_physical_plan(read_for_counting(stored))


def test_files_are_sorted_by_lookup_key(stored):
    for name, column in (("patients", PATIENT_ID), (index_name(ADMISSION_ID), "value")):
        for file in stored.read(name).inputFiles():
            values = [
                row[0] or 0
                for row in stored.spark.read.parquet(file)[[column]].collect()
            ]
            assert values == sorted(values)


def test_posting_buckets_span_slice_boundaries(cluster, odd_source):
    expected_sql = sql.CODE_POSTING_BUCKETS.replace("+ 249) // 250", "+ 2) // 3")
    assert_matches_sql(
        code_posting_buckets(cluster, odd_source, 3), odd_source, expected_sql
    )


def test_text_search_matches_whole_words_ignoring_ascii_case(spark, tmp_path):
    # Synthetic note text.
    texts = ["FEVER/rash_Fever", "feverish rash", "𠀀fever rash", "fever raſh", "fever"]
    texts.append("filler " * 50_000 + "rash, fever")
    tables = {
        "patients": [(n, None, None, None, None) for n in range(len(texts))],
        "admission": [(n, n, *[None] * 6) for n in range(len(texts))],
        "note_events": [(n, n, *[None] * 5, text) for n, text in enumerate(texts)] * 2,
    }
    matches = note_text_search(spark, write_source(tmp_path, tables))
    assert to_multiset(matches) == {(0, 1, 3, None): 1, (5, 1, 2, None): 1}
