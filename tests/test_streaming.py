"""Test each stream on edge-case rows in three micro-batches, with a failure and a restart."""

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartfold.plans import sql
from chartfold.plans.collection import as_json, index_name, load_patients
from chartfold.plans.increments import prepare_increments
from chartfold.plans.lookups import index_entries_as_text
from chartfold.plans.records import ICD_CODE, NOTE_TIME
from chartfold.sinks.store import Store
from chartfold.streaming import documents, first_notes, jobs, notes
from chartfold.streaming.runner import Feeds
from tests.odd_rows import make_edge_case_rows
from tests.support import assert_matches_sql, to_multiset, write_table

ROWS = make_edge_case_rows()
HOUR = timedelta(hours=1)


@pytest.fixture
def store(cluster, target) -> Store:
    return Store(cluster, target)


@pytest.fixture
def replay(cluster, tmp_path, monkeypatch) -> Callable:
    """Return a job runner that fails the second micro-batch after its writes, then replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    processed_batch_ids = []

    def foreach_batch_fail_once(
        writer: DataStreamWriter, handler: Callable
    ) -> DataStreamWriter:
        def process_batch(batch_df, batch_id: int) -> None:
            handler(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise ConnectionError("staged crash")

        return original_foreach_batch(writer, process_batch)

    def run(job: Callable[..., StreamingQuery], *tables: str) -> None:
        def ingest_batches(*batch_ids: int) -> None:
            for table in tables:
                for n in batch_ids:
                    write_table(
                        tmp_path / table / f"{n}.parquet", table, ROWS[table][n::3]
                    )
            source = Feeds(str(tmp_path), files_per_batch=1)
            job(*(source.read(cluster, table) for table in tables)).awaitTermination()

        with pytest.raises(StreamingQueryException, match="staged crash"):
            ingest_batches(0, 1)
        ingest_batches(2)
        assert processed_batch_ids == [0, 1, 1, 2]

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_fail_once)
    return run


def test_streamed_admission_changes_match_full_rebuild(
    replay, store, odd_source, odd_tables
):
    prepare_increments(store.spark, odd_tables, store.root)
    job = partial(documents.follow_admission_changes, store=store)
    replay(job, "admission_changes")
    assert_matches_sql(
        as_json(store.read("patients")), odd_source, sql.DOCUMENTS_AFTER_CHANGES
    )


def test_notes_are_added_to_documents_and_index_exactly_once(
    replay, store, odd_source, odd_tables
):
    without_notes = {
        **odd_tables,
        "note_events": odd_tables["note_events"].filter("false"),
    }
    prepare_increments(store.spark, without_notes, store.root, [NOTE_TIME])
    replay(partial(documents.follow_notes, store=store), "note_events")
    assert_matches_sql(as_json(store.read("patients")), odd_source, sql.WHOLE_DOCUMENTS)
    entries_df = index_entries_as_text({NOTE_TIME: store.read(index_name(NOTE_TIME))})
    expected_sql = f"FROM ({sql.INDEX_ENTRIES}) WHERE index_path = '{NOTE_TIME}'"
    assert_matches_sql(entries_df, odd_source, expected_sql)


def test_resumed_stream_reprocesses_notes_after_full_reload(
    spark, odd_source, odd_tables, tmp_path, target
):
    without_notes = {
        **odd_tables,
        "note_events": odd_tables["note_events"].filter("false"),
    }
    write_table(
        tmp_path / "note_events" / "0.parquet", "note_events", ROWS["note_events"]
    )
    for _ in range(2):
        load_patients(spark, without_notes, target)
        result_df = jobs.stream_notes_into_documents(
            spark, Feeds(str(tmp_path)), target, without_notes
        )
        assert_matches_sql(result_df, odd_source, sql.WHOLE_DOCUMENTS)


def test_batch_writes_only_sessions_with_new_notes(spark, tmp_path, target):
    for batch_id, hours in enumerate([range(0, 600, 6), [3, 598]]):
        rows = [
            (n, None, None, "n1", None, datetime(2024, 1, 1) + n * HOUR, None, None)
            for n in hours
        ]
        write_table(
            tmp_path / "note_events" / f"{batch_id}.parquet", "note_events", rows
        )
        sessions_df = jobs.stream_author_sessions(spark, Feeds(str(tmp_path)), target)
    assert to_multiset(sessions_df.select("notes")) == {(1,): 99, (3,): 1}
    # The second batch upserts two sessions and deletes the two that were merged into one of them.
    patches = Store(spark, target).snapshot().datasets[notes.AUTHOR_SESSIONS].patches
    assert list(patches.values()) == [100, 4]


def test_admissions_are_assembled_regardless_of_arrival_order(replay, store):
    job = partial(documents.assemble_admissions, store=store)
    replay(job, "admission", "icu_stays", "diagnosis_icd")

    admissions = Counter(row[0] for row in ROWS["admission"])
    stays = Counter(row[1] for row in ROWS["icu_stays"])
    expected = Counter()
    for key in {*admissions, *stays, *(row[1] for row in ROWS["diagnosis_icd"])}:
        codes = [row[2] for row in ROWS["diagnosis_icd"] if row[1] == key]
        codes_str = "|".join(sorted(set(codes) - {None}))
        expected[
            key,
            admissions[key],
            stays[key],
            len(codes),
            key not in admissions,
            codes_str,
        ] = 1
    assert to_multiset(store.read(documents.ASSEMBLED_ADMISSIONS)) == expected


def test_icd_code_index_counts_each_diagnosis_exactly_once(replay, store, odd_tables):
    replay(
        partial(documents.index_diagnoses, tables=odd_tables, store=store),
        "diagnosis_icd",
    )

    patient_ids = {row[0] for row in ROWS["patients"]}
    admission_patient_pairs = {
        row[:2] for row in ROWS["admission"] if row[1] in patient_ids
    }
    times_by_key = defaultdict(list)
    for _, diagnosis_admission_id, code, _, time, *_ in ROWS["diagnosis_icd"]:
        for admission_id, patient_id in admission_patient_pairs:
            if admission_id == diagnosis_admission_id and code is not None:
                times_by_key[code, patient_id].append(time)
    expected = Counter(
        (
            *key,
            len(times),
            *(agg(filter(None, times), default=None) for agg in (min, max)),
        )
        for key, times in times_by_key.items()
    )
    assert to_multiset(store.read(documents.CODE_TOTALS)) == expected
    assert to_multiset(store.read(index_name(ICD_CODE))) == Counter(
        entry[:2] for entry in expected
    )


def test_each_distinct_note_is_ingested_exactly_once(replay, store, odd_tables):
    replay(
        partial(notes.land_notes, admission=odd_tables["admission"], store=store),
        "note_events",
    )

    adm_ids = {row[0] for row in ROWS["admission"]} - {None}
    accepted, quarantined = Counter(), Counter()
    for row in set(ROWS["note_events"]):
        note_id, adm_id, time = row[0], row[1], row[5]
        errors = {
            "no_id": not note_id,
            "no_time": not time,
            "no_admission": adm_id not in adm_ids,
        }
        if any(errors.values()):
            quarantined[*row, max(errors, key=errors.get), time and f"{time:%Y-%m}"] = 1
        else:
            accepted[*row, "accepted", f"{time:%Y-%m}"] = 1
    assert (
        to_multiset(notes.get_accepted_notes_table(store).read().drop("digest"))
        == accepted
    )
    assert (
        to_multiset(notes.get_quarantined_notes_table(store).read().drop("digest"))
        == quarantined
    )
    assert notes.build_landing_report(store).count() == len(accepted) + len(quarantined)


def test_late_notes_update_sliding_window_aggregates(replay, store):
    replay(partial(notes.monitor_note_volume, store=store), "note_events")

    windows = defaultdict(list)
    for *_, note_type, time, has_error, text in ROWS["note_events"]:
        for offset_hours in (0, 6, 12, 18) if time else ():
            latest_start = datetime(time.year, time.month, time.day, time.hour // 6 * 6)
            key = (
                latest_start - offset_hours * HOUR,
                (note_type or "").strip().lower() or "unknown",
            )
            windows[key].append((1, has_error is True, len((text or "").encode())))
    expected = Counter(
        (*key, *map(sum, zip(*metrics))) for key, metrics in windows.items()
    )
    assert to_multiset(store.read(notes.NOTE_WINDOWS)) == expected


def test_late_notes_merge_into_sessions(replay, store):
    replay(partial(notes.track_author_sessions, store=store), "note_events")

    events = {(row[3], row[5], row[0]) for row in ROWS["note_events"]}
    sessions = []
    for author, time in sorted(event[:2] for event in events if None not in event[:2]):
        if (
            not sessions
            or sessions[-1][0] != author
            or time - sessions[-1][2] >= 4 * HOUR
        ):
            sessions.append([author, time, time, 0])
        sessions[-1][2:] = time, sessions[-1][3] + 1
    assert to_multiset(store.read(notes.AUTHOR_SESSIONS)) == Counter(
        map(tuple, sessions)
    )


def test_stays_join_to_first_notes_regardless_of_arrival_order(replay, store):
    replay(
        partial(first_notes.watch_first_notes, store=store), "icu_stays", "note_events"
    )

    events = [
        (row[0], row[1], row[5]) for row in ROWS["note_events"] if row[0] and row[5]
    ]
    expected = Counter()
    for stay_id, adm_id, start in {
        row[:3] for row in ROWS["icu_stays"] if None not in row[:3]
    }:
        matches = [
            (n, ts)
            for n, k, ts in events
            if k == adm_id and start <= ts <= start + 6 * HOUR
        ]
        first_note_time = min((ts for _, ts in matches), default=None)
        expected[
            stay_id, adm_id, start, len(dict(matches)), first_note_time, not matches
        ] = 1
    assert to_multiset(store.read(first_notes.FIRST_NOTES)) == expected
