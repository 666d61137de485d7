"""Streaming job entry points: read the feeds, await termination and return the stored result.

Rerunning a job with the same ``target`` resumes it. ``source`` supplies the static tables.
"""

from pyspark.sql import DataFrame, SparkSession

from chartfold.plans.collection import as_json
from chartfold.plans.increments import prepare_increments
from chartfold.plans.records import PATIENTS
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_table, read_tables
from chartfold.streaming import documents, first_notes, notes
from chartfold.streaming.runner import Feeds


def stream_admission_changes(
    spark: SparkSession, feeds: Feeds, target: str, source: Source
) -> DataFrame:
    """Update the patients collection from admission changes that may arrive out of order."""
    store = prepare_increments(spark, source, target)
    changes_df = feeds.read(spark, "admission_changes")
    documents.follow_admission_changes(
        changes_df, store, feeds.trigger
    ).awaitTermination()
    return as_json(store.read(PATIENTS.name))


def stream_notes_into_documents(
    spark: SparkSession, feeds: Feeds, target: str, source: Source
) -> DataFrame:
    """Add notes received since the last full load to their admissions in the collection."""
    store = prepare_increments(spark, source, target)
    notes_df = feeds.read(spark, "note_events")
    documents.follow_notes(notes_df, store, feeds.trigger).awaitTermination()
    return as_json(store.read(PATIENTS.name))


def stream_admission_assembly(
    spark: SparkSession, feeds: Feeds, target: str
) -> DataFrame:
    """Assemble admissions from three feeds, tracking child rows that arrive before their parent."""
    store = Store(spark, target)
    streams = (
        feeds.read(spark, table)
        for table in ("admission", "icu_stays", "diagnosis_icd")
    )
    documents.assemble_admissions(*streams, store, feeds.trigger).awaitTermination()
    return store.read(documents.ASSEMBLED_ADMISSIONS)


def stream_icd_index(
    spark: SparkSession, feeds: Feeds, target: str, source: Source
) -> DataFrame:
    """Maintain the index from diagnosis code to patient as diagnoses arrive."""
    tables = read_tables(spark, source, ["patients", "admission"])
    store = Store(spark, target)
    diagnoses_df = feeds.read(spark, "diagnosis_icd")
    documents.index_diagnoses(
        diagnoses_df, tables, store, feeds.trigger
    ).awaitTermination()
    return store.read(documents.CODE_TOTALS)


def stream_note_ingest(
    spark: SparkSession, feeds: Feeds, target: str, source: Source
) -> DataFrame:
    """Ingest deduplicated notes into monthly partitions, quarantining invalid ones."""
    admission_df = read_table(spark, source, "admission")
    store = Store(spark, target)
    notes_df = feeds.read(spark, "note_events")
    notes.land_notes(notes_df, admission_df, store, feeds.trigger).awaitTermination()
    return notes.build_landing_report(store)


def stream_note_windows(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    """Monitor note volume and error flags per note type in sliding event-time windows."""
    notes_df = feeds.read(spark, "note_events")
    store = Store(spark, target)
    notes.monitor_note_volume(notes_df, store, feeds.trigger).awaitTermination()
    return store.read(notes.NOTE_WINDOWS)


def stream_icu_first_note(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    """Match incoming ICU stays and notes to find stays without a note in their first six hours."""
    store = Store(spark, target)
    streams = (feeds.read(spark, table) for table in ("icu_stays", "note_events"))
    first_notes.watch_first_notes(*streams, store, feeds.trigger).awaitTermination()
    return store.read(first_notes.FIRST_NOTES)


def stream_author_sessions(spark: SparkSession, feeds: Feeds, target: str) -> DataFrame:
    """Group each author's incoming notes into charting sessions with a four-hour inactivity gap."""
    notes_df = feeds.read(spark, "note_events")
    store = Store(spark, target)
    notes.track_author_sessions(notes_df, store, feeds.trigger).awaitTermination()
    return store.read(notes.AUTHOR_SESSIONS)
