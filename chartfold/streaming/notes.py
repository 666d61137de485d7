"""Streaming queries that ingest and monitor clinical notes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chartfold.functions.json_text import to_json
from chartfold.functions.text import fingerprint, label_or_unknown, text_bytes
from chartfold.functions.times import (
    duration_micros,
    iso_month,
    micros_between,
    period_number,
    time_literal,
)
from chartfold.operators.keys import (
    select_non_null,
    semi_join,
    null_safe_join,
    anti_join,
    union_all,
)
from chartfold.plans.records import SCHEMAS
from chartfold.sinks.partitioned import PartitionedTable
from chartfold.sinks.store import Store, Update
from chartfold.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_stream,
    start_upsert_stream,
)
from chartfold.workspace import run_concurrently, materialize

NOTE_WINDOWS = "note_windows"
AUTHOR_SESSIONS = "author_sessions"

SESSION_GAP = timedelta(hours=4)

_LANDED_NOTES_SCHEMA = (
    f"{SCHEMAS['note_events']}, digest BINARY, status STRING, note_month STRING"
)
_SESSION_KEY = ["author", "session_start"]


def get_accepted_notes_table(store: Store) -> PartitionedTable:
    """Return the table of notes accepted by ``land_notes``, partitioned by month."""
    return PartitionedTable(
        store.spark, f"{store.root}/accepted_notes", _LANDED_NOTES_SCHEMA, "note_month"
    )


def get_quarantined_notes_table(store: Store) -> PartitionedTable:
    """Return the table of notes quarantined by ``land_notes``, partitioned by month.

    Notes without a timestamp have their own partition.
    """
    return PartitionedTable(
        store.spark,
        f"{store.root}/quarantined_notes",
        _LANDED_NOTES_SCHEMA,
        "note_month",
    )


def land_notes(
    notes: DataFrame,
    admission: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Deduplicate and ingest notes, quarantining those that cannot be embedded in a document.

    Each stored row has a SHA-256 digest of all its source columns. A batch appends only rows whose
    digest is absent from both tables' partitions for the batch's months. This drops duplicates
    however late they arrive, and makes a partially written batch safe to retry.
    """
    accepted_table = get_accepted_notes_table(store)
    quarantined_table = get_quarantined_notes_table(store)

    def apply_batch(_update: Update, batch_df: DataFrame) -> None:
        known_ids_df = semi_join(
            select_non_null(admission, "admission_id"), batch_df, ["admission_id"]
        ).distinct()
        status = (
            when(col("note_id").isNull(), "no_id")
            .when(col("note_time").isNull(), "no_time")
            .when(col("is_known"), "accepted")
            .otherwise("no_admission")
        )
        month = iso_month(col("note_time"))
        digest = fingerprint(to_json(struct(*batch_df.columns)))
        batch_df = batch_df.withColumns({"digest": digest, "note_month": month})
        existing_df = union_all(
            [
                accepted_table.read_beside(batch_df),
                quarantined_table.read_beside(batch_df),
            ]
        )
        duplicates_df = semi_join(existing_df, batch_df, ["digest"])
        new_df = anti_join(batch_df.distinct(), duplicates_df, ["digest"])
        new_df = null_safe_join(
            new_df,
            known_ids_df.withColumn("is_known", lit(True)),
            ["admission_id"],
            "left",
        )
        new_df = materialize(new_df.withColumn("status", status).drop("is_known"))
        run_concurrently(
            store.spark,
            lambda: accepted_table.append(new_df.filter("status = 'accepted'")),
            lambda: quarantined_table.append(new_df.filter("status != 'accepted'")),
        )

    return start_update_stream(notes, store, "note_ingest", apply_batch, trigger)


def build_landing_report(store: Store) -> DataFrame:
    """Return one row per ingested note with its size, ``status`` and, if accepted, its month."""
    return union_all(
        [
            get_accepted_notes_table(store).read(),
            get_quarantined_notes_table(store).read(),
        ]
    ).select(
        "note_id",
        "admission_id",
        "note_time",
        octet_length("note_text").cast("long").alias("text_bytes"),
        "status",
        when(col("status") == "accepted", col("note_month")).alias("note_month"),
    )


def monitor_note_volume(
    notes: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Count notes, error flags and text bytes per type in 24-hour windows sliding every 6 hours.

    A late note updates the four stored windows that it belongs to.
    """
    window = F.window("note_time", "24 hours", "6 hours")
    totals_df = (
        notes.groupBy(window, label_or_unknown(col("note_type")).alias("note_type"))
        .agg(
            count("*").alias("notes"),
            count_if("has_error").alias("errors"),
            F.sum(text_bytes(col("note_text"))).alias("text_bytes"),
        )
        .selectExpr(
            "window.start AS window_start", "note_type", "notes", "errors", "text_bytes"
        )
    )
    return start_upsert_stream(
        totals_df, store, NOTE_WINDOWS, ["window_start", "note_type"], trigger
    )


def track_author_sessions(
    notes: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Group each author's notes into charting sessions with a four-hour inactivity gap.

    Notes in the same four-hour period always share a session, so a batch is pre-aggregated to one
    span per author and period. Merging those with the author's stored sessions then handles at
    most a dozen rows per day, even for a device that writes a third of all notes. A batch reads
    only its authors' sessions in its time range, and writes only the sessions with new notes.
    """
    note_events_df = notes.filter("author IS NOT NULL AND note_time IS NOT NULL")
    note_events_df = note_events_df.select(
        "author", "note_id", "note_time"
    ).dropDuplicates()

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        spans_df = batch_df.selectExpr(
            "author",
            "note_time AS session_start",
            "note_time AS session_end",
            "1L AS notes",
        )
        period = period_number(col("session_start"), SESSION_GAP)
        spans_df = materialize(
            _merge_session_spans(spans_df.withColumn("together", period))
        )
        if AUTHOR_SESSIONS not in update:
            update.replace(AUTHOR_SESSIONS, spans_df.limit(0), bucket_by="author")
        min_time, max_time = spans_df.agg(
            F.min("session_start"), F.max("session_end")
        ).first()
        if min_time is None:
            return
        existing_df = update.fetch(AUTHOR_SESSIONS, spans_df, "author").filter(
            (col("session_end") > time_literal(min_time) - lit(SESSION_GAP))
            & (col("session_start") < time_literal(max_time) + lit(SESSION_GAP))
        )
        sessionized_df = _assign_session_ids(
            union_all([spans_df.withColumn("is_new", lit(True)), existing_df])
        )
        has_new_notes = bool_or("is_new").over(Window.partitionBy("author", "together"))
        affected_df = materialize(
            sessionized_df.withColumn("gains", has_new_notes).filter("gains")
        )
        superseded_df = affected_df.filter("is_new IS NULL")
        update.upsert(
            AUTHOR_SESSIONS,
            _merge_session_spans(affected_df),
            _SESSION_KEY,
            removed=superseded_df,
        )

    return start_update_stream(
        note_events_df, store, AUTHOR_SESSIONS, apply_batch, trigger
    )


def _assign_session_ids(spans_df: DataFrame) -> DataFrame:
    """Add a per-author session ID to each span in the ``together`` column."""
    author_window = Window.partitionBy("author").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = micros_between(
        max_previous_end, col("session_start")
    ) >= duration_micros(SESSION_GAP)
    flagged_df = spans_df.withColumn("opens", is_session_start)
    return flagged_df.withColumn("together", count_if("opens").over(author_window))


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.groupBy("author", "together")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("notes").alias("notes"),
        )
        .drop("together")
    )
