"""Match the ICU stay and note streams to find stays without a note within the grace period.

A stream-stream outer join needs a watermark, which would drop late rows, and it compares each row
with all others of its admission. Instead, event time is split into tumbling windows (``period``) as
long as the grace period. A stay's grace period covers the end of its own window and the start of
the next, so a note can only match stays in two windows. Events with only IDs and timestamps are
stored under those windows, and each batch recomputes the windows it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chartfold.functions.times import floor_time, interval, iso_month
from chartfold.operators.keys import select_non_null, semi_join, union_all
from chartfold.sinks.partitioned import PartitionedTable
from chartfold.sinks.store import Store, Update
from chartfold.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_stream,
)

FIRST_NOTES = "icu_first_notes"

GRACE_PERIOD = timedelta(hours=6)

_ADMISSION_PERIOD_KEY = ["admission_id", "period"]
# Tie-break order for equal timestamps, which makes both ends of the grace period inclusive.
_BEFORE_STAYS, _STAYS, _AFTER_STAYS = range(3)


def watch_first_notes(
    icu_stays: DataFrame,
    notes: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Count the notes in each ICU stay's first six hours, flagging stays with none ``overdue``."""
    stay_events_df = select_non_null(
        icu_stays, "admission_id", "icu_stay_id", "icu_in_time"
    )
    stay_events_df = stay_events_df.withColumnRenamed("icu_in_time", "at")
    note_events_df = select_non_null(notes, "admission_id", "note_id", "note_time")
    note_events_df = note_events_df.withColumnRenamed("note_time", "at")
    period = floor_time(col("at"), GRACE_PERIOD)
    candidate_periods = explode(array(period, period - interval(GRACE_PERIOD)))
    events_df = union_all(
        [
            stay_events_df.withColumn("period", period),
            note_events_df.withColumn("period", candidate_periods),
        ]
    ).withColumn("month", iso_month(col("period")))
    events_table = PartitionedTable(
        store.spark, f"{store.root}/icu_note_events", events_df.schema, "month"
    )

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        # Duplicate events do not affect the result, so re-appending a batch after a crash is safe.
        events_table.append(batch_df)
        affected_df = semi_join(
            events_table.read_beside(batch_df), batch_df, _ADMISSION_PERIOD_KEY
        )
        update.upsert(
            FIRST_NOTES,
            _count_notes_per_stay(affected_df),
            ["icu_stay_id", "admission_id", "icu_in_time"],
        )

    return start_update_stream(events_df, store, FIRST_NOTES, apply_batch, trigger)


def _count_notes_per_stay(events_df: DataFrame) -> DataFrame:
    """Count each stay's distinct notes with a sweep line over its period, avoiding a join.

    The sweep runs in descending time order. A note ID with a timestamp in the next period counts
    from the start of the sweep down to the earliest stay start whose grace period includes that
    timestamp (``reaches``). It counts (again) from its latest timestamp within the period
    (``last``). If there is no gap between the two ranges, it counts for the whole period.
    """
    event_time = col("at")
    last_note_time = col("last")
    earliest_start = col("reaches")
    period_end = col("period") + interval(GRACE_PERIOD)
    note_events_df = events_df.filter("note_id IS NOT NULL")
    note_bounds_df = note_events_df.groupBy(*_ADMISSION_PERIOD_KEY, "note_id").agg(
        F.max(when(event_time < period_end, event_time)).alias("last"),
        (
            F.min(when(event_time >= period_end, event_time)) - interval(GRACE_PERIOD)
        ).alias("reaches"),
    )
    has_gap = ~(last_note_time >= earliest_start).eqNullSafe(True)
    sweep_events = array(
        _sweep_event(
            when(earliest_start.isNotNull(), period_end), _BEFORE_STAYS, change=1
        ),
        _sweep_event(when(has_gap, earliest_start), _AFTER_STAYS, change=-1),
        _sweep_event(when(has_gap, last_note_time), _BEFORE_STAYS, change=1),
    )
    deltas_df = note_bounds_df.select(
        *_ADMISSION_PERIOD_KEY, inline(sweep_events)
    ).filter(event_time.isNotNull())
    note_times_df = note_events_df.select(
        *_ADMISSION_PERIOD_KEY,
        "at",
        lit(_BEFORE_STAYS).alias("turn"),
        event_time.alias("note_time"),
    )
    stay_events_df = events_df.filter("icu_stay_id IS NOT NULL").withColumn(
        "turn", lit(_STAYS)
    )
    sweep_df = (
        union_all([deltas_df, note_times_df, stay_events_df])
        .groupBy(*_ADMISSION_PERIOD_KEY, "at", "turn", "icu_stay_id")
        .agg(F.sum("change").alias("change"), F.min("note_time").alias("note_time"))
    )

    descending_window = Window.partitionBy(*_ADMISSION_PERIOD_KEY).orderBy(
        desc("at"), "turn"
    )
    note_count = coalesce(F.sum("change").over(descending_window), lit(0))
    return sweep_df.select(
        "icu_stay_id",
        "admission_id",
        event_time.alias("icu_in_time"),
        note_count.alias("notes"),
        when(note_count > 0, F.min("note_time").over(descending_window)).alias(
            "first_note_time"
        ),
        (note_count == 0).alias("overdue"),
    ).filter("icu_stay_id IS NOT NULL")


def _sweep_event(event_time: Column, tie_breaker: int, change: int) -> Column:
    return struct(
        event_time.alias("at"),
        lit(tie_breaker).alias("turn"),
        lit(change).alias("change"),
    )
