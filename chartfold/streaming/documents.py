"""Streaming queries that maintain the patients collection and its intermediate tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, count_if, sort_array
from pyspark.sql.streaming import StreamingQuery

from chartfold.operators.indexes import VALUE_COLUMN, build_sorted_index
from chartfold.operators.keys import semi_join, null_safe_join, union_all
from chartfold.plans.collection import index_name, stage_indexes
from chartfold.plans.increments import add_notes, apply_changes
from chartfold.plans.links import admission_patient_ids
from chartfold.plans.records import ICD_CODE, PATIENT_ID, PATIENTS
from chartfold.sinks.store import Store, Update
from chartfold.sources.files import Tables
from chartfold.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_stream,
    start_upsert_stream,
)
from chartfold.workspace import run_concurrently, materialize

ASSEMBLED_ADMISSIONS = "assembled_admissions"
CODE_TOTALS = "diagnoses_by_code_and_patient"


def follow_admission_changes(
    changes: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Apply changes to the stored patients, tolerating late, out-of-order and duplicate events.

    ``store`` comes from ``prepare_increments``. After a full load, the whole feed is reprocessed.
    """
    return _start_update_stream(
        changes, store, "admission_changes", apply_changes, trigger
    )


def follow_notes(
    notes: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Add each incoming note, exactly once, to its admission in the stored patient documents.

    ``store`` comes from ``prepare_increments``. After a full load, the whole feed is reprocessed,
    so it must contain only notes missing from the loaded source: use a new feed for a new extract.
    """
    return _start_update_stream(
        notes, store, "notes_into_documents", add_notes, trigger
    )


def _start_update_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Update, DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a stream with one checkpoint per full load, since a reload discards its writes."""
    load_version = store.snapshot().datasets[PATIENTS.name].loaded

    def validate_and_apply(update: Update, batch_df: DataFrame) -> None:
        if update.datasets[PATIENTS.name].loaded != load_version:
            raise RuntimeError(
                f"the patients in {store.root} were reloaded; start the stream again"
            )
        apply_batch(update, batch_df)

    return start_update_stream(
        stream_df, store, f"{name}_since_{load_version}", validate_and_apply, trigger
    )


def assemble_admissions(
    admission: DataFrame,
    icu_stays: DataFrame,
    diagnoses: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Assemble admissions from three streams, flagging IDs with only child rows as ``waiting``.

    The stored table has one row per admission ID seen in any stream, with its row count per stream
    and its distinct diagnosis codes. The ICD dictionary bounds that set, even for a hot key.
    """
    events_df = union_all(
        [
            admission.selectExpr("admission_id", "'admission_rows' AS kind"),
            icu_stays.selectExpr("admission_id", "'icu_stays' AS kind"),
            diagnoses.selectExpr("admission_id", "'diagnoses' AS kind", "icd_code"),
        ]
    )
    kinds = ("admission_rows", "icu_stays", "diagnoses")
    assembled_df = events_df.groupBy("admission_id").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in kinds),
        (count_if(col("kind") == "admission_rows") == 0).alias("waiting"),
        array_join(sort_array(collect_set("icd_code")), "|").alias("icd_codes"),
    )
    return start_upsert_stream(
        assembled_df, store, ASSEMBLED_ADMISSIONS, ["admission_id"], trigger
    )


def index_diagnoses(
    diagnoses: DataFrame,
    tables: Tables,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the diagnosis count and first and last assignment times per code and patient.

    ``tables`` holds the static patients and admissions. The stored totals are the only state: each
    batch updates the affected totals and upserts its entries into the ICD code lookup index.
    """
    key = ["icdCode", PATIENT_ID]
    with Store(store.spark).update() as lookup:
        lookup.replace(
            "owners", admission_patient_ids(tables), bucket_by="admission_id"
        )

    def update_totals(update: Update, entries_df: DataFrame) -> None:
        if CODE_TOTALS not in update:
            update.replace(CODE_TOTALS, entries_df.limit(0), bucket_by=PATIENT_ID)
        existing_df = semi_join(
            update.fetch(CODE_TOTALS, entries_df, PATIENT_ID), entries_df, key
        )
        totals_df = (
            union_all([entries_df, existing_df])
            .groupBy(*key)
            .agg(
                F.sum("n").alias("n"),
                F.min("first_assigned").alias("first_assigned"),
                F.max("last_assigned").alias("last_assigned"),
            )
        )
        update.upsert(CODE_TOTALS, totals_df, key)

    def update_index(update: Update, entries_df: DataFrame) -> None:
        if PATIENTS.name in update and index_name(ICD_CODE) not in update:
            stage_indexes(update, [ICD_CODE])
        index_df = build_sorted_index(
            entries_df.select(*key).toDF(VALUE_COLUMN, PATIENT_ID)
        )
        update.upsert(index_name(ICD_CODE), index_df, [VALUE_COLUMN, PATIENT_ID])

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        coded_df = batch_df.filter("icd_code IS NOT NULL")
        joined_df = null_safe_join(
            coded_df, lookup.fetch("owners", coded_df, "admission_id"), ["admission_id"]
        )
        entries_df = joined_df.selectExpr(
            "icd_code", "patient_id", "1L", "assigned_time", "assigned_time"
        )
        entries_df = materialize(
            entries_df.toDF(*key, "n", "first_assigned", "last_assigned")
        )
        run_concurrently(
            store.spark,
            lambda: update_totals(update, entries_df),
            lambda: update_index(update, entries_df),
        )

    return start_update_stream(diagnoses, store, CODE_TOTALS, apply_batch, trigger)
