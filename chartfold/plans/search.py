"""Search jobs: cohort selection, note text search and paginated patient lists."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
)

from chartfold.functions.text import word_count
from chartfold.functions.times import in_time_range
from chartfold.operators.duplicates import with_fingerprints
from chartfold.operators.keys import select_non_null, null_safe_join
from chartfold.operators.ordering import OrderedGroups, preceding
from chartfold.plans.collection import as_json, ensure_patients
from chartfold.plans.links import admission_patient_ids
from chartfold.plans.records import PATIENTS
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_tables

COHORT = "cohort"


def lookup_cohort(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2024, 1, 1),
    with_code: str = "H100",
    without_code: str = "C201",
) -> DataFrame:
    """Publish the cohort of patients with a qualifying admission, keeping only those admissions.

    An admission qualifies if it starts in the time range, includes an ICU stay and has
    ``with_code`` but not ``without_code``. Runs as a single scan with no shuffle.
    """

    def is_eligible(admission: Column) -> Column:
        codes = array_compact(admission["diagnoses"]["icdCode"])
        return (
            in_time_range(admission["admitTime"], start, end)
            & (size(admission["icuStays"]) > 0)
            & array_contains(codes, with_code)
            & ~array_contains(codes, without_code)
        )

    snapshot = ensure_patients(spark, source, target)
    documents = snapshot.read(PATIENTS.name)
    cohort = documents.withColumn("admissions", F.filter("admissions", is_eligible))
    cohort = cohort.filter("size(admissions) > 0")
    return as_json(Store(spark, snapshot.root).publish({COHORT: cohort}).read(COHORT))


def note_text_search(
    spark: SparkSession, source: Source, terms: Sequence[str] = ("fever", "rash")
) -> DataFrame:
    """Find patients with a note containing all ``terms`` as whole words, ignoring ASCII case.

    Notes flagged as errors are excluded and duplicate rows count once. Note text is not shuffled.
    """
    tables = read_tables(spark, source, ["patients", "admission", "note_events"])
    term_counts = [word_count(col("note_text"), term) for term in terms]
    matches = tables["note_events"].filter("has_error IS NOT TRUE")
    for term_count in term_counts:
        matches = matches.filter(term_count > 0)
    matches = with_fingerprints(
        matches.withColumn("mentions", sum(term_counts))
    ).distinct()
    return (
        null_safe_join(matches, admission_patient_ids(tables), ["admission_id"])
        .groupBy("patient_id")
        .agg(
            count("*").alias("notes"),
            F.sum("mentions").alias("mentions"),
            F.max("note_time").alias("last_note_time"),
        )
    )


def code_posting_buckets(
    spark: SparkSession, source: Source, bucket_size: int = 250
) -> DataFrame:
    """Split each diagnosis code's ascending patient ids into buckets of ``bucket_size``.

    No task holds a code's full posting list, so skewed codes need no special handling.
    """
    tables = read_tables(spark, source, ["patients", "admission", "diagnosis_icd"])
    joined = null_safe_join(
        tables["diagnosis_icd"], admission_patient_ids(tables), ["admission_id"]
    )
    postings = select_non_null(joined, "icd_code", "patient_id").distinct()
    groups = OrderedGroups.of(postings, ["icd_code"], ["patient_id"])
    patient_ids = sort_array(collect_list("patient_id")).cast("array<string>")
    return (
        groups.with_running(earlier=preceding(F.sum, lit(1)))
        .rows.groupBy(
            "icd_code", expr(f"earlier div {bucket_size} + 1").alias("bucket")
        )
        .agg(
            count("*").alias("n"),
            F.min("patient_id").alias("first_id"),
            F.max("patient_id").alias("last_id"),
            array_join(patient_ids, ",").alias("patient_ids"),
        )
    )
