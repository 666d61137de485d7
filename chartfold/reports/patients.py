"""Reports with one row per patient, patient event or pair of patients."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    expr,
    lit,
    size,
    when,
)

from chartfold.functions.nested import values_at
from chartfold.functions.times import micros_between
from chartfold.operators.keys import union_all
from chartfold.operators.nesting import attach_ancestor_keys, key_column
from chartfold.operators.ordering import OrderedGroups, preceding
from chartfold.operators.similarity import find_similar_sets
from chartfold.operators.tree import Node
from chartfold.plans.collection import (
    element_counts,
    ensure_patients,
    read_for_counting,
)
from chartfold.plans.links import patient_codes
from chartfold.plans.records import (
    ADMISSIONS,
    ADMIT_TIME,
    ICD_CODE,
    NOTE_TIME,
    PATIENT_ID,
    PATIENTS,
    TIME_FIELDS,
)
from chartfold.sources.files import Source, read_tables


def patient_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Flatten each stored patient document into one row of totals and latest values.

    This is one scan of a few nested fields, with no shuffle.
    """
    snapshot = ensure_patients(spark, source, target)
    field_paths = ADMIT_TIME, ICD_CODE, NOTE_TIME, "admissions.insurancePlan"
    documents = read_for_counting(snapshot, *field_paths)
    codes = array_distinct(array_compact(values_at(ICD_CODE)))
    admission_structs = expr(
        "transform(admissions, a -> (a.admitTime, a.admissionId, a.insurancePlan))"
    )
    summary = documents.select(
        PATIENT_ID,
        *element_counts(),
        size(codes).cast("long").alias("distinct_codes"),
        array_min(values_at(ADMIT_TIME)).alias("first_admit"),
        array_max(values_at(ADMIT_TIME)).alias("last_admit"),
        array_max(values_at(NOTE_TIME)).alias("last_note_time"),
        array_max(admission_structs).alias("latest"),
    )
    latest_plan = when(col("last_admit").isNotNull(), col("latest.insurancePlan"))
    return summary.withColumn("latest_plan", latest_plan).drop("latest")


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Build a numbered event timeline per patient, with the time since the previous event.

    Events are the distinct times of admissions, discharges, ICU stays, notes and diagnoses that
    belong to the patient's document. Ties are ordered by ``kind`` and then by record id.
    """
    keyed_tables = attach_ancestor_keys(
        PATIENTS, read_tables(spark, source, PATIENTS.tables)
    )

    def extract_events(node: Node) -> DataFrame:
        event_kinds = {
            f.column: TIME_FIELDS[f.name] for f in node.fields if f.name in TIME_FIELDS
        }
        times = keyed_tables[node.name].select(
            key_column(PATIENTS), node.id_column, *event_kinds
        )
        times = times.toDF("patient_id", "record_id", *event_kinds.values())
        return times.unpivot(["patient_id", "record_id"], None, "kind", "event_time")

    events = (
        union_all(map(extract_events, ADMISSIONS.walk()))
        .filter("event_time IS NOT NULL")
        .distinct()
    )
    timelines = OrderedGroups.of(
        events, ["patient_id"], ["event_time", "kind", "record_id"]
    )
    return timelines.with_running(
        earlier=preceding(F.sum, lit(1)), previous_time=preceding(F.max, "event_time")
    ).rows.select(
        "patient_id",
        (col("earlier") + 1).alias("event_no"),
        "kind",
        "record_id",
        "event_time",
        micros_between(col("previous_time"), col("event_time")).alias("gap_micros"),
    )


def similar_patients(
    spark: SparkSession,
    source: Source,
    threshold: Fraction = Fraction(3, 5),
    min_codes: int = 8,
) -> DataFrame:
    """Find all patient pairs whose diagnosis codes have Jaccard similarity >= ``threshold``.

    The search is exact. Use it to build matched cohorts and detect duplicate registrations.
    """
    codes = patient_codes(
        *read_tables(spark, source, ["admission", "diagnosis_icd"]).values()
    )
    pairs = find_similar_sets(codes.toDF("owner", "item"), threshold, min_codes)
    return pairs.toDF("patient_a", "patient_b", "shared_codes", "similarity")
