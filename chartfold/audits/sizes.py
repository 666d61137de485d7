"""Compute document and lookup result sizes from the flat source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    expr,
    grouping,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
)

from chartfold.functions.bson_size import MAX_DOCUMENT_BYTES
from chartfold.functions.sketches import distinct_sketch
from chartfold.functions.text import text_bytes
from chartfold.operators.indexes import VALUE_COLUMN
from chartfold.operators.keys import select_non_null, union_all
from chartfold.operators.ordering import OrderedGroups, preceding
from chartfold.operators.sizing import with_stored_bytes
from chartfold.plans.links import nested_index_entries, with_patient_id
from chartfold.plans.records import INDEXED_LEVELS, PATIENT_ID, PATIENTS
from chartfold.sources.files import Source, read_tables
from chartfold.workspace import materialize

_PERCENTILES = (50, 90, 99)
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def document_size_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each patient document's exact BSON size, and flag those over the 16 MiB limit.

    A document database would reject oversized documents, so run this before a load. Sizes are
    computed without building the documents.
    """
    return with_stored_bytes(
        PATIENTS, read_tables(spark, source, PATIENTS.tables)
    ).select(
        col(PATIENTS.key).alias(PATIENT_ID),
        "stored_bytes",
        (col("stored_bytes") > MAX_DOCUMENT_BYTES).alias("too_large"),
    )


def shard_ranges(spark: SparkSession, source: Source, shards: int = 16) -> DataFrame:
    """Split patient ids into contiguous ranges of roughly equal stored size.

    Pre-splitting a sharded collection at these ids balances a bulk load from the start. An id
    never spans shards, so a very large document leaves subsequent shards empty.
    """
    document_sizes = with_stored_bytes(
        PATIENTS, read_tables(spark, source, PATIENTS.tables)
    )
    size_sum = F.sum("stored_bytes").alias("stored_bytes")
    patient_sizes = document_sizes.groupBy("patient_id").agg(
        count("*").alias("documents"), size_sum
    )
    ordered = OrderedGroups.of(
        patient_sizes.withColumn("all", lit(True)), ["all"], ["patient_id"]
    )
    total_bytes = ordered.rows.agg(size_sum).first()["stored_bytes"] or 1
    shard = expr(f"CAST(before AS DECIMAL(19, 0)) * {shards} div {total_bytes} + 1")
    return (
        ordered.with_running(before=preceding(F.sum, "stored_bytes"))
        .rows.groupBy(shard.alias("shard"))
        .agg(
            F.min("patient_id").alias("first_id"),
            F.max("patient_id").alias("last_id"),
            F.sum("documents").alias("documents"),
            size_sum,
        )
    )


def index_cost_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each nested index's size and worst-case read and write cost before building it.

    ``most_patients`` is the largest result of a single-value lookup. ``most_values`` is the maximum
    number of index entries that a single document write has to maintain.
    """

    def compute_index_costs(path: str, entries: DataFrame) -> DataFrame:
        grouped = entries.distinct().groupingSets(
            [[VALUE_COLUMN], [PATIENT_ID]], VALUE_COLUMN, PATIENT_ID
        )
        entry_counts = grouped.agg(
            count("*").alias("n"), (grouping(VALUE_COLUMN) == 0).alias("by_value")
        )
        return entry_counts.select(
            lit(path).alias("index_path"),
            expr("coalesce(sum(n) FILTER (WHERE by_value), 0) AS entries"),
            expr("count_if(by_value) AS distinct_values"),
            expr("max(n) FILTER (WHERE by_value) AS most_patients"),
            expr("max(n) FILTER (WHERE NOT by_value) AS most_values"),
        )

    indexes = nested_index_entries(read_tables(spark, source, INDEXED_LEVELS.tables))
    return union_all(compute_index_costs(*index) for index in indexes.items()).filter(
        "entries > 0"
    )


def approx_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of note text size per note, admission and patient.

    The 100th percentile is exact, as is ``n``, the number of values at each ``grain``. Admissions
    and patients without notes are excluded.
    """
    admissions, notes = read_tables(
        spark, source, ["admission", "note_events"]
    ).values()
    note_size = text_bytes(col("note_text")).alias("size")
    size_sum = F.sum("size").alias("size")
    per_note = materialize(notes.select("admission_id", note_size))
    per_admission = (
        select_non_null(per_note, "admission_id", "size")
        .groupBy("admission_id")
        .agg(size_sum)
    )
    per_patient = (
        with_patient_id(per_admission, admissions).groupBy("patient_id").agg(size_sum)
    )

    sizes_by_grain = {
        "note": per_note,
        "admission": per_admission,
        "patient": per_patient,
    }
    estimates = percentile_approx(
        "size", [p / 100 for p in _PERCENTILES], _RANK_ACCURACY
    )
    summaries = union_all(
        sizes.agg(
            lit(grain).alias("grain"),
            count("*").alias("n"),
            lit([*_PERCENTILES, 100]).alias("percentile"),
            array_append(estimates, F.max("size")).alias("est_bytes"),
        )
        for grain, sizes in sizes_by_grain.items()
    )
    quantiles = summaries.select(
        "grain", "n", inline(arrays_zip("percentile", "est_bytes"))
    )
    return quantiles.filter("n > 0").select("grain", "percentile", "n", "est_bytes")


def approx_patients_per_code(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many patients a lookup of each diagnosis code would return."""
    admissions, diagnoses = read_tables(
        spark, source, ["admission", "diagnosis_icd"]
    ).values()
    patient_codes = with_patient_id(
        select_non_null(diagnoses, "admission_id", "icd_code"), admissions
    )
    estimate = hll_sketch_estimate(distinct_sketch("patient_id"))
    return patient_codes.groupBy("icd_code").agg(estimate.alias("est_patients"))
