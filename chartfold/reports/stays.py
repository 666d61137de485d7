"""Reports on hospital stays."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    year,
)

from chartfold.functions.sketches import distinct_sketch
from chartfold.functions.text import label_or_unknown
from chartfold.functions.times import HOUR_MICROS, is_within_max_delay, micros_between
from chartfold.operators.intervals import assign_interval_groups, with_next_start
from chartfold.operators.keys import select_non_null, null_safe_join
from chartfold.operators.statistics import exact_medians
from chartfold.plans.links import completed_stays
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_table
from chartfold.workspace import materialize

MONTHLY_SKETCHES = "monthly_patient_sketches"


def readmissions(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Find each completed stay's next admission and flag readmissions within ``within_days`` days.

    The next admission is the patient's earliest other admission that begins at or after the
    discharge, completed or not. Admissions that overlap the stay are therefore excluded.
    """
    admission = read_table(spark, source, "admission")
    stays = with_next_start(
        completed_stays(admission),
        admission,
        key="patient_id",
        identity="admission_id",
        start="admit_time",
        end="discharge_time",
        name="next_admit_time",
    )
    is_readmitted = is_within_max_delay(
        col("next_admit_time"), timedelta(days=within_days), col("discharge_time")
    )
    return stays.withColumn("readmitted", is_readmitted)


def care_episodes(
    spark: SparkSession, source: Source, max_gap_hours: int = 24
) -> DataFrame:
    """Merge a patient's overlapping or adjacent stays into numbered episodes of care.

    A stay starts a new episode if it begins more than ``max_gap_hours`` after all earlier ones have
    ended, so short stays contained in a longer one belong to the same episode.
    """
    stays = completed_stays(read_table(spark, source, "admission"))
    max_gap = timedelta(hours=max_gap_hours)
    return (
        assign_interval_groups(
            stays, ["patient_id"], "admit_time", "discharge_time", max_gap, "episode_no"
        )
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("admit_time").alias("episode_start"),
            F.max("discharge_time").alias("episode_end"),
            count_distinct("admission_id").alias("admissions"),
        )
    )


def length_of_stay_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up stays, patients, and mean and exact median length of stay by year, type and plan.

    ``depth`` is the number of those three dimensions that a row is grouped by.
    """
    dimensions = ["admit_year", "visit_type", "insurance_plan"]
    discharged = read_table(spark, source, "admission").filter(
        "discharge_time >= admit_time"
    )
    stays = materialize(
        discharged.distinct().select(
            year("admit_time").alias("admit_year"),
            *(label_or_unknown(col(name)).alias(name) for name in dimensions[1:]),
            "patient_id",
            micros_between(col("admit_time"), col("discharge_time")).alias("micros"),
        )
    )
    # Replicate each stay once per rollup depth, setting the dimensions beyond that depth to null.
    expanded = stays.withColumn("depth", explode(lit(list(range(len(dimensions) + 1)))))
    expanded = expanded.withColumns(
        {name: when(col("depth") > i, col(name)) for i, name in enumerate(dimensions)}
    )
    group_cols = ["depth", *dimensions]
    total_micros = F.sum(col("micros").cast("decimal(28, 0)")).cast("double")
    totals = expanded.groupBy(*group_cols).agg(
        count("*").alias("stays"),
        count_distinct("patient_id").alias("patients"),
        (total_micros / count("*") / HOUR_MICROS).alias("mean_hours"),
    )
    medians = exact_medians(
        expanded.groupBy(*group_cols, "micros").count(), group_cols, "micros", "count"
    )
    report = null_safe_join(totals, medians, group_cols)
    return report.withColumn("median_hours", col("median") / HOUR_MICROS).drop("median")


def approx_rolling_patients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct admitted patients per month and over the trailing twelve months.

    One HyperLogLog sketch is stored per month; yearly estimates come from unions of those sketches.
    """
    admissions = select_non_null(
        read_table(spark, source, "admission"), "patient_id", "admit_time"
    )
    month = trunc(col("admit_time").cast("date"), "month").alias("month_start")
    summaries = admissions.groupBy(month).agg(
        count("*").alias("admissions"), distinct_sketch("patient_id").alias("sketch")
    )
    monthly_sketches = (
        Store(spark, target)
        .publish({MONTHLY_SKETCHES: summaries})
        .read(MONTHLY_SKETCHES)
    )

    window_end_months = expr(
        "transform(sequence(0, 11), n -> add_months(month_start, n))"
    )
    rolling_estimates = (
        monthly_sketches.select(
            explode(window_end_months).alias("month_start"), "sketch"
        )
        .groupBy("month_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("est_year"))
    )
    return monthly_sketches.join(rolling_estimates, "month_start").select(
        "month_start",
        "admissions",
        hll_sketch_estimate("sketch").alias("est_month"),
        "est_year",
    )
