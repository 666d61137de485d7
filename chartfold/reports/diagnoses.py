"""Reports on diagnosis frequency, co-occurrence and outcomes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    row_number,
    size,
    struct,
    substring,
    trunc,
    when,
    year,
)

from chartfold.functions.text import clean_label
from chartfold.operators.baskets import count_co_occurrences, find_frequent_itemsets
from chartfold.operators.graph import page_rank
from chartfold.operators.keys import select_non_null, null_safe_join
from chartfold.operators.ordering import OrderedGroups, preceding
from chartfold.plans.links import CODE, patient_codes, principal_codes, with_title
from chartfold.sources.files import Source, read_table, read_tables

_OLDEST_AGE_BAND = 90


def top_diagnoses(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Rank each quarter's most common principal diagnoses, with their dictionary titles.

    A principal diagnosis has ``sequence = 1``. It counts once per admission, in the quarter in
    which the admission began.
    """
    table_names = ["admission", "diagnosis_icd", "d_diagnosis_icd"]
    admission, diagnoses, dictionary = read_tables(spark, source, table_names).values()
    quarter = trunc(col("admit_time").cast("date"), "quarter").alias("quarter_start")
    quarters = select_non_null(admission, "admission_id", "admit_time").select(
        "admission_id", quarter
    )
    principal = select_non_null(diagnoses.filter("sequence = 1"), "admission_id", *CODE)
    rank_window = Window.partitionBy("quarter_start").orderBy(desc("admissions"), *CODE)
    top_codes = (
        null_safe_join(principal.distinct(), quarters.distinct(), ["admission_id"])
        .groupBy("quarter_start", *CODE)
        .agg(count("*").alias("admissions"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    report = with_title(top_codes, dictionary)
    return report.select("quarter_start", "place", *CODE, "long_title", "admissions")


def diagnosis_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report patients, intensive care use and deaths per diagnosis category and age band.

    A category is a code's first three characters. Age at admission is binned into ten-year bands;
    the band is null if the age is unknown or negative. Patients and admissions count once per group.
    """
    table_names = ["patients", "admission", "icu_stays", "diagnosis_icd"]
    patients, admission, icu_stays, diagnoses = read_tables(
        spark, source, table_names
    ).values()
    is_deceased = clean_label(col("life_status")).eqNullSafe("deceased")
    demographics = patients.groupBy(
        "patient_id", year("date_of_birth").alias("birth_year")
    )
    demographics = demographics.agg(bool_or(is_deceased).alias("is_deceased"))
    icu_flags = (
        icu_stays.select("admission_id").distinct().withColumn("in_icu", lit(True))
    )

    age = year("admit_time") - col("birth_year")
    age_band = when(age >= 0, least(age - age % 10, lit(_OLDEST_AGE_BAND))).alias(
        "age_band"
    )
    stays = admission.filter("admission_id IS NOT NULL AND patient_id IS NOT NULL")
    stays = null_safe_join(
        null_safe_join(stays, icu_flags, ["admission_id"], "left"),
        demographics,
        ["patient_id"],
    )
    stays = stays.groupBy("admission_id", "patient_id", age_band, "in_icu")
    stays = stays.agg(bool_or("is_deceased").alias("is_deceased"))
    categories = select_non_null(diagnoses, "admission_id", *CODE).select(
        "admission_id", "icd_version", substring("icd_code", 1, 3).alias("category")
    )

    # Four distinct counts would expand each row 4x; a patient row and an admission row suffice.
    group_cols = ["icd_version", "category", "age_band"]
    stack_expr = "stack(2, true, patient_id, is_deceased, false, admission_id, in_icu)"
    is_patient = col("is_patient")
    is_flagged = col("flagged")
    return (
        null_safe_join(categories, stays, ["admission_id"])
        .selectExpr(*group_cols, f"{stack_expr} AS (is_patient, id, flagged)")
        .groupBy(*group_cols, "is_patient", "id")
        .agg(bool_or("flagged").alias("flagged"))
        .groupBy(*group_cols)
        .agg(
            count_if(is_patient).alias("patients"),
            count_if(~is_patient).alias("admissions"),
            count_if(~is_patient & is_flagged).alias("icu_admissions"),
            count_if(is_patient & is_flagged).alias("deceased"),
        )
    )


def diagnosis_pairs(
    spark: SparkSession, source: Source, min_patients: int = 5
) -> DataFrame:
    """Find code pairs that co-occur in at least ``min_patients`` patients, with their lift.

    Lift is the ratio of observed co-occurrence to that expected if the codes were independent.
    """
    codes = patient_codes(
        *read_tables(spark, source, ["admission", "diagnosis_icd"]).values()
    )
    pairs = count_co_occurrences(codes.toDF("basket", "item"), min_patients)
    return pairs.toDF(
        "code_a", "code_b", "patients", "patients_a", "patients_b", "lift"
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source: Source,
    min_admissions: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all frequent itemsets of three or more codes assigned in the same admission."""
    codes = select_non_null(
        read_table(spark, source, "diagnosis_icd"), "admission_id", "icd_code"
    )
    itemsets = find_frequent_itemsets(
        codes.distinct().toDF("basket", "item"), min_admissions, min_share
    )
    return itemsets.filter("size(items) >= 3").select(
        array_join("items", "|").alias("codes"),
        size("items").alias("set_size"),
        col("baskets").alias("admissions"),
        "support",
    )


def diagnosis_progression_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Rank diagnoses by weighted PageRank over the graph of diagnosis transitions.

    Each pair of a patient's consecutive admissions adds an edge from one principal code to the next.
    """
    admission, diagnoses = read_tables(
        spark, source, ["admission", "diagnosis_icd"]
    ).values()
    order_cols = ["admit_time", "admission_id"]
    visits = select_non_null(admission, "patient_id", *order_cols).distinct()
    coded_visits = null_safe_join(visits, principal_codes(diagnoses), ["admission_id"])
    edges = (
        OrderedGroups.of(coded_visits, ["patient_id"], order_cols)
        .with_running(previous=preceding(F.max, struct(*order_cols, "icd_code")))
        .rows.filter("previous IS NOT NULL")
        .groupBy(
            col("previous.icd_code").alias("source"), col("icd_code").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "icd_code")
