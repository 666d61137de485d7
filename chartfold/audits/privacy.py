"""Measure the re-identification risk (k-anonymity) of a released collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    left,
    lit,
    when,
)

from chartfold.functions.text import clean_label
from chartfold.functions.times import iso_date
from chartfold.sources.files import Source, read_table

# ISO date prefix length for each precision.
_PRECISIONS = {"day": 10, "month": 7, "year": 4, "decade": 3}


def release_risk_audit(
    spark: SparkSession, source: Source, min_group: int = 5
) -> DataFrame:
    """Count patients who could be re-identified by birth date, gender and life status.

    Returns one row per precision to which non-private birth dates could be truncated. A patient is
    ``at_risk`` if fewer than ``min_group`` patients share the same three quasi-identifiers. A
    patient with conflicting source rows is counted in each of their groups.
    """
    patients = read_table(spark, source, "patients").filter("patient_id IS NOT NULL")
    visible_birth_date = when(~col("dob_privacy"), iso_date(col("date_of_birth")))
    prefix_lengths = create_map(
        *(lit(item) for pair in _PRECISIONS.items() for item in pair)
    )
    labels = (clean_label(col(name)).alias(name) for name in ("gender", "life_status"))
    group_size = col("size")
    return (
        patients.select("*", explode(prefix_lengths).alias("birth_precision", "length"))
        .groupBy(
            "birth_precision",
            left(visible_birth_date, col("length")).alias("born"),
            *labels
        )
        .agg(count_distinct("patient_id").alias("size"))
        .groupBy("birth_precision")
        .agg(
            F.sum(group_size).alias("patients"),
            count_if(group_size == 1).alias("unique_patients"),
            F.sum(when(group_size < min_group, group_size).otherwise(0)).alias(
                "at_risk"
            ),
        )
    )
