"""Deduplicated projections of the source tables, shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartfold.operators.indexes import VALUE_COLUMN
from chartfold.operators.keys import select_non_null, semi_join, null_safe_join
from chartfold.operators.nesting import attach_ancestor_keys, key_column
from chartfold.plans.records import INDEXED_LEVELS, NESTED_PATHS, PATIENT_ID
from chartfold.sources.files import Tables

STAY = ("patient_id", "admission_id", "admit_time", "discharge_time")
CODE = ("icd_code", "icd_version")

IS_COMPLETED = "patient_id IS NOT NULL AND admission_id IS NOT NULL AND discharge_time >= admit_time"


def admission_patient_ids(tables: Tables) -> DataFrame:
    """Map each admission id to the patients whose documents contain it.

    The join is null-safe, as it is when the documents are built.
    """
    admissions = tables["admission"].select("admission_id", "patient_id")
    return semi_join(admissions, tables["patients"], ["patient_id"]).distinct()


def nested_index_entries(tables: Tables) -> dict[str, DataFrame]:
    """Derive each nested path's index entries from the source tables, without deduplicating."""
    keyed_tables = attach_ancestor_keys(INDEXED_LEVELS, tables)
    entries = {}
    for path in NESTED_PATHS:
        *_, level, field = path.split(".")
        value = INDEXED_LEVELS.lineage(level)[-1].element()[field]
        rows = (
            keyed_tables[level]
            .select(value, key_column(INDEXED_LEVELS))
            .toDF(VALUE_COLUMN, PATIENT_ID)
        )
        entries[path] = rows.filter(col(VALUE_COLUMN).isNotNull())
    return entries


def with_patient_id(df: DataFrame, admission: DataFrame) -> DataFrame:
    """Join each row to every distinct ``patient_id`` of its admission. Null ids never match."""
    admission_patients = select_non_null(
        admission, "admission_id", "patient_id"
    ).distinct()
    return null_safe_join(
        df.filter("admission_id IS NOT NULL"), admission_patients, ["admission_id"]
    )


def patient_codes(admission: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the distinct ``(patient_id, icd_code)`` pairs, ignoring the ICD version."""
    patient_diagnoses = with_patient_id(
        select_non_null(diagnoses, "admission_id", "icd_code"), admission
    )
    return patient_diagnoses.select("patient_id", "icd_code").distinct()


def principal_codes(diagnoses: DataFrame) -> DataFrame:
    """Return each admission's principal ``icd_code``: the minimum code with ``sequence = 1``."""
    principal_diagnoses = select_non_null(
        diagnoses.filter("sequence = 1"), "admission_id", "icd_code"
    )
    return principal_diagnoses.groupBy("admission_id").agg(
        F.min("icd_code").alias("icd_code")
    )


def completed_stays(admission: DataFrame) -> DataFrame:
    """Return the distinct stays with non-null ids and ``discharge_time >= admit_time``."""
    return admission.filter(IS_COMPLETED).select(*STAY).distinct()


def with_title(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``long_title`` by ICD code and version, using the minimum title for duplicate keys."""
    titles = select_non_null(dictionary, *CODE, "long_title").groupBy(*CODE)
    return null_safe_join(
        df, titles.agg(F.min("long_title").alias("long_title")), CODE, "left"
    )
