"""Individual migration steps, for inspecting a mapping or a single level of nesting."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, pmod, size, struct

from chartfold.functions.json_text import to_json
from chartfold.functions.nested import coalesce_to_empty_array
from chartfold.functions.times import epoch_micros, floor_time
from chartfold.operators.keys import null_safe_join, union_all
from chartfold.operators.nesting import group_to_array, nest, project
from chartfold.operators.tree import Node, conform_tables
from chartfold.plans.collection import arrays_as_json
from chartfold.plans.records import (
    ADMISSIONS,
    DIAGNOSES,
    DICTIONARY,
    ICU_STAYS,
    NOTES,
    PATIENTS,
    TIME_FIELDS,
)
from chartfold.sources.files import Source, read_table, read_tables


def scan_table(
    spark: SparkSession, source: Source, table: str = "note_events"
) -> DataFrame:
    """Read every row and column of one source table."""
    return read_table(spark, source, table)


def project_fields(
    spark: SparkSession, source: Source, tree: Node = PATIENTS
) -> DataFrame:
    """Preview a mapping by serializing each source row as a JSON ``element``, without arrays."""
    tables = conform_tables(tree, read_tables(spark, source, tree.tables))
    return union_all(
        tables[node.table].select(
            lit(node.table).alias("source_table"),
            to_json(node.element()).alias("element"),
        )
        for node in tree.walk()
    )


def project_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Map dictionary rows to document fields, with validity dates as ISO strings."""
    return _read_and_project(spark, source, DICTIONARY)


def project_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Map patient rows to document fields, with the birth date as an ISO string."""
    return _read_and_project(spark, source, PATIENTS)


def project_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Map admission rows to document fields, dropping the patient foreign key."""
    return _read_and_project(spark, source, ADMISSIONS)


def project_icu_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Map ICU stay rows to document fields, filling missing source columns with null."""
    return _read_and_project(spark, source, ICU_STAYS)


def project_note(spark: SparkSession, source: Source) -> DataFrame:
    """Map note rows to document fields, including the full text."""
    return _read_and_project(spark, source, NOTES)


def project_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Map diagnosis rows to document fields, dropping the admission foreign key."""
    return _read_and_project(spark, source, DIAGNOSES)


def embed_icu_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each admission with its ICU stays nested as an array."""
    return _read_and_nest(spark, source, replace(ADMISSIONS, children=(ICU_STAYS,)))


def embed_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each admission with its notes nested as an array."""
    return _read_and_nest(spark, source, replace(ADMISSIONS, children=(NOTES,)))


def embed_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each admission with its diagnoses nested as an array."""
    return _read_and_nest(spark, source, replace(ADMISSIONS, children=(DIAGNOSES,)))


def embed_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient with an array of fully nested admissions, without storing the result."""
    return _read_and_nest(spark, source, PATIENTS)


def diagnoses_by_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Group full diagnosis rows by admission id, keeping duplicates, orphans and null keys.

    Each group becomes one output row, so it must fit in a single task's memory.
    ``embed_diagnoses`` has no such limit.
    """
    diagnoses = read_table(spark, source, DIAGNOSES.table)
    grouped = group_to_array(
        diagnoses, DIAGNOSES.link, struct(*diagnoses.columns), "members"
    )
    return grouped.select(
        DIAGNOSES.link,
        size("members").cast("long").alias("n"),
        to_json(col("members")).alias("members"),
    )


def care_units_by_admission(spark: SparkSession, source: Source) -> DataFrame:
    """List each admission's distinct first care units; most get ``[]``, never null."""
    admission, icu_stays = read_tables(
        spark, source, ["admission", "icu_stays"]
    ).values()
    care_units = icu_stays.select("admission_id", "first_careunit").distinct()
    grouped = group_to_array(care_units, "admission_id", col("first_careunit"), "units")
    joined = null_safe_join(admission, grouped, ["admission_id"], "left")
    return joined.select(
        "admission_id",
        to_json(coalesce_to_empty_array(col("units"))).alias("care_units"),
    )


def iso_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return every value of the three date fields as the ISO string stored in documents."""
    projections = {
        node: _read_and_project(spark, source, node) for node in (PATIENTS, DICTIONARY)
    }
    return union_all(
        df.unpivot(
            [], [f.name for f in node.fields if f.date_as_text], "field", "iso_date"
        )
        for node, df in projections.items()
    )


def timestamp_millis(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate timestamps to a document database's millisecond precision and report the loss."""
    tables = read_tables(spark, source, ADMISSIONS.tables)
    timestamps = union_all(
        project(node, tables[node.table])
        .withColumnRenamed(node.fields[0].name, "record_id")
        .unpivot(
            "record_id",
            [f.name for f in node.fields if f.name in TIME_FIELDS],
            "field",
            "at",
        )
        for node in ADMISSIONS.walk()
    )
    truncated_time = floor_time(col("at"), timedelta(milliseconds=1))
    return timestamps.select(
        "field",
        "record_id",
        truncated_time.alias("stored_time"),
        call_function("div", epoch_micros(truncated_time), lit(1000)).alias(
            "epoch_millis"
        ),
        pmod(epoch_micros(col("at")), lit(1000)).cast("int").alias("lost_micros"),
    )


def _read_and_project(spark: SparkSession, source: Source, node: Node) -> DataFrame:
    return project(node, read_table(spark, source, node.table))


def _read_and_nest(spark: SparkSession, source: Source, tree: Node) -> DataFrame:
    return arrays_as_json(tree, nest(tree, read_tables(spark, source, tree.tables)))
