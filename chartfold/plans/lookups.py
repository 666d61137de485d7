"""Look up stored documents by a top-level or nested value.

``find_where`` and ``find_by_values`` query any published snapshot. Each matching document is
returned once and in full, regardless of how many of its elements match. The index supplies the
patient ids, so only the buckets containing those patients are read. The jobs below are
self-contained: they use the collection and index in ``target``, building them first if missing.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampNTZType

from chartfold.functions.times import iso_time, in_time_range
from chartfold.operators.indexes import VALUE_COLUMN
from chartfold.operators.keys import select_non_null, semi_join, union_all
from chartfold.operators.nesting import project
from chartfold.plans.collection import (
    as_json,
    ensure_dictionary,
    ensure_patients,
    index_name,
    stage_indexes,
    stage_missing_dictionary,
    stage_missing_patients,
)
from chartfold.plans.records import (
    ADMISSION_ID,
    ADMIT_TIME,
    DICTIONARY,
    DICTIONARY_KEY,
    ICD_CODE,
    NOTE_TIME,
    PATIENT_ID,
    PATIENT_PATHS,
    PATIENTS,
)
from chartfold.sinks.store import Snapshot, Store
from chartfold.sources.files import Source, read_table
from chartfold.workspace import run_concurrently, materialize


def find_where(
    snapshot: Snapshot, path: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the patient documents where any non-null value at ``path`` satisfies ``predicate``."""
    matches = snapshot.read(index_name(path)).filter(predicate(col(VALUE_COLUMN)))
    return snapshot.fetch(PATIENTS.name, matches, PATIENT_ID)


def find_by_values(snapshot: Snapshot, path: str, values: DataFrame) -> DataFrame:
    """Return the patient documents with any of ``values`` (a one-column DataFrame) at ``path``."""
    matches = semi_join(
        snapshot.read(index_name(path)), values.toDF(VALUE_COLUMN), [VALUE_COLUMN]
    )
    return snapshot.fetch(PATIENTS.name, materialize(matches), PATIENT_ID)


def index_entries_as_text(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Union the indexes' entries, with ``index_path`` and ``index_value`` as string columns."""

    def format_entries(path: str, entries: DataFrame) -> DataFrame:
        is_timestamp = entries.schema[VALUE_COLUMN].dataType == TimestampNTZType()
        value = (
            iso_time(col(VALUE_COLUMN))
            if is_timestamp
            else col(VALUE_COLUMN).cast("string")
        )
        labelled = entries.select(
            lit(path).alias("index_path"), value.alias("index_value"), "*"
        )
        return labelled.drop(VALUE_COLUMN)

    return union_all(format_entries(*index) for index in indexes.items())


def build_lookup_indexes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the six access paths on the stored collections and return the patient index entries.

    Entries are derived from the stored documents and overwrite all existing ones. Null values and
    empty arrays produce no entries. Stored documents are not modified: a collection is loaded from
    the source only if it is missing from the target.
    """
    with Store(spark, target).update() as update:
        run_concurrently(
            spark,
            lambda: stage_missing_dictionary(update, source),
            lambda: stage_missing_patients(update, source),
        )
        stage_indexes(update, PATIENT_PATHS)
    return index_entries_as_text(
        {path: update.read(index_name(path)) for path in PATIENT_PATHS}
    )


def lookup_patient_id(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fetch the documents of all patients referenced in the admission change log."""
    patient_ids = select_non_null(
        read_table(spark, source, "admission_changes"), "patient_id"
    )
    snapshot = ensure_patients(spark, source, target, [PATIENT_ID])
    return as_json(find_by_values(snapshot, PATIENT_ID, patient_ids))


def lookup_admission_id(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fetch the documents containing an admission marked for deletion in the change log."""
    deletes = read_table(spark, source, "admission_changes").filter("op = 'D'")
    snapshot = ensure_patients(spark, source, target, [ADMISSION_ID])
    return as_json(
        find_by_values(snapshot, ADMISSION_ID, deletes.select("admission_id"))
    )


def lookup_admit_time(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: datetime = datetime(2024, 2, 1),
    end: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Fetch the documents of patients admitted in the range ``[start, end)``."""
    snapshot = ensure_patients(spark, source, target, [ADMIT_TIME])
    return as_json(
        find_where(snapshot, ADMIT_TIME, lambda time: in_time_range(time, start, end))
    )


def lookup_icd_code(
    spark: SparkSession, source: Source, target: str | None = None, code: str = "C201"
) -> DataFrame:
    """Fetch the documents of patients diagnosed with this exact code, in any ICD version."""
    snapshot = ensure_patients(spark, source, target, [ICD_CODE])
    return as_json(find_where(snapshot, ICD_CODE, lambda value: value == code))


def lookup_note_time(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: datetime = datetime(2023, 3, 1),
    end: datetime = datetime(2023, 4, 1),
) -> DataFrame:
    """Fetch the documents of patients with a note time in the range ``[start, end)``."""
    snapshot = ensure_patients(spark, source, target, [NOTE_TIME])
    return as_json(
        find_where(snapshot, NOTE_TIME, lambda time: in_time_range(time, start, end))
    )


def lookup_dictionary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fetch the dictionary documents whose code and version match a pending revision."""
    revisions = read_table(spark, source, "icd_revisions")
    revision_keys = select_non_null(project(DICTIONARY, revisions), *DICTIONARY_KEY)
    documents = ensure_dictionary(spark, source, target).read(DICTIONARY.name)
    return semi_join(documents, revision_keys, DICTIONARY_KEY)
