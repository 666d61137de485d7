"""Derived datasets: deduplicated, enriched, redacted, split or sampled patient records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chartfold.functions.bson_size import value_bytes
from chartfold.functions.text import text_bytes
from chartfold.operators.duplicates import (
    find_duplicate_keys,
    get_rejected_rows,
    deduplicate_by_key,
)
from chartfold.operators.keys import semi_join, null_safe_join, union_all
from chartfold.operators.nesting import nest
from chartfold.operators.packing import pack_into_buckets
from chartfold.operators.parts import (
    PART,
    count_started_elements,
    nest_in_parts,
    find_oversized_keys,
)
from chartfold.operators.tree import Field, conform_tables
from chartfold.plans.collection import arrays_as_json, as_json, ensure_patients
from chartfold.plans.links import with_title
from chartfold.plans.records import (
    ADMISSIONS,
    COUNT_NAMES,
    DIAGNOSES,
    DICTIONARY,
    NOTES,
    PATIENT_ID,
    PATIENTS,
    SOURCE_TABLES,
    STANDALONE_ADMISSIONS,
)
from chartfold.sinks.store import Store
from chartfold.sources.files import Source, read_table, read_tables
from chartfold.workspace import map_concurrently

DEDUPLICATED = "patients_deduplicated"
TITLED = "patients_titled"
RELEASED = "patients_released"
SPLIT = "patients_split"
NOTE_OVERFLOW = "note_overflow"


def admission_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish smaller, admission-level documents, including those with no matching patient."""
    tree = STANDALONE_ADMISSIONS
    documents = nest(tree, read_tables(spark, source, tree.tables))
    stored = Store(spark, target).publish({tree.name: documents}).read(tree.name)
    projected = stored.drop(
        "visitType", "insurancePlan", "maritalStatus", "arrivalSource"
    )
    return arrays_as_json(tree, projected)


def deduplicated_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish patient documents from rows deduplicated by id, and quarantine the rejected rows.

    This stops duplicate source rows from fanning out into extra documents or elements. The first
    row in sort order is kept for each id; rows with a null id are always rejected.
    """
    tables = conform_tables(PATIENTS, read_tables(spark, source, PATIENTS.tables))
    id_columns = {node.table: node.id_column for node in PATIENTS.walk()}
    duplicate_keys = map_concurrently(
        spark,
        id_columns,
        lambda name: find_duplicate_keys(tables[name], id_columns[name]),
    )
    deduplicated = {
        name: deduplicate_by_key(tables[name], key, duplicate_keys[name])
        for name, key in id_columns.items()
    }
    rejected = {
        f"duplicates_{name}": get_rejected_rows(tables[name], key, duplicate_keys[name])
        for name, key in id_columns.items()
    }
    documents = nest(PATIENTS, deduplicated)
    published = Store(spark, target).publish({DEDUPLICATED: documents, **rejected})
    return as_json(published.read(DEDUPLICATED))


def titled_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish patient documents, enriching each diagnosis with its dictionary title."""
    tables = read_tables(spark, source, SOURCE_TABLES)
    tables[DIAGNOSES.table] = with_title(
        tables[DIAGNOSES.table], tables[DICTIONARY.table]
    )
    tree = PATIENTS.with_field(DIAGNOSES.name, Field("longTitle", "long_title"))
    published = Store(spark, target).publish({TITLED: nest(tree, tables)})
    return as_json(published.read(TITLED))


def release_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish a copy of the collection without private birth dates or notes flagged as errors.

    A birth date is redacted unless its privacy flag is explicitly false.
    """

    def drop_error_notes(admission: Column) -> Column:
        valid_notes = F.filter(
            admission["notes"], lambda note: ~note["hasError"].eqNullSafe(True)
        )
        return admission.withField("notes", valid_notes)

    snapshot = ensure_patients(spark, source, target)
    redacted = snapshot.read(PATIENTS.name).withColumns(
        {
            "dateOfBirth": when(~col("dobPrivacy"), col("dateOfBirth")),
            "admissions": transform("admissions", drop_error_notes),
        }
    )
    return as_json(
        Store(spark, snapshot.root).publish({RELEASED: redacted}).read(RELEASED)
    )


def split_documents(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    max_bytes: int = 65_536,
) -> DataFrame:
    """Publish patient documents in parts of at most ``max_bytes`` and return per-part statistics.

    Intended for stores and message queues with a size limit. Text is never truncated, so a part
    exceeds the limit only if a single note is too large. Element counts summed over a document's
    parts equal those of the unsplit document.
    """
    tables = read_tables(spark, source, PATIENTS.tables)
    oversized_keys = find_oversized_keys(PATIENTS, tables, max_bytes)
    documents = nest_in_parts(PATIENTS, tables, oversized_keys, max_bytes)
    parts = Store(spark, target).publish({SPLIT: documents}).read(SPLIT)
    return parts.select(
        PATIENT_ID,
        PART,
        value_bytes(struct(*parts.columns), parts.schema).alias("stored_bytes"),
        *(
            count_started_elements(PATIENTS, level).alias(name)
            for level, name in COUNT_NAMES.items()
        ),
    )


def note_overflow_buckets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    bucket_bytes: int = 32_768,
) -> DataFrame:
    """Publish each admission's notes, in id order, as overflow documents of bounded text size.

    Notes are never split: a note larger than ``bucket_bytes`` gets its own document.
    """
    notes = read_table(spark, source, NOTES.table).filter("admission_id IS NOT NULL")
    sized = notes.withColumn("size", text_bytes(col("note_text")))
    sort_struct = struct("note_id", "size", NOTES.element().alias("note"))
    buckets = (
        pack_into_buckets(
            sized, ["admission_id"], ["note_id"], "size", bucket_bytes, "bucket"
        )
        .groupBy(col("admission_id").alias("admissionId"), "bucket")
        .agg(
            F.sum("size").alias("textBytes"),
            sort_array(collect_list(sort_struct))["note"].alias("notes"),
        )
    )
    published = Store(spark, target).publish({NOTE_OVERFLOW: buckets})
    stored = published.read(
        NOTE_OVERFLOW, ["admissionId", "bucket", "textBytes", "notes.noteId"]
    )
    return stored.select(
        col("admissionId").alias("admission_id"),
        "bucket",
        size("notes").cast("long").alias("notes"),
        col("textBytes").alias("text_bytes"),
        array_min("notes.noteId").alias("first_note_id"),
        array_max("notes.noteId").alias("last_note_id"),
    )


def sample_patients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Publish a deterministic sample of patients and all their rows, for a trial migration.

    Sampling depends only on a hash of the patient id and seed, so sampled patients stay in the
    sample as the source grows. Returns each patient's row counts in the five sampled tables.
    """
    tables = read_tables(spark, source, PATIENTS.tables)
    scaled_hash = xxhash64(lit(seed), "patient_id") / 2.0**64 + 0.5
    patients = tables["patients"].filter(
        col("patient_id").isNotNull() & (scaled_hash < fraction)
    )
    with Store(spark, target).update() as update:
        admissions = semi_join(tables["admission"], patients, ["patient_id"])
        update.replace_all(
            {"sample_patients": patients, "sample_admission": admissions}
        )
        admissions = update.read("sample_admission")
        update.replace_all(
            {
                f"sample_{node.table}": semi_join(
                    tables[node.table], admissions, ["admission_id"]
                )
                for node in ADMISSIONS.children
            }
        )

    def count_by(table: str, key: str, count_column: str) -> DataFrame:
        return (
            update.read(f"sample_{table}")
            .groupBy(key)
            .agg(count("*").alias(count_column))
        )

    child_counts = union_all(
        count_by(node.table, "admission_id", COUNT_NAMES[node.name])
        for node in ADMISSIONS.children
    )
    patient_lookup = admissions.select("admission_id", "patient_id").distinct()
    counts = union_all(
        [
            count_by("patients", "patient_id", "patient_rows"),
            count_by("admission", "patient_id", "admissions"),
            null_safe_join(child_counts, patient_lookup, ["admission_id"]).drop(
                "admission_id"
            ),
        ]
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:])
    return counts.groupBy("patient_id").agg(*totals)
