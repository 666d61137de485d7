"""Jobs that apply change feeds to stored datasets or preview their effect.

See ``plans.increments`` for the merge rules for admission changes.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    when,
)

from chartfold.functions.times import time_literal
from chartfold.operators.keys import first_per_key, null_safe_join, anti_join, union_all
from chartfold.operators.nesting import nest, project
from chartfold.operators.ordering import OrderedGroups, following, preceding
from chartfold.operators.tree import Node
from chartfold.plans.collection import (
    as_json,
    ensure_dictionary,
    index_name,
    read_stored_rows,
)
from chartfold.plans.increments import (
    ADMISSION_COLUMNS,
    IS_DELETE,
    apply_changes,
    merge_changes,
    prepare_increments,
    stage_admissions,
    get_unapplied_changes,
)
from chartfold.plans.links import CODE
from chartfold.plans.lookups import index_entries_as_text
from chartfold.plans.records import (
    ADMISSIONS,
    DICTIONARY,
    DICTIONARY_KEY,
    NESTED_PATHS,
    PATIENT_ID,
    PATIENTS,
)
from chartfold.sinks.store import Snapshot, Store
from chartfold.sources.files import Source, read_table, read_tables

ADMISSION_TABLE = "admission"
HISTORY = "admission_history"

_ADMISSION_KEY = ["admission_id"]

# Patient schemas without the admissions' child arrays, for before/after diffs of a change log.
_ADMISSIONS_ONLY_TREE = PATIENTS.without(*(child.name for child in ADMISSIONS.children))
_BEFORE_CHANGES = replace(_ADMISSIONS_ONLY_TREE, name="patients_before_changes")
_AFTER_CHANGES = replace(_ADMISSIONS_ONLY_TREE, name="patients_after_changes")


def changed_admissions(admission: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the admission table with the changes applied, without writing to the store."""
    upserts = first_per_key(changes, _ADMISSION_KEY, desc("change_id")).filter(
        f"NOT {IS_DELETE}"
    )
    merged_df = union_all([anti_join(admission, changes, _ADMISSION_KEY), upserts])
    return merged_df.select(*ADMISSION_COLUMNS, "change_id")


def merge_admission_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change log into the stored admission table and return the merged table.

    ``change_id`` identifies the change that wrote a row, and is null for rows never changed.
    A patients collection in the same target tracks its applied changes independently.
    """
    tables = read_tables(spark, source, ["admission", "admission_changes"])
    store = Store(spark, target)
    with store.update() as update:
        stage_admissions(update, tables["admission"], ADMISSION_TABLE)
    with store.update() as update:
        unapplied_changes = get_unapplied_changes(
            update, tables["admission_changes"], ADMISSION_TABLE
        )
        if unapplied_changes is not None:
            merge_changes(update, unapplied_changes, ADMISSION_TABLE)
    return store.read(ADMISSION_TABLE)


def incremental_patient_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally update the stored patient documents from the change log.

    The result matches a full rebuild from the updated table: children move with a reassigned
    admission, and orphaned rows are nested once their admission is inserted. Stored indexes are
    patched too.
    """
    store = prepare_increments(spark, source, target)
    with store.update() as update:
        apply_changes(update, read_table(spark, source, "admission_changes"))
    return as_json(store.read(PATIENTS.name))


def update_lookup_indexes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the change log and return the entries added to or removed from the four nested indexes.

    Documents and indexes are updated together to keep lookups consistent. Changes already applied
    to the target are skipped.
    """
    store = prepare_increments(spark, source, target, NESTED_PATHS)
    with store.update() as update:
        index_diffs = apply_changes(
            update, read_table(spark, source, "admission_changes")
        )

    def build_empty_diff(path: str) -> DataFrame:
        return update.read(index_name(path)).withColumn("kind", lit("add")).limit(0)

    return index_entries_as_text(
        {
            path: index_diffs[path] if index_diffs else build_empty_diff(path)
            for path in NESTED_PATHS
        }
    )


def document_diff(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Preview which admissions the change log would add, remove or change in each document.

    The baseline is the target's patients collection, or is built from the source if there is none.
    The new version is stored separately, without the admissions' child arrays, and the patients
    collection is not modified.
    """
    tables = read_tables(spark, source, ["patients", "admission", "admission_changes"])
    admission = changed_admissions(tables["admission"], tables["admission_changes"])
    store = Store(spark, target)
    old_tree = PATIENTS if PATIENTS.name in store.snapshot() else _BEFORE_CHANGES
    versions = {
        _AFTER_CHANGES.name: nest(_AFTER_CHANGES, {**tables, "admission": admission})
    }
    if old_tree is _BEFORE_CHANGES:
        versions[old_tree.name] = nest(old_tree, tables)
    snapshot = store.publish(versions)
    return diff_admissions(snapshot, snapshot, old_tree, _AFTER_CHANGES)


def diff_admissions(
    old_snapshot: Snapshot,
    new_snapshot: Snapshot,
    old_tree: Node = PATIENTS,
    new_tree: Node = PATIENTS,
) -> DataFrame:
    """Compare two versions of a patients collection, per patient and admission id.

    Only admission-level fields are read and compared, taking duplicate counts into account.
    """

    def count_admission_copies(
        snapshot: Snapshot, tree: Node, count_col: str
    ) -> DataFrame:
        # Documents with the same id hold the same admissions, so divide by the document count.
        document_counts = (
            read_stored_rows(snapshot, tree.name, tree).groupBy("patient_id").count()
        )
        admission_counts = (
            read_stored_rows(snapshot, ADMISSIONS.name, tree)
            .groupBy(*ADMISSION_COLUMNS)
            .count()
        )
        joined_df = null_safe_join(
            admission_counts,
            document_counts.toDF("patient_id", "documents"),
            ["patient_id"],
        )
        return joined_df.select(
            *ADMISSION_COLUMNS, expr("count div documents").alias(count_col)
        )

    sides = {
        "old_copies": (old_snapshot, old_tree),
        "new_copies": (new_snapshot, new_tree),
    }
    totals = [
        coalesce(F.sum(count_col), lit(0)).alias(count_col) for count_col in sides
    ]
    change_type = "CASE 0 WHEN old_copies THEN 'added' WHEN new_copies THEN 'removed' ELSE 'changed' END"
    return (
        union_all(
            count_admission_copies(*side, count_col)
            for count_col, side in sides.items()
        )
        .groupBy(*ADMISSION_COLUMNS)
        .agg(*totals)
        .groupBy(
            col("patient_id").alias(PATIENT_ID),
            col("admission_id").alias("admissionId"),
        )
        .agg(bool_or(col("old_copies") != col("new_copies")).alias("differs"), *totals)
        .filter("differs")
        .select(PATIENT_ID, "admissionId", expr(change_type).alias("kind"), *sides)
    )


def admission_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the change log as an SCD Type 2 history, with each version valid until the next change.

    Inserts and updates open a version, while a delete only closes the previous one. For a
    point-in-time read, select the version whose ``valid_from`` to ``valid_to`` range covers it.
    """
    changes = read_table(spark, source, "admission_changes").distinct()
    opens_version = ~expr(IS_DELETE)
    ordered_changes = OrderedGroups.of(
        changes, _ADMISSION_KEY, ["change_id"]
    ).with_running(
        earlier=preceding(F.sum, opens_version.cast("long")),
        next=following(F.min, struct("change_id", "changed_at")),
    )
    versions = ordered_changes.rows.filter(opens_version).select(
        "change_id",
        *ADMISSION_COLUMNS,
        (col("earlier") + 1).alias("version_no"),
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
    return Store(spark, target).publish({HISTORY: versions}).read(HISTORY)


def admissions_as_of(
    spark: SparkSession, source: Source, moment: datetime = datetime(2025, 1, 16)
) -> DataFrame:
    """Return the admission table as of ``moment``, applying the changes committed by then."""
    admission, changes = read_tables(
        spark, source, ["admission", "admission_changes"]
    ).values()
    return changed_admissions(
        admission, changes.filter(col("changed_at") <= time_literal(moment))
    )


def upsert_dictionary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert each key's latest revision and return the stored dictionary with an ``outcome``.

    The outcome is 'kept' if there is no revision, 'inserted' for a new key, 'unchanged' if the
    revision matches the stored document, and 'updated' otherwise.
    """
    revisions = read_table(spark, source, "icd_revisions")
    latest_revisions = first_per_key(revisions, CODE, desc("revision_id"))
    upserts = project(DICTIONARY, latest_revisions)
    old_snapshot = ensure_dictionary(spark, source, target)
    with Store(spark, old_snapshot.root).update() as update:
        update.upsert(DICTIONARY.name, upserts, DICTIONARY_KEY)

    old_df = old_snapshot.read(DICTIONARY.name).select(
        *DICTIONARY_KEY, struct("*").alias("old")
    )
    new_df = upserts.select(*DICTIONARY_KEY, struct("*").alias("new"))
    outcome = (
        when(count("old") == 0, "inserted")
        .when(bool_and(col("old") == col("new")), "unchanged")
        .otherwise("updated")
    )
    outcomes = null_safe_join(new_df, old_df, DICTIONARY_KEY, "left").groupBy(
        *DICTIONARY_KEY
    )
    outcomes = outcomes.agg(outcome.alias("outcome"))
    documents = null_safe_join(
        update.read(DICTIONARY.name), outcomes, DICTIONARY_KEY, "left"
    )
    return documents.fillna({"outcome": "kept"})
