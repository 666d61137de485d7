"""Incrementally apply admission changes and new notes to the stored patient documents.

Cost scales with batch size: a batch fetches the affected documents and never reads the source.
Admission changes flatten and re-nest those documents, while notes are merged in directly. This
relies on three bucketed state tables stored alongside the collection:

* the current admissions, which map an admission id to its patients;
* a ledger of the last change applied to each admission, including deletes, so the result is the
  same if the change log is replayed, split into batches or delivered out of order;
* orphan ICU stays, notes and diagnoses, which stay pending until their admission arrives.

For each admission, the change with the highest ``change_id`` wins: a delete removes all its rows,
and any other operation replaces them with the single row from that change.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    desc,
    explode,
    format_string,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
    zip_with,
)

from chartfold.functions.nested import values_at
from chartfold.functions.text import text_bytes
from chartfold.operators.keys import (
    select_non_null,
    first_per_key,
    semi_join,
    null_safe_join,
    materialize_distinct_keys,
    anti_join,
    union_all,
)
from chartfold.operators.nesting import MAX_ROW_BYTES, nest
from chartfold.operators.tree import Field, Node, conform_tables
from chartfold.operators.unnesting import reconstruct_source_tables
from chartfold.plans.collection import (
    INCREMENT_PREFIX,
    replace_patients,
    index_name,
    stage_indexes,
    stage_missing_patients,
)
from chartfold.plans.records import (
    ADMISSION_ID,
    ADMISSIONS,
    NOTE_TIME,
    NOTES,
    PATIENT_ID,
    PATIENTS,
    STANDALONE_ADMISSIONS,
)
from chartfold.sinks.buckets import MAX_LISTED_KEYS
from chartfold.sinks.store import Snapshot, Store, Update
from chartfold.sources.files import Source, Tables, read_tables
from chartfold.workspace import run_concurrently, materialize

CURRENT_ADMISSIONS = f"{INCREMENT_PREFIX}admissions"
PENDING_ROWS = f"{INCREMENT_PREFIX}waiting_rows"

ADMISSION_COLUMNS = [field.column for field in STANDALONE_ADMISSIONS.fields]
IS_DELETE = "op = 'D'"

_ADMISSION_ID_COLUMN = "admission_id"

# Groups incoming notes into one array element per admission in a document.
_INCOMING_NOTES_TREE = Node(
    "arrivals",
    ADMISSIONS.table,
    ADMISSIONS.fields[:1],
    PATIENT_ID,
    _ADMISSION_ID_COLUMN,
    (NOTES,),
)


def prepare_increments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    paths: Sequence[str] = (),
) -> Store:
    """Return the target store, with patients indexed on ``paths`` and state tables initialized.

    ``source`` is the source of the collection's full load. It is read only to build datasets
    missing from the target, which happens once after each full load.
    """
    store = Store(spark, target)
    with store.update() as update:
        tasks = [lambda: stage_missing_patients(update, source, paths)]
        if PENDING_ROWS not in update:
            tables = conform_tables(
                PATIENTS, read_tables(spark, source, PATIENTS.tables)
            )
            tasks += [
                lambda: stage_admissions(
                    update, tables["admission"], CURRENT_ADMISSIONS
                ),
                lambda: update.replace(
                    PENDING_ROWS,
                    _find_pending_rows(tables),
                    bucket_by=_ADMISSION_ID_COLUMN,
                ),
            ]
        run_concurrently(spark, *tasks)
    return store


def stage_admissions(update: Update, admission: DataFrame, name: str) -> None:
    """Stage the admissions table that changes are merged into, unless it already exists."""
    if name not in update:
        rows = admission.select(
            *ADMISSION_COLUMNS, lit(None).cast("long").alias("change_id")
        )
        update.replace(name, rows, bucket_by=_ADMISSION_ID_COLUMN)
        update.withdraw(change_ledger_name(name))


def change_ledger_name(name: str) -> str:
    """Return the name of the dataset tracking each admission's last change in table ``name``."""
    return f"{name}_applied_changes"


def get_unapplied_changes(
    snapshot: Snapshot, changes: DataFrame, name: str
) -> DataFrame | None:
    """Return each admission's latest change if it is newer than the last one applied to ``name``.

    Returns None if there are no such changes.
    """
    unapplied = first_per_key(changes, [_ADMISSION_ID_COLUMN], desc("change_id"))
    if change_ledger_name(name) in snapshot:
        applied = snapshot.fetch(
            change_ledger_name(name), changes, _ADMISSION_ID_COLUMN
        ).toDF(_ADMISSION_ID_COLUMN, "applied")
        unapplied = null_safe_join(
            unapplied, applied, [_ADMISSION_ID_COLUMN], "left"
        ).filter("(change_id <= applied) IS NOT TRUE")
    unapplied = materialize(unapplied)
    return None if unapplied.isEmpty() else unapplied


def merge_changes(update: Update, unapplied: DataFrame, name: str) -> None:
    """Merge the output of ``get_unapplied_changes`` into table ``name`` and update its ledger."""

    def update_ledger() -> None:
        ledger = change_ledger_name(name)
        applied = unapplied.select(_ADMISSION_ID_COLUMN, "change_id")
        if ledger in update:
            update.upsert(ledger, applied, [_ADMISSION_ID_COLUMN])
        else:
            update.replace(ledger, applied, bucket_by=_ADMISSION_ID_COLUMN)

    run_concurrently(
        update.spark,
        update_ledger,
        lambda: update.upsert(
            name,
            _get_upsert_rows(unapplied),
            [_ADMISSION_ID_COLUMN],
            removed=unapplied.filter(IS_DELETE),
        ),
    )


def apply_changes(update: Update, changes: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the documents of each changed admission's previous and new patients.

    Returns the added and removed entries per stored index, or an empty dict if no change is new.
    """
    unapplied = get_unapplied_changes(update, changes, CURRENT_ADMISSIONS)
    if unapplied is None:
        return {}
    old_admissions = update.fetch(CURRENT_ADMISSIONS, unapplied, _ADMISSION_ID_COLUMN)
    new_admissions = _get_upsert_rows(unapplied)

    def replace_admissions(tables: Tables) -> Tables:
        unchanged = anti_join(
            tables[ADMISSIONS.table], unapplied, [_ADMISSION_ID_COLUMN]
        )
        return {
            **tables,
            ADMISSIONS.table: materialize(union_all([unchanged, new_admissions])),
        }

    index_diffs, _ = run_concurrently(
        update.spark,
        lambda: _rewrite_documents(
            update,
            union_all([old_admissions, new_admissions]),
            unapplied,
            replace_admissions,
        ),
        lambda: merge_changes(update, unapplied, CURRENT_ADMISSIONS),
    )
    return index_diffs


def add_notes(update: Update, notes: DataFrame) -> None:
    """Add notes to the documents containing their admission, and store orphan notes as pending.

    A batch that affects most documents rewrites the collection: a patch would be almost as large,
    and every later reader would have to merge it.
    """
    admissions = update.fetch(CURRENT_ADMISSIONS, notes, _ADMISSION_ID_COLUMN)
    affected_ids = materialize(
        admissions.select(col("patient_id").alias(PATIENT_ID)).distinct()
    )
    affected_count = affected_ids.count()
    should_rewrite = (
        affected_count > MAX_LISTED_KEYS
        and 2 * affected_count > update.read(PATIENTS.name).count()
    )
    if should_rewrite:
        old_documents = update.read(PATIENTS.name)
    else:
        old_documents = materialize(
            update.fetch(PATIENTS.name, affected_ids, PATIENT_ID)
        )
    # Documents with the same patient id contain the same admissions, so deduplicate by id.
    id_arrays = old_documents.select(
        PATIENT_ID, col(ADMISSION_ID).alias("ids")
    ).dropDuplicates([PATIENT_ID])
    embedded_admissions = materialize(
        id_arrays.select(PATIENT_ID, explode("ids").alias(_ADMISSION_ID_COLUMN))
    )

    def stage_documents() -> None:
        new_documents = _merge_notes(old_documents, embedded_admissions, notes)
        if not should_rewrite:
            replace_patients(update, old_documents, new_documents, same_ids=True)
            return
        update.rewrite(PATIENTS.name, new_documents, clustered=True)
        if index_name(NOTE_TIME) in update:
            stage_indexes(update, [NOTE_TIME])

    def stage_pending_notes() -> None:
        orphan_notes = materialize(
            _find_orphan_rows(_as_pending_rows(NOTES, notes), embedded_admissions)
        )
        if not orphan_notes.isEmpty():
            existing_rows = update.fetch(
                PENDING_ROWS, orphan_notes, _ADMISSION_ID_COLUMN
            )
            update.upsert(
                PENDING_ROWS,
                union_all([existing_rows, orphan_notes]),
                [_ADMISSION_ID_COLUMN],
            )

    run_concurrently(update.spark, stage_documents, stage_pending_notes)


def _merge_notes(
    documents: DataFrame, embedded_admissions: DataFrame, notes: DataFrame
) -> DataFrame:
    """Merge ``notes`` into each document's admissions, as listed in ``embedded_admissions``.

    The admission and incoming note arrays are both sorted by admission id, so they can be zipped.
    """

    def merge_admission_notes(admission: Column, incoming: Column) -> Column:
        all_notes = concat(admission[NOTES.name], incoming[NOTES.name])
        return admission.withField(NOTES.name, sort_array(all_notes))

    def sum_note_bytes(node: Node) -> Column:
        texts = values_at(f"{node.name}.{NOTES.name}.noteText")
        return aggregate(
            texts, lit(0).cast("long"), lambda acc, text: acc + text_bytes(text)
        )

    fields = tuple(Field(name, name) for name in documents.columns)
    tree = Node(
        PATIENTS.name,
        PATIENTS.table,
        fields,
        key=PATIENT_ID,
        children=(_INCOMING_NOTES_TREE,),
    )
    with_incoming = nest(
        tree,
        {
            PATIENTS.table: documents,
            ADMISSIONS.table: embedded_admissions,
            NOTES.table: notes,
        },
    )
    error_message = format_string(
        "the notes of patient %s are too large for one row", PATIENT_ID
    )
    admissions = when(
        sum_note_bytes(ADMISSIONS) + sum_note_bytes(_INCOMING_NOTES_TREE)
        <= MAX_ROW_BYTES,
        zip_with(ADMISSIONS.name, _INCOMING_NOTES_TREE.name, merge_admission_notes),
    ).otherwise(raise_error(error_message))
    return with_incoming.withColumn(ADMISSIONS.name, admissions).drop(
        _INCOMING_NOTES_TREE.name
    )


def _get_upsert_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(f"NOT {IS_DELETE}").select(*ADMISSION_COLUMNS, "change_id")


def _rewrite_documents(
    update: Update,
    patients: DataFrame,
    admissions: DataFrame,
    transform: Callable[[Tables], Tables],
) -> dict[str, DataFrame]:
    """Flatten the documents of ``patients``, apply ``transform`` and re-nest the result.

    Pending rows for ``admissions`` are included in the tables passed to ``transform``.
    """
    patient_ids = patients.select(col("patient_id").alias(PATIENT_ID))
    old_documents, pending_rows = run_concurrently(
        update.spark,
        lambda: materialize(update.fetch(PATIENTS.name, patient_ids, PATIENT_ID)),
        lambda: materialize(
            update.fetch(PENDING_ROWS, admissions, _ADMISSION_ID_COLUMN)
        ),
    )
    tables = reconstruct_source_tables(PATIENTS, old_documents)
    for node in ADMISSIONS.children:
        rows = pending_rows.filter(col(node.table).isNotNull()).select(
            _ADMISSION_ID_COLUMN, f"{node.table}.*"
        )
        tables[node.table] = tables[node.table].unionByName(rows)

    updated_tables = transform(tables)
    index_diffs, _ = run_concurrently(
        update.spark,
        lambda: replace_patients(
            update, old_documents, nest(PATIENTS, updated_tables), same_ids=True
        ),
        lambda: update.upsert(
            PENDING_ROWS,
            _find_pending_rows(updated_tables),
            [_ADMISSION_ID_COLUMN],
            removed=admissions,
        ),
    )
    return index_diffs


def _find_pending_rows(tables: Tables) -> DataFrame:
    """Return the child rows not linked to any patient, each as a struct named after its table."""
    rows = union_all(
        _as_pending_rows(node, tables[node.table]) for node in ADMISSIONS.children
    )
    embedded_admissions = semi_join(
        tables[ADMISSIONS.table], tables[PATIENTS.table], ["patient_id"]
    )
    return _find_orphan_rows(rows, embedded_admissions)


def _as_pending_rows(node: Node, df: DataFrame) -> DataFrame:
    return df.select(
        _ADMISSION_ID_COLUMN,
        struct(*(field.column for field in node.fields)).alias(node.table),
    )


def _find_orphan_rows(df: DataFrame, embedded_admissions: DataFrame) -> DataFrame:
    """Return the rows whose admission is not in ``embedded_admissions``, comparing ids only.

    Rows with a null admission id are excluded because no change ever references a null id.
    """
    ids = union_all(
        [
            select_non_null(df, _ADMISSION_ID_COLUMN),
            embedded_admissions.select(
                _ADMISSION_ID_COLUMN, lit(True).alias("is_held")
            ),
        ]
    )
    missing_ids = (
        ids.groupBy(_ADMISSION_ID_COLUMN)
        .agg(F.max("is_held").alias("is_held"))
        .filter("is_held IS NULL")
    )
    return semi_join(
        df.filter(col(_ADMISSION_ID_COLUMN).isNotNull()),
        materialize_distinct_keys(missing_ids, [_ADMISSION_ID_COLUMN]),
        [_ADMISSION_ID_COLUMN],
    )
