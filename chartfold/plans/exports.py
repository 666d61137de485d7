"""Export documents to files, relational tables or a document database."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct

from chartfold.filesystem import FileSystem
from chartfold.functions.bson_size import MAX_DOCUMENT_BYTES
from chartfold.functions.json_text import to_json
from chartfold.operators.keys import (
    semi_join,
    materialize_distinct_keys,
    anti_join,
    union_all,
)
from chartfold.operators.nesting import nest, project
from chartfold.operators.ordering import add_row_index
from chartfold.operators.parts import PART, nest_in_parts, find_oversized_keys
from chartfold.operators.sizing import with_stored_bytes
from chartfold.operators.tree import Field, Node, conform_tables
from chartfold.plans.collection import (
    as_json,
    ensure_patients,
    has_unique_keys,
    read_stored_rows,
)
from chartfold.plans.records import (
    DICTIONARY,
    DICTIONARY_KEY,
    PATIENT_ID,
    PATIENT_PATHS,
    PATIENTS,
    SOURCE_TABLES,
)
from chartfold.sinks.document_database import (
    Collection,
    DocumentDatabase,
    Index,
    index_command,
    replace_collections,
)
from chartfold.sinks.json_lines import stage_extended_json, stage_json_lines
from chartfold.sinks.store import Store, Update
from chartfold.sources.files import Source, Tables, read_table, read_tables
from chartfold.workspace import map_concurrently, materialize

# Reserve space for the ``_id``, which is added after a part's size is computed.
_ID_BYTES = 64
_PART_BYTES = MAX_DOCUMENT_BYTES - _ID_BYTES
_URI_CONFIG_KEY = "spark.mongodb.write.connection.uri"
_DATABASE_CONFIG_KEY = "spark.mongodb.write.database"


class OversizedDocumentError(ValueError):
    """Raised when an unsplit document exceeds the document database's size limit."""


def write_flat_documents(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    file_format: str = "orc",
) -> DataFrame:
    """Export the dictionary documents in a columnar file format and read them back."""
    name = f"{DICTIONARY.name}_{file_format}"
    documents = project(DICTIONARY, read_table(spark, source, DICTIONARY.table))
    return Store(spark, target).publish({name: documents}, file_format).read(name)


def write_nested_documents(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    file_format: str = "orc",
    documents_per_file: int = 0,
) -> DataFrame:
    """Export the patient documents in a columnar file format and read them back.

    ``documents_per_file`` limits file size for consumers that load whole files; 0 means no limit.
    """
    name = f"{PATIENTS.name}_{file_format}"
    documents = nest(PATIENTS, read_tables(spark, source, PATIENTS.tables))
    with Store(spark, target).update() as update:
        options = {"maxRecordsPerFile": str(documents_per_file)}
        update.replace(name, documents, file_format, options=options)
    return as_json(update.read(name))


def documents_to_json(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export both collections as JSON Lines, publishing only if they pass a round-trip check."""
    tables = read_tables(spark, source, SOURCE_TABLES)
    collections = {
        DICTIONARY.name: project(DICTIONARY, tables[DICTIONARY.table]),
        PATIENTS.name: nest(PATIENTS, tables),
    }

    def export_collection(name: str) -> DataFrame:
        stage_json_lines(update, f"{name}_json", collections[name])
        lines = update.read(f"{name}_json")
        return lines.select(lit(name), "value").toDF("collection", "document")

    with Store(spark, target).update() as update:
        exported = map_concurrently(spark, collections, export_collection)
    return union_all(exported.values())


def export_extended_json(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the patient documents as Extended JSON, with timestamps as millisecond dates."""
    name = f"{PATIENTS.name}_extended_json"
    documents = nest(PATIENTS, read_tables(spark, source, PATIENTS.tables))
    with Store(spark, target).update() as update:
        stage_extended_json(update, name, documents)
    patient_id = from_json("value", documents.select(PATIENT_ID).schema)[PATIENT_ID]
    return update.read(name).select(patient_id, "value").toDF(PATIENT_ID, "document")


def unnest_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reverse the migration by flattening the documents into five stored relational tables.

    The source supplies only the column names and types. Returns all restored rows as JSON.
    """
    tables = conform_tables(PATIENTS, read_tables(spark, source, PATIENTS.tables))
    snapshot = ensure_patients(spark, tables, target)
    restored = {}
    for node in PATIENTS.walk():
        rows = read_stored_rows(snapshot, node.name)
        fields = (
            field for field in tables[node.table].schema if field.name in rows.columns
        )
        cast_columns = (col(field.name).cast(field.dataType) for field in fields)
        restored[f"restored_{node.table}"] = rows.select(*cast_columns)

    published = Store(spark, snapshot.root).publish(restored)
    return union_all(
        published.read(f"restored_{node.table}").select(
            lit(node.table).alias("source_table"),
            col(node.id_column).alias("record_id"),
            to_json(struct("*")).alias("row_json"),
        )
        for node in PATIENTS.walk()
    )


def migrate_to_document_store(
    spark: SparkSession,
    source: Source,
    database: DocumentDatabase | None = None,
    layout: str = "fitted",
) -> DataFrame:
    """Replace both collections in a live document database and create their six indexes.

    Uses ``database``, falling back to the connector's session config, and fails if neither is set.
    With the "fitted" ``layout``, only documents above the database's 16 MiB limit are split into
    parts, as in ``split_documents``. With "whole", an oversized document fails the job before
    anything is loaded. With "parts", every document uses the part schema. Returns one row per
    index; ``published`` is false if the load was skipped because of a duplicate dictionary key.
    """
    database = database or _get_configured_database(spark)
    return _load_collections(
        spark, source, layout, "database", partial(replace_collections, database)
    )


def write_import_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    layout: str = "fitted",
) -> DataFrame:
    """Write what ``migrate_to_document_store`` would load as import files and index commands.

    Use this when the cluster cannot reach the database. No database is modified.
    """

    def write_collections(collections: Sequence[Collection]) -> dict[str, int]:
        with Store(spark, target).update() as update:
            return {
                collection.name: _stage_import_files(update, collection)
                for collection in collections
            }

    return _load_collections(spark, source, layout, "import files", write_collections)


def _load_collections(
    spark: SparkSession,
    source: Source,
    layout: str,
    destination: str,
    deliver: Callable[[Sequence[Collection]], Mapping[str, int]],
) -> DataFrame:
    tables = conform_tables(PATIENTS, read_tables(spark, source, SOURCE_TABLES))
    dictionary = _build_dictionary_collection(tables)
    collections = [dictionary, _build_patients_collection(tables, layout)]
    loaded_counts = (
        deliver(collections) if has_unique_keys(dictionary.documents) else {}
    )
    report = [
        {
            "collection": collection.name,
            "documents": loaded_counts.get(collection.name, 0),
            "index_name": index.name,
            "is_unique": index.unique,
            "destination": destination,
            "published": bool(loaded_counts),
        }
        for collection in collections
        for index in collection.indexes
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report))


def _get_configured_database(spark: SparkSession) -> DocumentDatabase:
    uri, name = (
        spark.conf.get(key, None) for key in (_URI_CONFIG_KEY, _DATABASE_CONFIG_KEY)
    )
    if not (uri and name):
        raise ValueError(
            f"set {_URI_CONFIG_KEY} and {_DATABASE_CONFIG_KEY}, or use write_import_files"
        )
    return DocumentDatabase(uri, name)


def _build_dictionary_collection(tables: Tables) -> Collection:
    documents = project(DICTIONARY, tables[DICTIONARY.table])
    documents_with_id = documents.select(struct(*DICTIONARY_KEY).alias("_id"), "*")
    return Collection(
        DICTIONARY.name, documents_with_id, [Index(DICTIONARY_KEY, unique=True)]
    )


def _build_patients_collection(tables: Tables, layout: str) -> Collection:
    """Build the patients collection in the given layout.

    Patient ids may not be unique, so ``_id`` is derived from the source row index and part number.
    """
    if layout not in ("fitted", "whole", "parts"):
        raise ValueError(f'the layout is "fitted", "whole" or "parts", not "{layout}"')
    tree = PATIENTS.with_field(PATIENTS.name, Field("_id", "_row"))
    tables = {**tables, "patients": add_row_index(tables["patients"], "_row")}
    indexes = [Index([path]) for path in PATIENT_PATHS]
    if layout == "parts":
        parts = nest_in_parts(
            tree, tables, find_oversized_keys(tree, tables, _PART_BYTES), _PART_BYTES
        )
        document_id = struct(col("_id").alias("row"), PART)
        return Collection(PATIENTS.name, _with_document_id(parts, document_id), indexes)

    sizes = with_stored_bytes(tree, tables).select(tree.key, "stored_bytes")
    oversized = materialize(sizes.filter(col("stored_bytes") > MAX_DOCUMENT_BYTES))
    parts = None
    if first_oversized := oversized.first():
        if layout == "whole":
            message = (
                'the document of patient {} takes {} bytes; use the layout "fitted"'
            )
            raise OversizedDocumentError(message.format(*first_oversized))
        keys = materialize_distinct_keys(oversized, [tree.key])
        patients = tables["patients"]
        parts = nest_in_parts(
            tree, _filter_subtree_rows(tree, tables, tree.key, keys), keys, _PART_BYTES
        )
        # The first part keeps its row index. Offset later parts by the row count to keep ids unique.
        parts = _with_document_id(
            parts, col("_id") + (col(PART) - 1) * patients.count()
        )
        tables["patients"] = anti_join(patients, keys, [tree.key])
    return Collection(
        PATIENTS.name, _with_document_id(nest(tree, tables), col("_id")), indexes, parts
    )


def _filter_subtree_rows(
    node: Node, tables: Tables, join_key: str, keys: DataFrame
) -> dict[str, DataFrame]:
    """Return, by table, the ``node`` rows with ``join_key`` in ``keys`` and their descendants."""
    rows = materialize(semi_join(tables[node.table], keys.toDF(join_key), [join_key]))
    filtered_tables = {node.table: rows}
    if node.children:
        parent_keys = materialize_distinct_keys(rows, [node.key])
        for child in node.children:
            filtered_tables |= _filter_subtree_rows(
                child, tables, child.link, parent_keys
            )
    return filtered_tables


def _with_document_id(documents: DataFrame, identity: Column) -> DataFrame:
    return documents.select(identity.alias("_id"), *documents.drop("_id").columns)


def _stage_import_files(update: Update, collection: Collection) -> int:
    """Stage a collection's documents and index command, and return the document count."""
    command = json.dumps(index_command(collection.name, collection.indexes))
    fs = FileSystem(update.spark, update.root)
    stage_extended_json(update, f"{collection.name}_import", *collection.contents)
    update.replace_files(
        f"{collection.name}_index_command",
        "json",
        lambda folder: fs.write_text(f"{folder}/command.json", command),
    )
    return update.read(f"{collection.name}_import").count()
