"""Replace collections in MongoDB.

Executors write through the MongoDB Spark connector, which must be on the classpath. Indexes and
renames are database commands, sent with ``pymongo``.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

try:
    import pymongo
except ImportError:
    pymongo = None


@dataclass(frozen=True)
class Index:
    """An ascending index on one or more field paths."""

    paths: Sequence[str]
    unique: bool = False

    @property
    def name(self) -> str:
        return "_".join(f"{path}_1" for path in self.paths)


@dataclass(frozen=True)
class Collection:
    """Documents to load. Their ``_id`` must be deterministic so that task retries are idempotent.

    ``parts`` holds additional documents for the same collection, with a different schema.
    """

    name: str
    documents: DataFrame
    indexes: Sequence[Index]
    parts: DataFrame | None = None

    @property
    def contents(self) -> list[DataFrame]:
        return [self.documents] if self.parts is None else [self.documents, self.parts]


def index_command(collection: str, indexes: Sequence[Index]) -> dict:
    """Build the ``createIndexes`` command, which also creates the collection after an empty load."""
    index_specs = [
        {
            "key": dict.fromkeys(index.paths, 1),
            "name": index.name,
            "unique": index.unique,
        }
        for index in indexes
    ]
    return {"createIndexes": collection, "indexes": index_specs}


@dataclass(frozen=True)
class DocumentDatabase:
    """Connection settings. ``batch_size`` is the number of documents per bulk write."""

    uri: str = field(repr=False)
    name: str
    batch_size: int = 1000

    def write(self, collection: str, documents: DataFrame) -> None:
        options = {
            "connection.uri": self.uri,
            "database": self.name,
            "collection": collection,
            "operationType": "replace",
            "upsertDocument": "true",
            "ordered": "false",
            "maxBatchSize": str(self.batch_size),
        }
        documents.write.format("mongodb").mode("append").options(**options).save()

    def run(self, command: dict, database: str | None = None) -> dict:
        if pymongo is None:
            raise ImportError(
                "loading a live database needs pymongo: install chartfold[mongodb]"
            )
        with pymongo.MongoClient(self.uri) as client:
            return client[database or self.name].command(command)


def replace_collections(
    database: DocumentDatabase, collections: Sequence[Collection]
) -> dict[str, int]:
    """Load and index every collection under a staging name, then rename each over the old one.

    A failed load or a unique index violation leaves all the old collections in place. Each rename
    is atomic, but readers may briefly see a mix of old and new collections. Returns the document
    count that the database reports for each collection afterward.
    """
    database.run({"ping": 1})
    staging_names = {
        coll.name: f"{coll.name}_staging_{uuid.uuid4().hex}" for coll in collections
    }
    for collection in collections:
        for documents in collection.contents:
            database.write(staging_names[collection.name], documents)
        database.run(index_command(staging_names[collection.name], collection.indexes))
    for name, staging_name in staging_names.items():
        rename_command = {
            "renameCollection": f"{database.name}.{staging_name}",
            "to": f"{database.name}.{name}",
            "dropTarget": True,
        }
        database.run(rename_command, "admin")
    return {name: int(database.run({"count": name})["n"]) for name in staging_names}
