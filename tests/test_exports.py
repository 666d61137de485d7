import json
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import repeat

from chartfold.functions import json_text
from chartfold.plans.exports import (
    OversizedDocumentError,
    documents_to_json,
    migrate_to_document_store,
    write_import_files,
    write_nested_documents,
)
from chartfold.plans.records import PATIENTS
from chartfold.sinks.json_lines import LossyExportError
from chartfold.sinks.store import Store
from tests import bson
from tests.support import to_multiset, write_source

EXPECTED_INDEXES = {
    ("patients", "patientId_1", False),
    ("patients", "admissions.admissionId_1", False),
    ("patients", "admissions.admitTime_1", False),
    ("patients", "admissions.diagnoses.icdCode_1", False),
    ("patients", "admissions.notes.noteTime_1", False),
    ("diagnosis_dictionary", "icdCode_1_icdVersion_1", True),
}


@dataclass
class RecordingDatabase:
    """In-memory fake ``DocumentDatabase`` that records writes and commands."""

    name: str = "records"
    fail_on: str | None = None
    collections: dict[str, list] = field(
        default_factory=lambda: {"patients": ["earlier load"]}
    )
    commands: list[str] = field(default_factory=list)

    def write(self, collection: str, documents: DataFrame) -> None:
        if self.fail_on and collection.startswith(self.fail_on):
            raise ConnectionError
        self.collections.setdefault(collection, []).extend(documents.collect())

    def run(self, command: dict, database: str | None = None) -> dict:
        command_name, collection = next(iter(command.items()))
        self.commands.append(command_name)
        if command_name == "renameCollection":
            assert database == "admin" and command["dropTarget"]
            staged = self.collections.pop(collection.removeprefix("records."))
            self.collections[command["to"].removeprefix("records.")] = staged
        return {"n": len(self.collections.get(collection, []))}


def test_lossy_json_export_is_not_published(spark, odd_source, target, monkeypatch):
    monkeypatch.setitem(
        json_text.LOSSLESS_OPTIONS, "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss"
    )
    with pytest.raises(LossyExportError, match="patients"):
        documents_to_json(spark, odd_source, target)
    assert Store(spark, target).latest_version() == 0


def test_empty_collections_export_no_lines(spark, empty_source):
    assert documents_to_json(spark, empty_source).isEmpty()


def test_export_respects_documents_per_file_limit(spark, odd_source, target):
    write_nested_documents(spark, odd_source, target, "parquet", documents_per_file=7)
    counts_per_file = (
        Store(spark, target)
        .read("patients_parquet")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert counts_per_file.agg(F.max("count"), F.sum("count")).first() == (7, 31)


def test_collections_are_swapped_in_only_after_all_are_indexed(spark, odd_tables):
    # Inflate one admission's notes to 25 MiB to exceed the document size limit.
    notes = odd_tables["note_events"].filter("admission_id = 100")
    notes = notes.withColumn("note_text", repeat("note_text", 160))
    tables = {**odd_tables, "note_events": notes}
    database = RecordingDatabase()
    with pytest.raises(OversizedDocumentError, match="patient 1 takes"):
        migrate_to_document_store(spark, tables, database, layout="whole")
    assert database.commands == []
    report = migrate_to_document_store(spark, tables, database, layout="parts")

    assert (
        set(to_multiset(report.select("collection", "index_name", "is_unique")))
        == EXPECTED_INDEXES
    )
    assert database.commands[1:5] == ["createIndexes"] * 2 + ["renameCollection"] * 2
    assert set(database.collections) == {"patients", "diagnosis_dictionary"}
    documents = database.collections["patients"]
    assert (
        len({row["_id"] for row in documents})
        == len(documents)
        > odd_tables["patients"].count()
    )
    assert sum(row.part == 1 for row in documents) == odd_tables["patients"].count()
    assert (
        max(len(bson.encode(row.asDict(recursive=True))) for row in documents) <= 2**24
    )


def test_failed_load_preserves_existing_collections(spark, odd_source):
    database = RecordingDatabase(fail_on="patients")
    with pytest.raises(ConnectionError):
        migrate_to_document_store(spark, odd_source, database=database)
    assert database.collections["patients"] == ["earlier load"]
    assert "renameCollection" not in database.commands


def test_duplicate_dictionary_keys_block_load(spark, odd_tables):
    entries = odd_tables["d_diagnosis_icd"]
    database = RecordingDatabase()
    tables = {**odd_tables, "d_diagnosis_icd": entries.union(entries)}
    report = migrate_to_document_store(spark, tables, database=database)
    assert set(to_multiset(report.select("documents", "published"))) == {(0, False)}
    assert database.commands == []


def test_load_fails_without_connection_uri(spark, odd_source):
    with pytest.raises(ValueError, match="spark.mongodb.write.connection.uri"):
        migrate_to_document_store(spark, odd_source)


def test_whole_documents_get_sequential_ids_and_no_extra_fields(spark, odd_source):
    database = RecordingDatabase()
    migrate_to_document_store(spark, odd_source, database)
    documents = database.collections["patients"]
    assert sorted(row["_id"] for row in documents) == list(range(31))
    assert list(documents[0].asDict()) == [
        "_id",
        *(f.name for f in PATIENTS.fields),
        "admissions",
    ]


def test_writes_import_files_with_index_command(spark, odd_source, target):
    report = write_import_files(spark, odd_source, target).filter(
        "collection = 'patients'"
    )
    assert set(to_multiset(report.select("documents", "destination"))) == {
        (31, "import files")
    }
    folder = (
        Store(spark, target).snapshot().folder("diagnosis_dictionary_index_command")
    )
    assert json.loads(Path(folder, "command.json").read_text()) == {
        "createIndexes": "diagnosis_dictionary",
        "indexes": [
            {
                "key": {"icdCode": 1, "icdVersion": 1},
                "name": "icdCode_1_icdVersion_1",
                "unique": True,
            }
        ],
    }


def test_only_oversized_documents_are_split(spark, tmp_path):
    # Synthetic notes; patient 1 has 20 MB of note text.
    tables = {
        "patients": [(n, None, None, None, None) for n in (1, 2, None)],
        "admission": [(10 * n, n, *[None] * 6) for n in (1, 2)],
        "note_events": [
            (n, 10 if n else 20, *[None] * 5, "well " * 200_000) for n in range(21)
        ],
    }
    database = RecordingDatabase()
    migrate_to_document_store(spark, write_source(tmp_path, tables), database)

    documents = [row.asDict(recursive=True) for row in database.collections["patients"]]
    assert {(d["patientId"], d.get("part")) for d in documents} == {
        (1, 1),
        (1, 2),
        (2, None),
        (None, None),
    }
    assert len({int(d["_id"]) for d in documents}) == len(documents) == 4
    assert max(len(bson.encode(d)) for d in documents) <= 2**24
    notes = [
        note
        for d in documents
        for admission in d["admissions"]
        for note in admission["notes"]
    ]
    assert sorted((n["noteId"], len(n["noteText"])) for n in notes) == [
        (n, 10**6) for n in range(21)
    ]
