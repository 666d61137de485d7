"""Tests for document size calculations and the optional split-document layout."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat

from chartfold.audits.sizes import document_size_audit, shard_ranges
from chartfold.functions.bson_size import array_bytes
from chartfold.operators.nesting import nest
from chartfold.plans import sql
from chartfold.plans.collection import as_json
from chartfold.plans.records import PATIENTS
from chartfold.plans.variants import SPLIT, split_documents
from chartfold.sinks.store import Store
from tests import bson
from tests.odd_rows import HOT_PATIENT
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    to_multiset,
    run_duckdb_query,
    settings,
)

SIZE_LIMIT = 300_000


@pytest.fixture(scope="module")
def packed(spark, odd_source) -> DataFrame:
    store = Store(spark)
    with settings(spark, CLUSTER_LIKE_CONF):
        split_documents(spark, odd_source, store.root, SIZE_LIMIT)
    return store.read(SPLIT)


def contents(documents: list[tuple]) -> Counter:
    """Count JSON elements with their ancestors. Split and unsplit documents give equal counts."""
    element_counts = Counter()

    def visit(element: dict, ancestors: tuple) -> None:
        arrays = {
            name: value for name, value in element.items() if isinstance(value, list)
        }
        scalar_fields = [
            item
            for item in element.items()
            if item[0] not in (*arrays, "part", "continued")
        ]
        if not element.get("continued"):
            element_counts[*ancestors, *scalar_fields] += 1
        for name, children in arrays.items():
            for child in children:
                visit(child, (*ancestors, *scalar_fields, name))

    for _, document in documents:
        visit(json.loads(document), ())
    return element_counts


def test_bson_array_size_includes_index_digits(spark):
    lengths = [0, 1, 9, 10, 11, 99, 100, 101, 1000, 12345]
    df = spark.createDataFrame([(n,) for n in lengths], "n LONG")
    sizes = to_multiset(df.select("n", array_bytes(col("n"), col("n"))))
    assert sizes == Counter((n, len(bson.encode([True] * n))) for n in lengths)


def test_size_audit_matches_encoded_bson_sizes(cluster, odd_tables):
    documents = [
        row.asDict(recursive=True) for row in nest(PATIENTS, odd_tables).collect()
    ]
    sizes = [
        (document["patientId"], len(bson.encode(document))) for document in documents
    ]
    expected = Counter((patient_id, size, size > 2**24) for patient_id, size in sizes)
    assert to_multiset(document_size_audit(cluster, odd_tables)) == expected


def test_size_audit_flags_oversized_documents(spark, odd_tables):
    notes_df = odd_tables["note_events"].withColumn(
        "note_text", repeat("note_text", 80)
    )
    audit_rows = to_multiset(
        document_size_audit(spark, {**odd_tables, "note_events": notes_df})
    )
    assert all(too_large == (size > 16_777_216) for _, size, too_large in audit_rows)
    assert HOT_PATIENT in {
        patient_id for patient_id, _, too_large in audit_rows if too_large
    }


def test_shard_ranges_partition_ids_by_cumulative_size(cluster, odd_tables):
    sizes = defaultdict(list)
    for patient_id, size, _ in document_size_audit(cluster, odd_tables).collect():
        sizes[patient_id].append(size)
    shards = defaultdict(list)
    cumulative_bytes = 0
    total_bytes = sum(map(sum, sizes.values()))
    for patient_id in sorted(sizes, key=lambda patient_id: patient_id or 0):
        shards[cumulative_bytes * 16 // total_bytes + 1] += [
            (patient_id, size) for size in sizes[patient_id]
        ]
        cumulative_bytes += sum(sizes[patient_id])

    expected = Counter()
    for shard, entries in shards.items():
        ids = [patient_id for patient_id, _ in entries if patient_id] or [None]
        expected[
            shard, ids[0], ids[-1], len(entries), sum(size for _, size in entries)
        ] = 1
    assert to_multiset(shard_ranges(cluster, odd_tables)) == expected


def test_parts_do_not_exceed_size_limit(packed):
    assert (
        max(len(bson.encode(row.asDict(recursive=True))) for row in packed.collect())
        <= SIZE_LIMIT
    )


def test_parts_are_numbered_sequentially_and_preserve_all_data(packed, odd_source):
    unsplit_documents = run_duckdb_query(odd_source, sql.WHOLE_DOCUMENTS).fetchall()
    assert contents(as_json(packed).collect()) == contents(unsplit_documents)

    parts = [row.asDict(recursive=True) for row in packed.collect()]
    assert any(
        admission["continued"] for part in parts for admission in part["admissions"]
    )

    part_numbers = defaultdict(set)
    for part in parts:
        part_numbers[part["patientId"]].add(part["part"])
        assert part["continued"] == (part["part"] > 1)
    assert all(
        numbers == set(range(1, len(numbers) + 1)) for numbers in part_numbers.values()
    )
    assert len(part_numbers[HOT_PATIENT]) > 1


def test_split_element_counts_sum_to_unsplit_totals(spark, sample_source):
    parts_df = split_documents(spark, sample_source, max_bytes=200_000)
    assert parts_df.filter("stored_bytes > 200000").isEmpty()
    assert not parts_df.filter("part > 1").isEmpty()
    count_columns = "admissions", "icu_stays", "notes", "diagnoses"
    totals_df = parts_df.groupBy("patientId").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    expected_sql = f"""{sql.nested_sql()} SELECT patientId, sum(COLUMNS(* EXCLUDE patientId))::BIGINT
        FROM (SELECT patientId, {sql.ELEMENT_COUNTS} FROM charts) GROUP BY patientId"""
    assert_matches_sql(totals_df, sample_source, expected_sql)


def test_split_schema_is_independent_of_data(spark, packed, empty_source, target):
    split_documents(spark, empty_source, target)
    assert Store(spark, target).read(SPLIT).schema == packed.schema
