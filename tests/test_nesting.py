import re
from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from chartfold.operators import nesting
from chartfold.operators.nesting import nest, project
from chartfold.operators.tree import Field, Node, SchemaError, conform_tables
from chartfold.operators.unnesting import unnest
from chartfold.plans import sql
from chartfold.plans.collection import as_json, load_patients
from chartfold.plans.records import DICTIONARY, ICU_STAYS, PATIENTS
from chartfold.sinks.store import Store
from chartfold.sources.files import read_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    write_source,
)

OPTIONAL_COLUMNS = {("patients", "date_of_birth")} | {
    ("icu_stays", field.column) for field in ICU_STAYS.fields
}


def make_node(name: str, *children: Node) -> Node:
    return Node(
        name, name, (Field("id", "id"),), link="parent", key="id", children=children
    )


# A four-level tree whose root has two children, each with children of its own.
BRANCHING_TREE = make_node(
    "a",
    make_node("b", make_node("c", make_node("d")), make_node("e")),
    make_node("f", make_node("g")),
)


def reference_nest_rows(node: Node, tables: dict, rows: list[tuple]) -> list[dict]:
    def nest_children(child: Node, parent_key: int | None) -> list[dict]:
        return reference_nest_rows(
            child, tables, [row for row in tables[child.name] if row[1] == parent_key]
        )

    return [
        {
            "id": key,
            **{child.name: nest_children(child, key) for child in node.children},
        }
        for key in sorted((row[0] for row in rows), key=lambda key: key or 0)
    ]


def test_documents_follow_nesting_rules(spark, tmp_path):
    def pad_rows(width: int, *partial_rows: tuple) -> list[tuple]:
        return [(*row, *[None] * (width - len(row))) for row in partial_rows]

    private_dob_row = (3, date(1901, 1, 1), True)
    tables = {
        "patients": pad_rows(
            5, (1, date(1980, 2, 29)), (2,), private_dob_row, private_dob_row, ()
        ),
        "admission": pad_rows(8, (11, 1), (10, 1), (30, 3), (40, None), (90, 9)),
        "icu_stays": pad_rows(8, (101, 10), (100, 10), (900, 90)),
        "note_events": pad_rows(
            8, (202, 10, 999), (200, 10, 100), (201, 10), (299, 77, 100)
        ),
        "diagnosis_icd": pad_rows(
            7, (301, 10), (300, 10), (302, 30), (302, 30), (390, 90)
        ),
    }
    source = read_tables(spark, write_source(tmp_path, tables), PATIENTS.tables)

    def extract_ids(admission) -> tuple:
        arrays = admission.icuStays, admission.notes, admission.diagnoses
        return admission.admissionId, *(
            [element[0] for element in array] for array in arrays
        )

    documents = nest(PATIENTS, source).orderBy("patientId").collect()
    assert [
        (d.patientId, d.dateOfBirth, list(map(extract_ids, d.admissions)))
        for d in documents
    ] == [
        (None, None, [(40, [], [], [])]),
        (
            1,
            "1980-02-29",
            [(10, [100, 101], [200, 201, 202], [300, 301]), (11, [], [], [])],
        ),
        (2, None, []),
        (3, "1901-01-01", [(30, [], [], [302, 302])]),
        (3, "1901-01-01", [(30, [], [], [302, 302])]),
    ]


KEYS = st.none() | st.integers(1, 3)
TREE_TABLES = st.fixed_dictionaries(
    {
        name: st.lists(st.tuples(KEYS, KEYS), min_size=3, max_size=6)
        for name in BRANCHING_TREE.tables
    }
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(TREE_TABLES)
def test_nest_matches_nested_loop_reference(spark, tables):
    dfs = {
        name: spark.createDataFrame(rows, "id LONG, parent INT")
        for name, rows in tables.items()
    }
    documents = nest(BRANCHING_TREE, dfs).collect()
    actual = sorted(
        (row.asDict(recursive=True) for row in documents), key=lambda d: d["id"] or 0
    )
    assert actual == reference_nest_rows(BRANCHING_TREE, tables, tables["a"])


def test_unnest_returns_reachable_rows(spark):
    tree = make_node("a", make_node("b", make_node("c")))
    rows = {
        "a": [(1, None)],
        "b": [(10, 1), (20, 2)],
        "c": [(100, 10), (100, 10), (200, 20)],
    }
    tables = {
        name: spark.createDataFrame(rows[name], "id LONG, parent LONG") for name in rows
    }
    assert to_multiset(
        unnest(tree, nest(tree, tables), "c").select("id", "parent")
    ) == {(100, 10): 2}


def test_output_is_independent_of_row_order_and_partitioning(
    spark, odd_source, odd_tables
):
    repartitioned_tables = {name: df.repartition(3) for name, df in odd_tables.items()}
    assert_matches_sql(
        as_json(nest(PATIENTS, repartitioned_tables)), odd_source, sql.WHOLE_DOCUMENTS
    )


def test_only_optional_columns_may_be_missing(spark, empty_source):
    for tree in (PATIENTS, DICTIONARY):
        tables = read_tables(spark, empty_source, tree.tables)
        for name, df in tables.items():
            for column in df.columns:
                drifted_tables = {**tables, name: df.drop(column)}
                if (name, column) in OPTIONAL_COLUMNS:
                    assert dict(
                        conform_tables(tree, drifted_tables)[name].dtypes
                    ) == dict(df.dtypes)
                else:
                    with pytest.raises(SchemaError, match=f"{name}.{column}"):
                        conform_tables(tree, drifted_tables)


def test_missing_optional_columns_are_null_and_unknown_columns_are_ignored(odd_tables):
    drifted_df = (
        odd_tables["patients"].drop("date_of_birth").withColumn("surplus", lit(1))
    )
    documents_df = project(PATIENTS, drifted_df)
    assert documents_df.columns == [field.name for field in PATIENTS.fields]
    assert set(to_multiset(documents_df.select("dateOfBirth"))) == {(None,)}


@pytest.mark.parametrize(
    ("table", "column", "kind", "message"),
    [
        (
            "note_events",
            "admission_id",
            "string",
            "cannot link note_events.admission_id",
        ),
        ("patients", "date_of_birth", "timestamp_ntz", "not date"),
    ],
)
def test_incompatible_types_are_rejected(odd_tables, table, column, kind, message):
    cast_df = odd_tables[table].withColumn(column, col(column).cast(kind))
    with pytest.raises(SchemaError, match=message):
        nest(PATIENTS, {**odd_tables, table: cast_df})


def test_unconstrained_column_types_are_preserved(odd_tables):
    notes_df = odd_tables["note_events"].withColumn(
        "has_error", col("has_error").cast("int")
    )
    documents_df = nest(PATIENTS, {**odd_tables, "note_events": notes_df})
    assert "noteTime:timestamp_ntz,hasError:int" in documents_df.schema.simpleString()


def test_invalid_trees_are_rejected():
    with pytest.raises(ValueError, match="used twice"):
        make_node("a", make_node("b", make_node("a")))
    with pytest.raises(ValueError, match="needs a key"):
        replace(BRANCHING_TREE, key=None)


def test_physical_plan_has_six_shuffles_and_scans_note_text_once(cluster, odd_tables):
    plan = get_physical_plan(nest(PATIENTS, odd_tables))
    # Admissions are partitioned by their own key, so a patient's admissions spread across all tasks.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(_key", plan))
        == plan.count("Exchange")
        == 6
    )
    assert len(re.findall("ReadSchema.*note_text", plan)) == 1
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_skew_and_large_notes_do_not_affect_schema_or_rows(
    spark, tmp_path, empty_source
):
    # Synthetic data: one patient has most of the admissions, and some notes are 5 MB.
    tables = {
        "patients": [(n, None, None, None, None) for n in range(300)],
        "admission": [(n, n if n < 300 else 1, *[None] * 6) for n in range(5000)],
        "note_events": [
            (n, n, *[None] * 5, "stable " * (1 if n % 900 else 720_000))
            for n in range(5000)
        ],
    }
    source = write_source(tmp_path, tables)
    documents_df = load_patients(spark, source).read("patients")
    assert (
        documents_df.schema
        == load_patients(spark, empty_source).read("patients").schema
    )
    assert assert_matches_sql(as_json(documents_df), source, sql.WHOLE_DOCUMENTS) == 300


@pytest.mark.parametrize(
    ("limit", "key"), [(2500, "admission_id 70"), (3500, "patient_id 7")]
)
def test_oversized_row_raises_with_key_and_is_not_published(
    spark, tmp_path, target, monkeypatch, limit, key
):
    monkeypatch.setattr(nesting, "MAX_ROW_BYTES", limit)
    admission_ids = [70, 70, 70, 71, *[None] * 9, *[99] * 9]
    tables = {
        "patients": [(7, None, None, None, None)],
        "admission": [(n, 7, *[None] * 6) for n in (70, 71)],
        "note_events": [
            (n, admission_id, *[None] * 5, "x" * 1000)
            for n, admission_id in enumerate(admission_ids)
        ],
    }
    with pytest.raises(Exception, match=f"{key} in .* is too large for one row"):
        load_patients(spark, write_source(tmp_path, tables), target)
    assert Store(spark, target).latest_version() == 0


@pytest.mark.parametrize(
    "key", ["string(id)", "date_add(DATE '2020-01-01', int(id))", "id"]
)
def test_null_join_key_of_any_type_does_not_match_zero(spark, key):
    df = spark.createDataFrame([(0,), (None,)], "id LONG").selectExpr(
        f"{key} AS id", f"{key} AS parent"
    )
    documents = nest(make_node("a", make_node("b")), {"a": df, "b": df}).collect()
    assert [document.b for document in documents] == [
        [(document.id,)] for document in documents
    ]
