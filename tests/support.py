"""Test helpers for writing small source tables and comparing results."""

import math
import random
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chartfold.plans.records import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "customer": "c_custkey BIGINT, c_name STRING",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderdate TIMESTAMP_NTZ"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_linenumber INT, l_partkey BIGINT, l_suppkey BIGINT, "
        "l_returnflag STRING, l_shipdate TIMESTAMP_NTZ"
    ),
}

# Force small tables onto large-table query plans, and use a non-UTC zone to expose time zone bugs.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in ALL_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write one Parquet file per source table. Tables missing from ``tables`` are written empty."""
    for name in ALL_SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def make_long_note_tables(
    ids: range = range(1000, 1400)
) -> tuple[dict[str, list[tuple]], int]:
    """Return tables with one admission and one long note per patient, and the total note bytes.

    The note text is synthetic and random so that shuffle compression cannot shrink it.
    """
    texts = [random.Random(n).randbytes(5000).hex() for n in ids]
    tables = {
        "patients": [(n, *[None] * 4) for n in ids],
        "admission": [(n, n, *[None] * 6) for n in ids],
        "note_events": [(n, n, *[None] * 5, text) for n, text in zip(ids, texts)],
    }
    return tables, sum(map(len, texts))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList([], False, False, no_quantiles, [])
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
    return sum(stage.shuffleWriteBytes() for stage in new_stages)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb_query(source: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with the source tables registered as views."""
    connection = duckdb.connect()
    for name in ALL_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection.execute(sql)


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame with a flat schema into a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> int:
    """Assert that schema and rows match DuckDB, ignoring row order, and return the row count."""
    expected = run_duckdb_query(source, sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert result.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]

    def drop_floats(row: tuple) -> tuple:
        return tuple(value for value in row if not isinstance(value, float))

    actual_rows = [tuple(row) for row in result.collect()]
    expected_rows = expected.fetchall()
    actual_counts = Counter(map(drop_floats, actual_rows))
    expected_counts = Counter(map(drop_floats, expected_rows))
    extra = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not extra and not missing
    ), f"surplus {extra!r:.1000}\nmissing {missing!r:.1000}"

    expected_by_key = {drop_floats(row): row for row in expected_rows}
    for row in actual_rows:
        for value, expected_value in zip(
            row, expected_by_key[drop_floats(row)], strict=True
        ):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9
            ), row
    return len(actual_rows)
