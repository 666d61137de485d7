"""Read and write source tables as CSV extracts: one folder of UTF-8 files with headers per table.

The dialect is RFC 4180 with LF between records. Null is an empty field and an empty string is
``""``, so no value is reserved: ``NULL`` and ``\\N`` are ordinary text. Quoted fields may contain
line breaks, so each file is read by a single task; split large tables into multiple files.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chartfold.sources.files import Tables
from chartfold.workspace import map_concurrently

_DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # With an auto-detected line separator, the parser would rewrite CRLF inside quoted fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def write_csv_tables(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Write each table to ``<folder>/<table>``, which must not exist yet."""

    def write_table(name: str) -> None:
        tables[name].write.options(**_DIALECT_OPTIONS, **_WRITE_OPTIONS).csv(
            f"{folder}/{name}"
        )

    map_concurrently(spark, tables, write_table)


def read_csv_tables(
    spark: SparkSession, folder: str, schemas: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read extracts with explicit schemas. A header mismatch or malformed record fails the scan."""
    # The parser converts empty fields to the null marker, then every marker to null. The default
    # marker, an empty string, would also turn "" into null, so use one that occurs in no file.
    options = {
        **_DIALECT_OPTIONS,
        **_STRICT_READ_OPTIONS,
        "nullValue": uuid.uuid4().hex,
    }
    return {
        name: spark.read.schema(schema).options(**options).csv(f"{folder}/{name}")
        for name, schema in schemas.items()
    }
