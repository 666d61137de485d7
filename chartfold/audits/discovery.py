"""Infer foreign key relationships from the data in a source that has no declared constraints."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from chartfold.functions.text import fingerprint
from chartfold.operators.keys import union_all
from chartfold.plans.records import SOURCE_TABLES
from chartfold.sources.files import Source, read_tables
from chartfold.workspace import materialize

_CELL_ARRAY_TYPE = "array<struct<column: int, is_text: boolean, value: binary>>"


def discover_links(
    spark: SparkSession,
    source: Source,
    among: Sequence[str] = SOURCE_TABLES,
    share: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Find likely foreign key relationships between the tables listed in ``among``.

    ``share`` is the minimum fraction of child values that must occur in the parent column, and
    also the minimum distinct ratio of the parent column. Integers are compared regardless of
    width, and strings must match exactly. Nulls and column names are ignored. All candidate pairs
    are evaluated in a single scan of each table.
    """
    tables = read_tables(spark, source, among)
    candidate_columns = [
        (table, field)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]

    def unpivot_table(table: str) -> DataFrame:
        cell_structs = (
            _build_cell_struct(index, field)
            for index, (table_name, field) in enumerate(candidate_columns)
            if table_name == table
        )
        return (
            tables[table]
            .select(inline(array(*cell_structs).cast(_CELL_ARRAY_TYPE)))
            .filter("value IS NOT NULL")
        )

    value_counts = (
        union_all(map(unpivot_table, tables))
        .groupBy("is_text", "value", "column")
        .count()
    )
    # Each collected list has at most one entry per column, however many rows contain the value.
    columns_by_value = value_counts.groupBy("is_text", "value").agg(
        collect_list(struct("column", "count")).alias("holders")
    )
    column_pairs = columns_by_value.select("holders", inline("holders")).select(
        col("column").alias("child"), "count", explode("holders.column").alias("parent")
    )
    overlaps = materialize(
        column_pairs.groupBy("child", "parent").agg(
            F.sum("count").alias("matched_rows"), count("*").alias("keys")
        )
    )
    column_totals = overlaps.filter("child = parent")
    column_names = array(
        *(array(lit(table), lit(field.name)) for table, field in candidate_columns)
    )
    column_names = column_names.cast("array<array<string>>")

    def meets_threshold(count_column: str, total_column: str) -> Column:
        return (
            col(count_column) * share.denominator >= col(total_column) * share.numerator
        )

    return (
        overlaps.join(
            column_totals.selectExpr("child", "matched_rows AS child_rows"), "child"
        )
        .join(
            column_totals.selectExpr(
                "parent", "matched_rows AS parent_rows", "keys AS parent_keys"
            ),
            "parent",
        )
        .filter(
            meets_threshold("matched_rows", "child_rows")
            & meets_threshold("parent_keys", "parent_rows")
        )
        .select(
            *(
                column_names[col(side)][index].alias(f"{side}_{suffix}")
                for side in ("child", "parent")
                for index, suffix in enumerate(("table", "column"))
            ),
            *("child_rows", "matched_rows", "parent_rows", "parent_keys"),
        )
        .filter("child_table != parent_table")
    )


def _build_cell_struct(column_index: int, field: StructField) -> Column:
    value = fingerprint(col(f"`{field.name}`").cast("string"))
    return struct(lit(column_index), lit(isinstance(field.dataType, StringType)), value)
