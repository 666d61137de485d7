"""Profile the source tables: column statistics, duplicate keys, fan-out and hot keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline, lit, struct

from chartfold.operators.duplicates import summarize_duplicates
from chartfold.operators.keys import null_safe_join, union_all
from chartfold.operators.statistics import profile_columns
from chartfold.operators.tree import Node
from chartfold.plans.records import PATIENTS, SOURCE_TABLES
from chartfold.sources.files import Source, read_tables

# Columns that jobs use as grouping, nesting or lookup keys.
_MONITORED_KEYS = {
    "admission": ["patient_id"],
    "note_events": ["admission_id", "author"],
    "diagnosis_icd": ["admission_id", "icd_code"],
}
# A frequent-items sketch of this size has a count error below 0.05% of the total rows.
_MAX_TRACKED_VALUES = 10_000


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every source column: row, null, distinct and blank counts, and maximum string size.

    All counts are exact. A string is blank if it contains only spaces, tabs and line breaks.
    ``n_blank`` and ``max_bytes`` are null for non-string columns.
    """
    return union_all(
        profile_columns(df).select(lit(table).alias("source_table"), "*")
        for table, df in read_tables(spark, source, SOURCE_TABLES).items()
    )


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting rows.

    These ids would multiply documents in a migration. If ``variants`` is 1, the id's ``n`` rows
    are identical. Otherwise ``differing_columns`` lists the columns that conflict. Null ids form
    one group.
    """
    tables = read_tables(spark, source, PATIENTS.tables)
    return union_all(
        summarize_duplicates(tables[node.table], node.id_column)
        .withColumnRenamed(node.id_column, "record_id")
        .select(lit(node.table).alias("source_table"), "*")
        for node in PATIENTS.walk()
    )


def link_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of the number of child rows per parent for each embedded array.

    Use it to decide what can be embedded safely. ``cumulative_share`` is the fraction of parents
    with at most that array length. Duplicate and orphaned parents are included.
    """
    tables = read_tables(spark, source, PATIENTS.tables)

    def compute_array_lengths(parent: Node, child: Node) -> DataFrame:
        parent_counts = (
            tables[parent.table].groupBy(parent.key).count().toDF("key", "parents")
        )
        child_counts = (
            tables[child.table].groupBy(child.link).count().toDF("key", "length")
        )
        return null_safe_join(parent_counts, child_counts, ["key"], "left").select(
            lit(child.name).alias("array_name"),
            coalesce("length", lit(0)).alias("array_length"),
            "parents",
        )

    histogram = (
        union_all(
            compute_array_lengths(parent, child)
            for parent in PATIENTS.walk()
            for child in parent.children
        )
        .groupBy("array_name", "array_length")
        .agg(F.sum("parents").alias("parents"))
    )
    # n child rows yield at most sqrt(2n) + 1 distinct lengths, so window partitions stay small.
    window = Window.partitionBy("array_name")
    share = F.sum("parents").over(window.orderBy("array_length")) / F.sum(
        "parents"
    ).over(window)
    return histogram.withColumn("cumulative_share", share)


def approx_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.0075
) -> DataFrame:
    """Find hot keys estimated to account for at least ``min_share`` of a table's rows.

    Each table is scanned once to build fixed-size sketches, and only the sketches are shuffled.
    """

    def estimate_top_keys(table: str, df: DataFrame) -> DataFrame:
        sketches = [
            struct(
                lit(f"{table}.{key}").alias("key_name"),
                expr(
                    f"approx_top_k({key}, {int(2 / min_share)}, {_MAX_TRACKED_VALUES})"
                )
                .cast("array<struct<key_value: string, est_rows: bigint>>")
                .alias("top"),
            )
            for key in _MONITORED_KEYS[table]
        ]
        return (
            df.agg(array(*sketches).alias("sketches"), count("*").alias("total_rows"))
            .select(inline("sketches"), "total_rows")
            .select("key_name", inline("top"), "total_rows")
        )

    tables = read_tables(spark, source, _MONITORED_KEYS)
    top_keys = union_all(estimate_top_keys(*item) for item in tables.items())
    return top_keys.filter(col("est_rows") >= col("total_rows") * min_share)
