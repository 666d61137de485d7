"""Reconcile a stored collection with its source tables by comparing row values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from chartfold.operators.duplicates import with_fingerprints
from chartfold.operators.keys import union_all
from chartfold.operators.tree import conform_tables
from chartfold.plans.collection import ensure_patients, read_stored_rows
from chartfold.plans.records import PATIENTS
from chartfold.sources.files import Source, read_tables


def reconcile_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compare stored documents with the source and count missing and surplus rows per table.

    Documents are flattened back into source rows and compared with duplicates preserved.
    ``missing_rows`` counts occurrences found only in the source, such as orphans. ``surplus_rows``
    counts those found only in the documents, such as the children of duplicate parents. A row
    with a corrupted value counts once in each. If ``target`` has no collection, it is loaded first.
    """
    tables = conform_tables(PATIENTS, read_tables(spark, source, PATIENTS.tables))
    snapshot = ensure_patients(spark, tables, target)
    return union_all(
        _reconcile_table(
            node.table, tables[node.table], read_stored_rows(snapshot, node.name)
        )
        for node in PATIENTS.walk()
    )


def _reconcile_table(table: str, source: DataFrame, stored: DataFrame) -> DataFrame:
    columns = stored.columns
    is_stored = col("_is_stored")
    combined = union_all(
        with_fingerprints(df.select(*columns)).withColumn(
            "_is_stored", lit(df is stored)
        )
        for df in (source, stored)
    )
    row_counts = combined.groupBy(*columns).agg(
        count_if(~is_stored).alias("_source"), count_if(is_stored).alias("_stored")
    )
    return row_counts.select(
        lit(table).alias("source_table"),
        expr("coalesce(sum(_source), 0) AS source_rows"),
        expr("coalesce(sum(_stored), 0) AS stored_rows"),
        expr("coalesce(sum(greatest(_source - _stored, 0)), 0) AS missing_rows"),
        expr("coalesce(sum(greatest(_stored - _source, 0)), 0) AS surplus_rows"),
    )
