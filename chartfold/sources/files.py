"""Read and write source tables as columnar files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chartfold.workspace import map_concurrently

Tables = Mapping[str, DataFrame]

# The input to every job: a folder with one ``<table>.parquet`` file or folder per table, or
# DataFrames by table name, for instance from ``sources.csv`` or ``sources.jdbc``.
Source = str | Tables


def read_table(
    spark: SparkSession, source: Source, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a full table stored in any self-describing file format."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.format(file_format).load(f"{source}/{name}.{file_format}")


def read_tables(
    spark: SparkSession,
    source: Source,
    names: Iterable[str],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named tables, listing their files and inferring their schemas concurrently."""
    if isinstance(source, Mapping):
        return {name: source[name] for name in names}
    return map_concurrently(
        spark, names, lambda name: read_table(spark, source, name, file_format)
    )


def write_tables(
    spark: SparkSession, tables: Tables, folder: str
) -> dict[str, DataFrame]:
    """Write tables to a new folder that any job can use as its source, and read them back."""

    def write_table(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    return map_concurrently(spark, tables, write_table)
