"""An append-only Parquet table partitioned by a single column."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartfold.filesystem import FileSystem
from chartfold.sinks.buckets import null_safe_isin


@dataclass(frozen=True)
class PartitionedTable:
    spark: SparkSession
    folder: str
    schema: StructType | str
    column: str

    def append(self, rows: DataFrame) -> None:
        """Append rows, rebalancing to limit small files and split skewed partitions across tasks."""
        rebalanced = rows.hint("rebalance", self.column)
        rebalanced.write.mode("append").partitionBy(self.column).parquet(self.folder)

    def read(self) -> DataFrame:
        """Read the whole table. Returns an empty DataFrame before the first append."""
        paths = (
            [self.folder]
            if FileSystem(self.spark, self.folder).exists(self.folder)
            else []
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose partition values appear in ``rows``."""
        partition_values = {
            value for (value,) in rows.select(self.column).distinct().collect()
        }
        return self.read().filter(null_safe_isin(self.column, partition_values))
