"""Column profiling and order statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StringType, StructField

from chartfold.functions.text import fingerprint
from chartfold.operators.ordering import OrderedGroups, following, preceding


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column, in one scan and without shuffling long strings."""
    return df.agg(array(*map(_profile_column, df.schema)).alias("all")).select(
        inline("all")
    )


def _profile_column(field: StructField) -> Column:
    value = col(field.name)
    blank_count = lit(None)
    max_bytes = lit(None)
    distinct_key = value
    if isinstance(field.dataType, StringType):
        distinct_key = fingerprint(value)
        blank_count = count_if(btrim(value, lit(" \t\r\n")) == "")
        max_bytes = F.max(octet_length(value))
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_null"),
        count_distinct(distinct_key).alias("n_distinct"),
        blank_count.cast("long").alias("n_blank"),
        max_bytes.cast("long").alias("max_bytes"),
    )


def exact_medians(
    histogram: DataFrame, key_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from a histogram of its distinct values.

    Spark's ``median`` collects all values of a group in one task. This uses running counts instead
    to find the middle values: those with at most half of the group on either side.
    """
    groups = OrderedGroups.of(histogram, key_cols, [value_col]).with_running(
        _below=preceding(F.sum, count_col), _above=following(F.sum, count_col)
    )
    middle_values = groups.rows.filter(
        F.abs(col("_below") - col("_above")) <= col(count_col)
    )
    return middle_values.groupBy(*key_cols).agg(avg(value_col).alias("median"))
