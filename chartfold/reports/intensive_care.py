"""Reports on ICU utilization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    nullif,
    sequence,
    trim,
    upper,
    when,
)

from chartfold.functions.times import is_within_max_delay
from chartfold.operators.intervals import with_next_start
from chartfold.operators.ordering import OrderedGroups, following, preceding
from chartfold.sources.files import Source, read_table

# An ICU stay counts toward occupancy if it has a ward and a positive duration.
IS_VALID_WARD_STAY = "first_wardid IS NOT NULL AND icu_in_time < icu_out_time"


def icu_daily_census(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ward's arrivals, midnight census and peak occupancy on every occupied day.

    Occupancy changes only when a stay begins or ends, so a running sum yields intervals of constant
    occupancy. These intervals, rather than individual stays, are exploded into the days they span.
    """
    stays = read_table(spark, source, "icu_stays").filter(IS_VALID_WARD_STAY)
    stays = stays.select(
        "icu_stay_id", "first_wardid", "icu_in_time", "icu_out_time"
    ).distinct()
    events = stays.selectExpr(
        "first_wardid AS ward_id",
        "stack(2, icu_in_time, 1, icu_out_time, -1) AS (since, change)",
    )
    net_changes = events.groupBy("ward_id", "since").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("arrivals")
    )
    occupancy_intervals = (
        OrderedGroups.of(net_changes, ["ward_id"], ["since"])
        .with_running(
            before=preceding(F.sum, "change"), until=following(F.min, "since")
        )
        .rows.withColumn("present", col("before") + col("change"))
        .filter("present > 0")
    )
    day = col("census_date")
    first_day = col("since").cast("date")
    last_day = (col("until") - expr("INTERVAL 1 MICROSECOND")).cast("date")
    covers_midnight = col("since") <= day.cast("timestamp_ntz")
    return (
        occupancy_intervals.withColumn(
            "census_date", explode(sequence(first_day, last_day))
        )
        .groupBy("ward_id", "census_date")
        .agg(
            F.sum(when(day == first_day, col("arrivals")).otherwise(0)).alias(
                "arrivals"
            ),
            F.max(when(covers_midnight, col("present")).otherwise(0)).alias(
                "at_midnight"
            ),
            F.max("present").alias("peak"),
        )
    )


def icu_unit_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count stays and 48-hour ICU readmissions by first and last care unit.

    ``share`` is the fraction of all stays with the same first unit. A stay counts toward
    ``returns_48h`` if another stay of the same admission begins up to 48 hours after it ended.
    """
    icu_stays = read_table(spark, source, "icu_stays")
    stays = icu_stays.distinct().select(
        "admission_id",
        "icu_stay_id",
        "icu_out_time",
        _normalize_care_unit("first_careunit").alias("first_unit"),
        _normalize_care_unit("last_careunit").alias("last_unit"),
    )
    stays = with_next_start(
        stays,
        icu_stays,
        key="admission_id",
        identity="icu_stay_id",
        start="icu_in_time",
        end="icu_out_time",
        name="next_in_time",
    )
    is_readmitted = is_within_max_delay(
        col("next_in_time"), timedelta(hours=48), col("icu_out_time")
    )
    transfers = stays.groupBy("first_unit", "last_unit").agg(
        count("*").alias("stays"), count_if(is_readmitted).alias("returns_48h")
    )
    share = expr("stays / sum(stays) OVER (PARTITION BY first_unit)").alias("share")
    return transfers.select("first_unit", "last_unit", "stays", share, "returns_48h")


def _normalize_care_unit(column: str) -> Column:
    return coalesce(nullif(upper(trim(column)), lit("")), lit("UNKNOWN"))
