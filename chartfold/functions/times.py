"""Column expressions for dates and timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert naive timestamps to the session time
zone, which shifts values in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    split_part,
    substring_index,
    translate,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the driver's local time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def duration_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    return expr(_MICROSECOND) * duration_micros(duration)


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, treating the timestamp as UTC."""
    return micros_between(time_literal(_EPOCH), timestamp)


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the timestamp's period index from the Unix epoch; negative before the epoch."""
    micros = epoch_micros(timestamp)
    period_micros = lit(duration_micros(period))
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def floor_time(timestamp: Column, period: timedelta) -> Column:
    """Truncate the timestamp to the start of its period."""
    return timestamp - expr(_MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(duration_micros(period))
    )


def iso_date(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, preserving nulls."""
    return date.cast("string")


def iso_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``, preserving nulls."""
    return substring_index(iso_date(timestamp.cast("date")), "-", 2)


def iso_time(timestamp: Column) -> Column:
    """Format a naive timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff``, preserving nulls."""
    text = translate(timestamp.cast("string"), " ", "T")
    dot = lit(".")
    fraction = rpad(split_part(text, dot, lit(2)), 6, "0")
    return concat(split_part(text, dot, lit(1)), dot, fraction)


def in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Return whether the timestamp is in the half-open range ``[start, end)``."""
    return (timestamp >= time_literal(start)) & (timestamp < time_literal(end))


def is_within_max_delay(later: Column, max_delay: timedelta, earlier: Column) -> Column:
    """Return whether ``later - earlier`` is at most ``max_delay``; false if either is null."""
    return (micros_between(earlier, later) <= duration_micros(max_delay)).eqNullSafe(
        True
    )
