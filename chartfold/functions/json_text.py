"""Lossless JSON serialization. Spark's defaults drop null fields and microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from chartfold.functions.nested import map_leaves

LOSSLESS_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_UTC_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_EXTENDED_OPTIONS = {
    **LOSSLESS_OPTIONS,
    "timestampNTZFormat": _UTC_MILLIS_FORMAT,
    "timestampFormat": _UTC_MILLIS_FORMAT,
}


def to_json(value: Column) -> Column:
    """Serialize to compact JSON, preserving field order, nulls, empty arrays and microseconds."""
    return F.to_json(value, LOSSLESS_OPTIONS)


def to_extended_json(value: Column, data_type: DataType) -> Column:
    """Serialize to Extended JSON, with timestamps as millisecond UTC ``{"$date": ...}`` values."""
    return F.to_json(
        map_leaves(value, data_type, _wrap_extended_date), _EXTENDED_OPTIONS
    )


def _wrap_extended_date(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType | TimestampType):
        return when(value.isNotNull(), struct(value.alias("$date")))
    return value
