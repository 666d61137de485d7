"""Compute the encoded size of values in BSON, the storage format of a document database."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    octet_length,
    repeat,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MAX_DOCUMENT_BYTES = 16 * 1024 * 1024

# Objects, arrays, strings and binaries have a 4-byte length and one terminator or subtype byte.
DOCUMENT_OVERHEAD_BYTES = 5
# Each entry has a type byte and a null terminator after its name.
_ENTRY_OVERHEAD_BYTES = 2
_FIXED_BYTES = {
    NullType: 0,
    BooleanType: 1,
    ByteType: 4,
    ShortType: 4,
    IntegerType: 4,
    FloatType: 8,
    DoubleType: 8,
    DateType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
    DecimalType: 16,
}


def value_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size of a scalar or nested value, excluding entry overhead, or 0 for null."""
    return (
        when(value.isNull(), 0)
        .otherwise(_non_null_value_bytes(value, data_type))
        .cast("long")
    )


def entry_overhead_bytes(name: str) -> int:
    """Return the size of an object entry, excluding its value."""
    return _ENTRY_OVERHEAD_BYTES + len(name.encode())


def array_bytes(length: Column, total_item_bytes: Column) -> Column:
    """Compute the size of an array from its length and the total size of its items.

    BSON keys each item by its decimal index. If every index had as many digits as ``length``, the
    keys would take ``length * digits`` bytes. But 10 indexes have fewer than two digits, 100 have
    fewer than three, and so on, so an overcount of 11...10 bytes is subtracted.
    """
    digits = F.length(length.cast("string"))
    overcount = repeat(lit("1"), digits).cast("long") - 1
    return (
        DOCUMENT_OVERHEAD_BYTES
        + length * (digits + _ENTRY_OVERHEAD_BYTES)
        - overcount
        + total_item_bytes
    )


def _non_null_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        overhead = lit(
            DOCUMENT_OVERHEAD_BYTES
            + sum(entry_overhead_bytes(name) for name in data_type.names)
        )
        return sum(
            (value_bytes(value[f.name], f.dataType) for f in data_type), overhead
        )
    if isinstance(data_type, ArrayType):
        item_sizes = transform(
            value, lambda item: value_bytes(item, data_type.elementType)
        )
        total_item_bytes = aggregate(
            item_sizes, lit(0).cast("long"), lambda acc, x: acc + x
        )
        return array_bytes(size(value).cast("long"), total_item_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return octet_length(value) + DOCUMENT_OVERHEAD_BYTES
    if isinstance(data_type, LongType):
        return when(value.between(-(2**31), 2**31 - 1), 4).otherwise(8)
    if type(data_type) not in _FIXED_BYTES:
        raise TypeError(f"no BSON size is known for {data_type.simpleString()}")
    return lit(_FIXED_BYTES[type(data_type)])
