"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a group's distinct values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, _REGISTER_BITS)
