"""Bounded-size sketches that can be merged without the source rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Build a HyperLogLog sketch of a column. Values are hashed first so empty strings count."""
    return F.hll_sketch_agg(F.xxhash64(value), _HLL_LG_CONFIG_K)
