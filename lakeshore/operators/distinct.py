"""Approximate distinct counts from one sketch for each group.

A HyperLogLog sketch of 2^14 registers has a standard error below 1%, and
lists the values of a small group instead of estimating them. Sketches are
combined before the shuffle, so a group costs one sketch for each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG2_REGISTERS = 14


def approx_distinct_count(value: Column) -> Column:
    """Aggregate: about how many distinct non-null values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(LOG2_REGISTERS))).cast("double")


def approx_distinct(df: DataFrame, groups: Sequence[str], value: str | Column, name: str) -> DataFrame:
    """(groups..., name): about how many distinct non-null ``value`` each group has."""
    column = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*groups).agg(approx_distinct_count(column).alias(name))
