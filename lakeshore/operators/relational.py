"""Projections, predicates and counts used by the lake jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six business columns the curated zone keeps.
BUSINESS_COLUMNS = ("business_id", "name", "city", "state", "stars", "review_count")


def project_business(business: DataFrame) -> DataFrame:
    """Keeps the six curated business columns; rows are not de-duplicated."""
    return business.select(*BUSINESS_COLUMNS)


def project_renamed(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Selects and renames: ``{new_name: source column or expression}``, in order."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()])


def filter_importance(df: DataFrame, column: str = "user_importance", tier: str = "rockstar") -> DataFrame:
    """Exact, case-sensitive tier match; NULL never matches."""
    return df.filter(F.col(column) == F.lit(tier))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "q") -> DataFrame:
    """COUNT(*) per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "q") -> DataFrame:
    """Global COUNT(*): one row, 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def first_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in an explicit order; DataFrames have no file order."""
    return df.orderBy(*order_by).limit(n)


def sql_over_views(spark, sql: str, **frames: DataFrame) -> DataFrame:
    """Names DataFrames as session views and runs ``sql`` over them.

    The views are plain names for the DataFrames' plans, so the SQL is
    optimized together with them (pushdown and pruning reach the scans).
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
