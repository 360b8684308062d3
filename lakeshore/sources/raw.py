"""The raw lake tables, one Parquet dataset per table below a root folder.

Each table is read with its declared schema, so Catalyst prunes columns and
pushes filters into the Parquet scan for whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.schemas import RAW_TABLES
from lakeshore.session import join_path


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads raw table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def reviewers(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "reviewers")


def businesses(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "businesses")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "reviews")


def members(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "members")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "movies")


def keywords(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "keywords")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "ratings")


def desserts(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "desserts")


def subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "subscriptions")


def activity(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "activity")
