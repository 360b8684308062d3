"""Loads of the warehouse models into files and catalog tables.

Each load replaces what an earlier run stored, so reruns never double rows,
and reports the row count read back through the catalog.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.relational import row_count
from lakeshore.plans.warehouse import (
    CURRENT_ENTITIES_SQL,
    TOP_STORES_SQL,
    build_dim_business,
    build_dim_users,
    build_fact_reviews,
    gold_reviews,
    rank_stores,
)
from lakeshore.schemas import (
    BUSINESSES,
    DIM_BUSINESS,
    DIM_BUSINESS_WIDTH,
    DIM_USERS,
    DIM_USERS_WIDTH,
    FACT_REVIEWS,
    FACT_REVIEWS_WIDTH,
    GOLD_REVIEWS,
    REVIEWERS,
    REVIEWS,
)
from lakeshore.session import fresh_dir, join_path
from lakeshore.sinks import catalog
from lakeshore.sources import raw

STAR_SCHEMA_LOAD_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT 'dm_users' AS "table", count(*) AS rows FROM dim_users
UNION ALL SELECT 'dm_business', count(*) FROM dim_business
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
"""

GOLD_REVIEWS_LOAD_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT 'ds_gold_reviews_full' AS "table", count(*) AS rows FROM gold_reviews
"""

GOLD_ORC_LOAD_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT 'ds_gold_reviews_full_orc' AS "table", count(*) AS rows FROM gold_reviews
"""


def _widths(schema, width: int) -> dict[str, int]:
    return {f.name: width for f in schema.fields if f.dataType.simpleString() == "string"}


STAR_TABLES = (
    ("dm_users", DIM_USERS, DIM_USERS_WIDTH),
    ("dm_business", DIM_BUSINESS, DIM_BUSINESS_WIDTH),
    ("fact_reviews", FACT_REVIEWS, FACT_REVIEWS_WIDTH),
)


def star_schema_load_job(
    spark: SparkSession,
    reviewers_path: str,
    businesses_path: str,
    reviews_path: str,
    warehouse_path: str,
    database: str = "star",
) -> DataFrame:
    """Drops, recreates and loads dm_users, dm_business and fact_reviews.

    Types and string widths are declared in the table DDL; a value longer
    than its column fails the load. Returns (table, rows) per table.
    """
    reviewers = spark.read.schema(REVIEWERS).parquet(reviewers_path)
    businesses = spark.read.schema(BUSINESSES).parquet(businesses_path)
    reviews = spark.read.schema(REVIEWS).parquet(reviews_path)
    frames = {
        "dm_users": build_dim_users(reviewers),
        "dm_business": build_dim_business(businesses),
        "fact_reviews": build_fact_reviews(reviews),
    }
    catalog.ensure_namespace(spark, database, join_path(warehouse_path, f"{database}.db"))
    counts = []
    for name, schema, width in STAR_TABLES:
        qualified = f"{database}.{name}"
        catalog.declare_external_table(
            spark, qualified, join_path(warehouse_path, name), schema, "parquet", _widths(schema, width)
        )
        catalog.overwrite_into(frames[name], qualified, schema)
        counts.append(catalog.count_through(spark, qualified))
    return reduce(DataFrame.unionByName, counts)


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the star schema as catalog tables; row count per table."""
    out = fresh_dir(spark, "star-schema")
    database = f"star_{uuid.uuid4().hex[:10]}"
    return star_schema_load_job(
        spark,
        raw.table_path(root, "reviewers"),
        raw.table_path(root, "businesses"),
        raw.table_path(root, "reviews"),
        out,
        database,
    )


def publish_gold_files(gold: DataFrame, path: str) -> None:
    """Replaces the gold Parquet files at ``path``.

    Rows are sorted within each file by tier and store (no extra shuffle),
    so row-group statistics let a reader filtering on ``user_importance``
    skip the row groups of other tiers.
    """
    (
        gold.select(*GOLD_REVIEWS.fieldNames())
        .sortWithinPartitions("user_importance", "store_name", "store_city")
        .write.mode("overwrite")
        .parquet(path)
    )


def gold_reviews_load_job(
    spark: SparkSession,
    gold: DataFrame,
    path: str,
    table: str = "ds_gold_reviews_full",
    namespace: str = "curated",
    namespace_location: str | None = None,
) -> DataFrame:
    """Publishes gold files and declares a typed external table over them."""
    publish_gold_files(gold, path)
    catalog.ensure_namespace(spark, namespace, namespace_location)
    qualified = f"{namespace}.{table}"
    catalog.declare_external_table(spark, qualified, path, GOLD_REVIEWS, "parquet")
    return catalog.count_through(spark, qualified)


def gold_reviews_load(spark: SparkSession, root: str) -> DataFrame:
    """Gold files published and counted through their catalog table."""
    out = fresh_dir(spark, "gold-load")
    namespace = f"curated_{uuid.uuid4().hex[:10]}"
    return gold_reviews_load_job(
        spark,
        gold_reviews(spark, root),
        join_path(out, "ds_gold_reviews_full"),
        namespace=namespace,
        namespace_location=join_path(out, f"{namespace}.db"),
    )


TOP_STORES_STORED_SQL = f"""
SELECT format, store_name, store_city, q FROM ({TOP_STORES_SQL}) CROSS JOIN (VALUES ('parquet'), ('orc')) AS f(format)
"""


def top_stores_stored_job(spark: SparkSession, gold: DataFrame, path: str) -> DataFrame:
    """Stores the gold rows below ``path`` as Parquet and as ORC files, replacing
    earlier ones, and ranks the stores from each."""
    publish_gold_files(gold, join_path(path, "parquet"))
    stored = spark.read.schema(GOLD_REVIEWS).parquet(join_path(path, "parquet"))
    stored.write.mode("overwrite").orc(join_path(path, "orc"))
    ranked = [
        rank_stores(spark.read.schema(GOLD_REVIEWS).format(name).load(join_path(path, name))).select(
            F.lit(name).alias("format"), "store_name", "store_city", "q"
        )
        for name in ("parquet", "orc")
    ]
    return ranked[0].unionByName(ranked[1])


def top_stores_stored(spark: SparkSession, root: str) -> DataFrame:
    """The ten stores rockstar reviewers review most, from stored Parquet and ORC files."""
    return top_stores_stored_job(spark, gold_reviews(spark, root), fresh_dir(spark, "gold-stored"))


def gold_orc_load_job(
    spark: SparkSession,
    gold_files: str,
    warehouse_path: str,
    table: str = "ds_gold_reviews_full_orc",
    database: str = "gold",
) -> DataFrame:
    """Creates a managed ORC gold table, loads the gold files into it (they
    stay where they are) and computes statistics for all columns."""
    catalog.ensure_namespace(spark, database, warehouse_path)
    qualified = f"{database}.{table}"
    catalog.declare_managed_table(spark, qualified, GOLD_REVIEWS, "orc")
    gold = spark.read.schema(GOLD_REVIEWS).parquet(gold_files)
    catalog.overwrite_into(gold, qualified, GOLD_REVIEWS)
    catalog.compute_column_statistics(spark, qualified)
    return catalog.count_through(spark, qualified)


def gold_orc_load(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows loaded into a managed ORC table; row count through the table."""
    out = fresh_dir(spark, "gold-orc")
    files = join_path(out, "gold_parquet")
    publish_gold_files(gold_reviews(spark, root), files)
    database = f"gold_{uuid.uuid4().hex[:10]}"
    return gold_orc_load_job(spark, files, join_path(out, f"{database}.db"), database=database)


def gold_row_count(spark: SparkSession, root: str) -> DataFrame:
    """COUNT(*) of the gold table read in place from its published files."""
    path = join_path(fresh_dir(spark, "gold-count"), "ds_gold_reviews_full")
    publish_gold_files(gold_reviews(spark, root), path)
    return row_count(spark.read.schema(GOLD_REVIEWS).parquet(path), "q")
