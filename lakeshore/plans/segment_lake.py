"""A segment's data lake in three layers: received, processed, served.

``raw``        landing files as received: typed by the declared schema,
               with the landing file of every row; a file that landed
               twice counts once.
``processed``  activity with its landing time decoded and checked against
               the segment's rules (rejects go to ``quarantine`` with a
               reason), and one current record per member.
``serving``    the purchase report with buyer details and the best sellers
               of each product line, computed from the processed layer.

Each layer reads the files the previous one wrote, so a layer can be
rebuilt alone and a failure never leaves a half-computed lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import epoch_millis_to_timestamp, is_valid_rating
from lakeshore.plans.conform import first_failure
from lakeshore.plans.segments import build_best_sellers, build_product_buyers, current_members
from lakeshore.schemas import ACTIVITY, MEMBERS
from lakeshore.session import join_path
from lakeshore.sources.files import read_json_batches
from lakeshore.streaming.ingest import record_schema

# Kinds of activity the segment understands.
ACTIVITY_KINDS = ("vehicle", "movie", "music", "beer", "coffee", "food", "restaurant", "company", "device")


def activity_rules(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the first segment rule a row breaks, or NULL."""
    reason = first_failure(
        (~F.coalesce(F.col("kind").isin(*ACTIVITY_KINDS), F.lit(False)), "unknown_kind"),
        (F.col("rating").isNotNull() & ~is_valid_rating("rating"), "bad_rating"),
        (F.col("quantity").isNull() | (F.col("quantity") < 0), "bad_quantity"),
        (F.col("price") < 0, "bad_price"),
    )
    return df.withColumn("reason", reason)


def segment_lake_job(spark: SparkSession, activity_landing: str, members_landing: str, lake_root: str) -> DataFrame:
    """Builds all three layers below ``lake_root``; returns (layer, table, rows)."""
    paths = {
        ("raw", "activity"): join_path(lake_root, "raw", "activity"),
        ("raw", "members"): join_path(lake_root, "raw", "members"),
        ("processed", "activity"): join_path(lake_root, "processed", "activity"),
        ("quarantine", "activity"): join_path(lake_root, "quarantine", "activity"),
        ("processed", "members"): join_path(lake_root, "processed", "members"),
        ("serving", "product_buyers"): join_path(lake_root, "serving", "product_buyers"),
        ("serving", "best_sellers"): join_path(lake_root, "serving", "best_sellers"),
    }

    def write(df: DataFrame, key: tuple[str, str]) -> None:
        df.write.mode("overwrite").parquet(paths[key])

    # Received.
    write(read_json_batches(spark, activity_landing, record_schema(ACTIVITY)).distinct(), ("raw", "activity"))
    write(read_json_batches(spark, members_landing, record_schema(MEMBERS)).distinct(), ("raw", "members"))

    # Processed.
    checked = activity_rules(spark.read.parquet(paths[("raw", "activity")])).withColumn(
        "landed_at", epoch_millis_to_timestamp("dt_current_timestamp")
    )
    write(checked.filter(F.col("reason").isNull()).drop("reason"), ("processed", "activity"))
    write(checked.filter(F.col("reason").isNotNull()), ("quarantine", "activity"))
    write(current_members(spark.read.parquet(paths[("raw", "members")])), ("processed", "members"))

    # Served.
    activity = spark.read.parquet(paths[("processed", "activity")]).drop("landed_at")
    members = spark.read.parquet(paths[("processed", "members")])
    write(build_product_buyers(activity, members), ("serving", "product_buyers"))
    write(build_best_sellers(activity), ("serving", "best_sellers"))

    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table"), "rows"
        )
        for (layer, table), path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
