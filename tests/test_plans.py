"""Physical plans have the shape that scales: pruned, pushed down, combined early."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.ranking import top_k_per_group
from lakeshore.operators.versions import latest_by_key
from lakeshore.plans import catalogue, neighbours, warehouse
from lakeshore.plans.loads import publish_gold_files
from lakeshore.plans.same_stores import similar_spellings
from lakeshore.schemas import GOLD_REVIEWS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_over_gold_files_reads_three_columns_and_pushes_the_tier(spark, root, tmp_path):
    path = str(tmp_path / "gold")
    publish_gold_files(warehouse.gold_reviews(spark, root), path)
    gold = spark.read.schema(GOLD_REVIEWS).parquet(path)
    plan = plan_of(warehouse.rank_stores(gold))
    assert "ReadSchema: struct<store_name:string,store_city:string,user_importance:string>" in plan
    assert "EqualTo(user_importance,rockstar)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_star_ranking_aggregates_before_the_name_join(spark, root):
    plan = plan_of(warehouse.top_stores_star(spark, root))
    # Reviews are counted per business before any join by name.
    assert plan.count("partial_count") >= 2
    assert "TakeOrderedAndProject" in plan


def test_stores_filed_by_cell_are_shuffled_not_broadcast(spark, root):
    plan = plan_of(neighbours.nearby_competitors(spark, root))
    # Each store is filed many times, which the size estimate of a broadcast misses.
    assert "SortMergeJoin [trade#" in plan


def test_spellings_filed_by_key_are_shuffled_not_broadcast(spark):
    spellings = spark.createDataFrame([("a", "grill", "1 main st", "x")], "node string, name string, address string, city string")
    plan = plan_of(similar_spellings(spellings))
    assert "SortMergeJoin [key#" in plan and "Broadcast" not in plan


def test_latest_version_is_combined_map_side(spark, root):
    df = spark.read.parquet(f"{root}/reviews.parquet")
    plan = plan_of(latest_by_key(df, "review_id"))
    assert "partial_min_by" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = plan_of(top_k_per_group(df, ["g"], [F.col("v").desc()], 3))
    assert "WindowGroupLimit" in plan


def test_projection_reaches_the_scan(spark, root):
    plan = plan_of(catalogue.title_audience(spark, root))
    assert "ReadSchema: struct<user_id:bigint,kind:string,item_id:bigint" in plan
    assert "PushedFilters: [In(kind, [movie,music])]" in plan or "In(kind" in plan


def test_hot_store_partition_is_split_by_adaptive_execution(spark, root):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        gold = warehouse.gold_reviews(spark, root)
        gold.collect()
        final = gold._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in final


def test_flagship_from_raw_tables_pushes_the_tier_and_prunes(spark, root):
    plan = plan_of(warehouse.top_stores(spark, root))
    assert "GreaterThanOrEqual(review_count,500)" in plan
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string,dt_current_timestamp:bigint>" in plan
    assert "ReadSchema: struct<business_id:string,name:string,city:string,dt_current_timestamp:bigint>" in plan
