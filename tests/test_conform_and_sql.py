"""Generic conformance and SQL over named DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from lakeshore.operators.relational import sql_over_views

# Made-up serving rows for the test, one per rule.
RAW = [
    ("1", "b1", "Shop", "Town", "ST", "4.5", "10"),
    ("2", None, "No id", "Town", "ST", "3.0", "1"),
    ("x", "b3", "Bad id", "Town", "ST", "3.0", "1"),
    ("4", "b4", "Name far too long", "Town", "ST", "2.0", "3"),
    ("5", "b5", "Huge count", "Town", "ST", "2.0", "99999999999"),
]


def test_sql_over_views_plans_with_the_frames(spark, root):
    reviews = spark.read.parquet(f"{root}/reviews.parquet")
    businesses = spark.read.parquet(f"{root}/businesses.parquet")
    df = sql_over_views(
        spark,
        "SELECT b.city, count(*) AS q FROM review r JOIN business b ON r.business_id = b.business_id "
        "WHERE r.stars = 5 GROUP BY b.city",
        review=reviews,
        business=businesses,
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(stars,5)" in plan
    assert df.count() > 0


def test_segment_activity_rules(spark):
    from lakeshore.plans.segment_lake import activity_rules
    from lakeshore.schemas import ACTIVITY

    # Made-up activity rows for the test, one per rule.
    rows = [
        (1, "beer", 10, "Ale", None, 2, 3.5, 1, "activity_1.json"),
        (1, "spaceship", 11, "X", None, 1, 1.0, 1, "activity_1.json"),
        (1, "movie", 12, "Film", 7.5, 1, None, 1, "activity_1.json"),
        (1, "food", 13, "Soup", None, None, 2.0, 1, "activity_1.json"),
        (1, "food", 14, "Soup", None, 1, -2.0, 1, "activity_1.json"),
        (1, "music", 15, "Song", 4.5, 1, None, 1, "activity_1.json"),
    ]
    got = [r["reason"] for r in activity_rules(spark.createDataFrame(rows, ACTIVITY)).orderBy("item_id").collect()]
    assert got == [None, "unknown_kind", "bad_rating", "bad_quantity", "bad_price", None]
