"""What members do over time: who comes back, and what is sold where."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import epoch_millis_to_timestamp
from lakeshore.sources import raw

ACTIVE_FEEDS = ("activity", "ratings", "desserts", "subscriptions")
SOLD_KINDS = ("beer", "coffee", "vehicle", "food")

_WEEKS = " UNION ".join(
    f"SELECT user_id, CAST(date_trunc('week', make_timestamp(dt_current_timestamp * 1000)) AS DATE) AS week FROM {t}" for t in ACTIVE_FEEDS
)
MEMBER_RETENTION_SQL = f"""
WITH a AS ({_WEEKS}),
c AS (SELECT user_id, min(week) AS cohort FROM a GROUP BY user_id),
m AS (SELECT cohort, count(*) AS members FROM c GROUP BY cohort),
n AS (SELECT cohort, CAST((week - cohort) / 7 AS INTEGER) AS week, count(*) AS active FROM a JOIN c USING (user_id) GROUP BY ALL),
g AS (SELECT cohort, members, CAST(unnest(range(0, 1 + (SELECT max(week) FROM a) - cohort, 7)) / 7 AS INTEGER) AS week FROM m)
SELECT cohort, week, members, coalesce(active, 0) AS active, coalesce(active, 0) / members AS share
FROM g LEFT JOIN n USING (cohort, week)
"""

SALES_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM activity WHERE kind IN ('beer', 'coffee', 'vehicle', 'food')),
m AS (SELECT user_id, country FROM members
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, country) = 1)
SELECT coalesce(m.country, 'unknown') AS country, kind,
       CAST(date_trunc('month', make_timestamp(s.dt_current_timestamp * 1000)) AS DATE) AS month,
       count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT s.user_id) AS buyers, 
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,6))), 0) AS DOUBLE) AS revenue
FROM s LEFT JOIN m ON s.user_id = m.user_id
GROUP BY CUBE (1, 2, 3)
HAVING count(*) > 0
"""


def build_member_retention(feeds: list[DataFrame]) -> DataFrame:
    """Members by the week they became active, and how many were active in each later week.

    ``feeds`` have ``user_id`` and ``dt_current_timestamp``. Every cohort has a
    row for each week up to the last one in which anyone was active.
    """
    week = F.trunc(epoch_millis_to_timestamp("dt_current_timestamp").cast("date"), "week").alias("week")
    active = reduce(DataFrame.unionByName, [f.select("user_id", week) for f in feeds]).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort"))
    number = (F.date_diff("week", "cohort") / 7).cast("int").alias("week")
    counts = active.join(first, "user_id").groupBy("cohort", number).agg(F.count(F.lit(1)).alias("active"))
    # In its week 0 a cohort is complete; its last week comes from the latest week of all.
    whole = counts.filter("week = 0").select("cohort", F.col("active").alias("members"))
    last = active.agg(F.max("week").alias("last"))
    weeks = F.sequence(F.lit(0), (F.date_diff("last", "cohort") / 7).cast("int"))
    grid = whole.join(F.broadcast(last)).select("cohort", "members", F.explode(weeks).alias("week"))  # one row is broadcast
    seen = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort", "week"], "left").select(
        "cohort", "week", "members", seen.alias("active"), (seen / F.col("members")).alias("share")
    )


def member_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the members who became active in one week, how many come back in each later week."""
    return build_member_retention([raw.raw_table(spark, root, t) for t in ACTIVE_FEEDS])


def build_sales_report(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Sales, units, buyers and revenue by country, kind and month, with all subtotals.

    A column that a row sums over is null. Prices are added up as decimals, so
    the order of rows doesn't matter. Purchases are summed by buyer
    first, so the subtotals are made from one row for each buyer, kind and month.
    """
    newest_first = F.struct(-F.col("dt_current_timestamp"), F.col("country"))
    countries = members.groupBy("user_id").agg(F.min_by("country", newest_first).alias("country"))
    month = F.trunc(epoch_millis_to_timestamp("dt_current_timestamp").cast("date"), "month").alias("month")
    bought = (
        activity.filter(F.col("kind").isin(*SOLD_KINDS))
        .distinct()
        .groupBy("user_id", "kind", month)
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum(F.col("price").cast("decimal(18,6)")).alias("revenue"))
    )
    placed = bought.join(countries, "user_id", "left").fillna("unknown", ["country"])
    return placed.cube("country", "kind", "month").agg(
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    ).filter("sales IS NOT NULL")


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales by country, product line and month, with all subtotals."""
    return build_sales_report(raw.activity(spark, root), raw.members(spark, root))
