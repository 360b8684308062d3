"""What customers do across all business segments, and what they buy together.

Members and their activity arrive in separate feeds, some of whose files land
twice. Each feed is reduced to one row per member before the feeds meet, so a
member with much activity is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import epoch_millis_to_timestamp
from lakeshore.operators.ranking import top_k_per_group
from lakeshore.operators.spread import PAIRS, spread_join
from lakeshore.operators.versions import distinct_rows, latest_by_key, one_per_key
from lakeshore.plans.segments import PRODUCT_KINDS
from lakeshore.sources import raw

TITLE_KINDS = ("movie", "music")

# Counts of a profile, in the order of its columns; spend stands after purchases.
_COUNTS = (
    "subscriptions",
    "active_subscriptions",
    "titles",
    "purchases",
    "dessert_orders",
    "movie_ratings",
    "restaurants",
    "companies",
)

MEMBER_PROFILE_SQL = """
WITH m AS (SELECT user_id, country FROM members
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, country) = 1),
s AS (SELECT user_id, count(DISTINCT id) AS subscriptions,
             count(DISTINCT id) FILTER (WHERE lower(status) = 'active') AS active_subscriptions,
             max(dt_current_timestamp) AS seen
      FROM subscriptions GROUP BY user_id),
a AS (SELECT user_id, count(DISTINCT (kind, item_id)) FILTER (WHERE kind IN ('movie', 'music')) AS titles,
             count(*) FILTER (WHERE kind IN ('beer', 'coffee', 'vehicle', 'food')) AS purchases,
             sum(price) FILTER (WHERE kind IN ('beer', 'coffee', 'vehicle', 'food')) AS spend,
             count(DISTINCT item_id) FILTER (WHERE kind = 'restaurant') AS restaurants,
             count(DISTINCT item_id) FILTER (WHERE kind = 'company') AS companies,
             max(dt_current_timestamp) AS seen
      FROM (SELECT DISTINCT * FROM activity) GROUP BY user_id),
d AS (SELECT user_id, count(DISTINCT uid) AS dessert_orders, max(dt_current_timestamp) AS seen
      FROM desserts GROUP BY user_id),
r AS (SELECT user_id, count(*) AS movie_ratings, max(dt_current_timestamp) AS seen
      FROM (SELECT DISTINCT * FROM ratings) GROUP BY user_id)
SELECT m.user_id, m.country, coalesce(subscriptions, 0), coalesce(active_subscriptions, 0), coalesce(titles, 0),
       coalesce(purchases, 0), coalesce(spend, 0), coalesce(dessert_orders, 0), coalesce(movie_ratings, 0),
       coalesce(restaurants, 0), coalesce(companies, 0),
       make_timestamp(greatest(s.seen, a.seen, d.seen, r.seen) * 1000) AS last_seen
FROM m LEFT JOIN s USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN d USING (user_id) LEFT JOIN r USING (user_id)
"""

CROSS_SELL_SQL = """
WITH b AS (SELECT DISTINCT kind, item_id, user_id FROM activity WHERE kind IN ('beer', 'coffee', 'vehicle', 'food')),
n AS (SELECT kind, item_id, count(*) AS buyers FROM b GROUP BY kind, item_id),
p AS (SELECT x.kind, x.item_id, y.kind AS other_kind, y.item_id AS other_item_id, count(*) AS shared
      FROM b x JOIN b y ON x.user_id = y.user_id AND (x.kind, x.item_id) <> (y.kind, y.item_id)
      GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind, item_id
                     ORDER BY shared DESC, other_kind, other_item_id) AS INTEGER) AS rank FROM p)
SELECT k.kind, k.item_id, rank, other_kind, other_item_id, n.buyers, shared, shared / n.buyers AS share,
       (shared / n.buyers) / (o.buyers / (SELECT count(DISTINCT user_id) FROM b)) AS lift
FROM k JOIN n ON k.kind = n.kind AND k.item_id = n.item_id
JOIN n o ON k.other_kind = o.kind AND k.other_item_id = o.item_id
WHERE rank <= 10
"""


def build_member_profile(
    members: DataFrame, subscriptions: DataFrame, activity: DataFrame, desserts: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per member with counts over all feeds, 0 where a member has none.

    ``last_seen`` is the landing time of the member's latest record in any
    feed but the member feed itself. Records of unknown members are ignored.
    """
    seen = F.max("dt_current_timestamp").alias("seen")
    subscribed = one_per_key(subscriptions.select("id", "user_id", "status", "dt_current_timestamp"), "id")
    subscribed = subscribed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.lower("status") == "active").alias("active_subscriptions"),
        seen,
    )
    # One row per member and item first, so that distinct items are plain counts.
    items = (
        distinct_rows(activity)
        .groupBy("user_id", "kind", "item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price"), seen)
    )
    sold = F.col("kind").isin(*PRODUCT_KINDS)
    active = items.groupBy("user_id").agg(
        F.count_if(F.col("kind").isin(*TITLE_KINDS)).alias("titles"),
        F.sum(F.when(sold, F.col("n"))).alias("purchases"),
        F.sum(F.when(sold, F.col("price"))).alias("spend"),
        F.count_if(F.col("kind") == "restaurant").alias("restaurants"),
        F.count_if(F.col("kind") == "company").alias("companies"),
        F.max("seen").alias("seen"),
    )
    ordered = one_per_key(desserts.select("uid", "user_id", "dt_current_timestamp"), "uid")
    ordered = ordered.groupBy("user_id").agg(F.count(F.lit(1)).alias("dessert_orders"), seen)
    rated = distinct_rows(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("movie_ratings"), seen)

    feeds = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [subscribed, active, ordered, rated])
    totals = feeds.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in (*_COUNTS, "spend")], F.max("seen").alias("seen")
    )
    countries = members.select("user_id", "country", "dt_current_timestamp")
    known = latest_by_key(countries, "user_id", tiebreak_smallest=("country",)).select("user_id", "country")
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in _COUNTS}
    return known.join(totals, "user_id", "left").select(
        "user_id",
        "country",
        *[counts[name] for name in _COUNTS[:4]],
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        *[counts[name] for name in _COUNTS[4:]],
        epoch_millis_to_timestamp("seen").alias("last_seen"),
    )


def build_cross_sell(activity: DataFrame, k: int = 10, pairs_per_task: int = PAIRS) -> DataFrame:
    """For every product, the ``k`` others that most of its buyers also bought.

    ``share`` is the part of the product's buyers who bought the other one,
    and ``lift`` compares it with the part of all buyers who did. Each pair
    of products in a member's purchases is counted once and then listed both
    ways; pairs are added up before they are shuffled. A member who bought
    very many products is dealt over several tasks.
    """
    product = F.struct("kind", "item_id")
    bought = activity.filter(F.col("kind").isin(*PRODUCT_KINDS)).select("user_id", product.alias("product")).distinct()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("user_id").alias("n"))

    other = bought.select("user_id", F.col("product").alias("other"))
    pairs = spread_join(bought, other, "user_id", pairs=pairs_per_task).filter("product < other").groupBy("product", "other").agg(
        F.count(F.lit(1)).alias("shared")
    )
    both = pairs.unionByName(pairs.select(F.col("other").alias("product"), F.col("product").alias("other"), "shared"))
    best = top_k_per_group(both, ["product"], [F.col("shared").desc(), F.col("other").asc()], k)
    share = F.col("shared") / F.col("buyers")
    return (
        best.join(buyers, "product")
        .join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("other_buyers")), "other")
        .select(
            "product.kind",
            "product.item_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("other.kind").alias("other_kind"),
            F.col("other.item_id").alias("other_item_id"),
            "buyers",
            "shared",
            share.alias("share"),
            (share / (F.col("other_buyers") / everyone.scalar())).alias("lift"),
        )
    )


def member_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile per customer across all business segments."""
    return build_member_profile(
        raw.members(spark, root),
        raw.subscriptions(spark, root),
        raw.activity(spark, root),
        raw.desserts(spark, root),
        raw.ratings(spark, root),
    )


def cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most often bought by the buyers of each product."""
    return build_cross_sell(raw.activity(spark, root))
