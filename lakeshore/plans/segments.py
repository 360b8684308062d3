"""Business-segment analytics over the landing feeds.

Subscriptions, purchases, restaurant visits and company searches all arrive
in the activity and member feeds. Files that landed twice are counted once
(distinct rows). Every ranking breaks ties by key so results are stable.
Per-key counts are aggregated before any join, so hot members and hot
items are combined map-side instead of fanning out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import is_valid_rating, trim_spaces
from lakeshore.operators.ranking import modal_value, sequence_number, top_k, top_k_per_group
from lakeshore.operators.versions import distinct_rows, latest_by_key, one_per_key
from lakeshore.plans.catalogue import VALID_RATING_SQL
from lakeshore.sources import raw

# Services a subscription can be linked to.
LINKED_SERVICES = ("vehicle", "movie", "music")
# Product lines sold through the activity feed.
PRODUCT_KINDS = ("beer", "coffee", "vehicle", "food")

_MODAL_NAME_SQL = """
names AS (
  SELECT item_id, trim(item_name) AS nm, count(*) AS n FROM a
  WHERE item_name IS NOT NULL GROUP BY item_id, trim(item_name)
),
modal AS (
  SELECT item_id, nm FROM names
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, nm ASC) = 1
)"""

_CURRENT_MEMBERS_SQL = """
m AS (SELECT * FROM members
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, uid ASC) = 1)"""

SUBSCRIPTION_SERVICES_SQL = """
WITH s AS (SELECT * FROM subscriptions QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
k AS (SELECT DISTINCT user_id, kind FROM activity WHERE kind IN ('vehicle', 'movie', 'music'))
SELECT s.id AS subscription_id, s.user_id, s.plan, k.kind AS service
FROM s JOIN k ON s.user_id = k.user_id
"""

TOP_SERVICES_SQL = f"""
WITH l AS ({SUBSCRIPTION_SERVICES_SQL}),
c AS (SELECT service, count(DISTINCT subscription_id) AS subscriptions, count(DISTINCT user_id) AS users
      FROM l GROUP BY service)
SELECT service, subscriptions, users,
       CAST(row_number() OVER (ORDER BY subscriptions DESC, service ASC) AS INTEGER) AS rank
FROM c
"""

PRODUCT_BUYERS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM activity WHERE kind IN ('beer', 'coffee', 'vehicle', 'food')),
{_CURRENT_MEMBERS_SQL}
SELECT p.kind, p.item_id, p.item_name, p.quantity, p.price, p.dt_current_timestamp, p.user_id,
       m.first_name, m.last_name, m.email, m.city, m.country
FROM p JOIN m ON p.user_id = m.user_id
"""

BEST_SELLERS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM activity WHERE kind IN ('beer', 'coffee', 'vehicle', 'food')),
{_MODAL_NAME_SQL},
per_item AS (
  SELECT kind, item_id, count(*) AS sales, sum(quantity) AS units, count(DISTINCT user_id) AS buyers
  FROM a GROUP BY kind, item_id
),
ranked AS (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY units DESC, sales DESC, p.item_id ASC) AS INTEGER) AS rank,
         p.item_id, modal.nm AS name, sales, CAST(units AS BIGINT) AS units, buyers
  FROM per_item p LEFT JOIN modal ON p.item_id = modal.item_id
)
SELECT * FROM ranked WHERE rank <= 10
"""

RESTAURANT_CUSTOMERS_SQL = """
SELECT item_id, user_id, count(*) AS visits, min(dt_current_timestamp) AS first_visit_ms
FROM (SELECT DISTINCT * FROM activity WHERE kind = 'restaurant') a
WHERE user_id IN (SELECT user_id FROM members)
GROUP BY item_id, user_id
"""

FAVORITE_COMPANY_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity WHERE kind = 'company'
           AND user_id IN (SELECT user_id FROM members)),
c AS (SELECT user_id, item_id, count(*) AS n FROM a GROUP BY user_id, item_id)
SELECT user_id, item_id, n AS interactions, count(*) OVER (PARTITION BY user_id) AS companies
FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id ASC) = 1
"""

MOST_RATED_RESTAURANTS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM activity WHERE kind = 'restaurant'),
{_MODAL_NAME_SQL},
s AS (SELECT item_id, count(*) AS ratings, avg(rating) AS avg_rating FROM a
      WHERE {VALID_RATING_SQL} GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, avg_rating DESC, s.item_id ASC) AS INTEGER) AS rank,
       s.item_id, modal.nm AS name, ratings, avg_rating
FROM s LEFT JOIN modal ON s.item_id = modal.item_id
ORDER BY rank LIMIT 10
"""

BEST_COMPANIES_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM activity WHERE kind = 'company'),
{_MODAL_NAME_SQL},
s AS (SELECT item_id, count(*) AS ratings, avg(rating) AS avg_rating FROM a
      WHERE {VALID_RATING_SQL} GROUP BY item_id HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, s.item_id ASC) AS INTEGER) AS rank,
       s.item_id, modal.nm AS name, ratings, avg_rating
FROM s LEFT JOIN modal ON s.item_id = modal.item_id
ORDER BY rank LIMIT 10
"""

DESSERT_BEST_SELLERS_SQL = """
WITH d AS (SELECT *, lower(trim(variety)) AS v FROM desserts
           QUALIFY row_number() OVER (PARTITION BY uid ORDER BY uid) = 1),
f AS (SELECT v, flavor, count(*) AS n FROM d GROUP BY v, flavor),
top AS (SELECT v, flavor FROM f QUALIFY row_number() OVER (PARTITION BY v ORDER BY n DESC, flavor ASC) = 1),
per AS (SELECT v, count(DISTINCT uid) AS orders, count(DISTINCT user_id) AS buyers FROM d GROUP BY v)
SELECT per.v AS variety, orders, buyers, top.flavor AS top_flavor,
       CAST(row_number() OVER (ORDER BY orders DESC, per.v ASC) AS INTEGER) AS rank
FROM per LEFT JOIN top ON per.v = top.v
"""


# Builders ------------------------------------------------------------------------


def current_members(members: DataFrame) -> DataFrame:
    """One row per member: the latest record, ties to the smallest uid."""
    return latest_by_key(members, "user_id", tiebreak_smallest=("uid",))


def build_subscription_services(subscriptions: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per (subscription, linked service its user also uses)."""
    subs = one_per_key(subscriptions.select("id", "user_id", "plan"), "id")
    services = (
        activity.filter(F.col("kind").isin(*LINKED_SERVICES)).select("user_id", F.col("kind").alias("service")).distinct()
    )
    return subs.join(services, "user_id").select(
        F.col("id").alias("subscription_id"), "user_id", "plan", "service"
    )


def build_top_services(links: DataFrame) -> DataFrame:
    """Linked subscriptions and users per service, ranked.

    At most one row per linked service survives the aggregation, so the
    ranking window sees a handful of rows.
    """
    # Links are unique per (subscription, service), so rows count subscriptions.
    per_service = links.groupBy("service").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("user_id").alias("users"),
    )
    w = Window.orderBy(F.col("subscriptions").desc(), F.col("service").asc())
    return per_service.select(
        "service", "subscriptions", "users", F.row_number().over(w).cast("int").alias("rank")
    )


def build_product_buyers(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with its buyer's member details."""
    purchases = distinct_rows(activity.filter(F.col("kind").isin(*PRODUCT_KINDS)))
    details = members.select(
        "user_id", "uid", "first_name", "last_name", "email", "city", "country", "dt_current_timestamp"
    )
    buyers = current_members(details).select("user_id", "first_name", "last_name", "email", "city", "country")
    return purchases.join(buyers, "user_id").select(
        "kind",
        "item_id",
        "item_name",
        "quantity",
        "price",
        "dt_current_timestamp",
        "user_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "country",
    )


def build_best_sellers(activity: DataFrame, k: int = 10) -> DataFrame:
    """Sales, units and buyers per product; the k best sellers of each line."""
    sales = distinct_rows(activity.filter(F.col("kind").isin(*PRODUCT_KINDS)))
    per_item = sales.groupBy("kind", "item_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        F.count_distinct("user_id").alias("buyers"),
    )
    ranked = top_k_per_group(
        per_item,
        ["kind"],
        [F.col("units").desc(), F.col("sales").desc(), F.col("item_id").asc()],
        k,
    )
    # At most k items per product line are ranked, so their ids are a
    # bounded broadcast; names are only worked out for those items.
    top_sales = sales.join(F.broadcast(ranked.select("item_id").distinct()), "item_id", "left_semi")
    names = modal_value(top_sales, ["item_id"], trim_spaces("item_name"), "name")
    return ranked.join(names, "item_id", "left").select(
        "kind",
        F.col("rank").cast("int").alias("rank"),
        "item_id",
        "name",
        "sales",
        F.col("units").cast("bigint").alias("units"),
        "buyers",
    )


def build_restaurant_customers(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Visits and first visit per (restaurant, known customer).

    Visits are counted per pair before customers are looked up, so one with
    very many visits is spread by restaurant and reaches the join as few rows.
    """
    visits = distinct_rows(activity.filter(F.col("kind") == "restaurant"))
    per_pair = visits.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("dt_current_timestamp").alias("first_visit_ms")
    )
    return per_pair.join(members.select("user_id"), "user_id", "left_semi").select(
        "item_id", "user_id", "visits", "first_visit_ms"
    )


def build_favorite_company(activity: DataFrame, members: DataFrame) -> DataFrame:
    """Per customer, the company searched most (ties to the smallest id).

    Customers are looked up last, when each has one row left.
    """
    searches = distinct_rows(activity.filter(F.col("kind") == "company"))
    per_pair = searches.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    preference = F.struct((-F.col("n")).alias("n"), F.col("item_id").alias("i"))
    best = per_pair.groupBy("user_id").agg(
        F.min_by(F.struct("item_id", "n"), preference).alias("_best"),
        F.count(F.lit(1)).alias("companies"),
    )
    return best.join(members.select("user_id"), "user_id", "left_semi").select(
        "user_id",
        F.col("_best.item_id").alias("item_id"),
        F.col("_best.n").alias("interactions"),
        "companies",
    )


def _top_rated_items(activity: DataFrame, kind: str, k: int, order: list, min_votes: int = 1) -> DataFrame:
    """The k best items of ``kind`` by ``order`` with their ranks and modal names.

    Ratings are aggregated per item, the top k are picked by a partial
    top-k, and names are worked out only for those k items (a bounded
    broadcast of their ids). The final window sees at most k rows.
    """
    rows = distinct_rows(activity.filter(F.col("kind") == kind))
    scores = (
        rows.filter(is_valid_rating("rating"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
        .filter(F.col("ratings") >= min_votes)
    )
    top = top_k(scores, k, order)
    top_rows = rows.join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
    names = modal_value(top_rows, ["item_id"], trim_spaces("item_name"), "name")
    named = top.join(names, "item_id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "item_id",
        "name",
        "ratings",
        "avg_rating",
    )


def build_most_rated_restaurants(activity: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("ratings").desc(), F.col("avg_rating").desc(), F.col("item_id").asc()]
    return _top_rated_items(activity, "restaurant", k, order)


def build_best_companies(activity: DataFrame, k: int = 10, min_votes: int = 5) -> DataFrame:
    order = [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("item_id").asc()]
    return _top_rated_items(activity, "company", k, order, min_votes)


def build_dessert_best_sellers(desserts: DataFrame) -> DataFrame:
    """Orders, buyers and the favourite flavour per normalized variety, ranked."""
    orders = one_per_key(desserts.select("uid", "variety", "flavor", "user_id"), "uid").select(
        "uid", F.lower(F.trim("variety")).alias("variety"), "flavor", "user_id"
    )
    # One row per uid already, so rows count orders.
    per_variety = orders.groupBy("variety").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers")
    )
    flavors = modal_value(orders, ["variety"], F.col("flavor"), "top_flavor")
    joined = per_variety.join(flavors, "variety", "left")
    ranked = sequence_number(joined, [F.col("orders").desc(), F.col("variety").asc_nulls_last()], "rank")
    return ranked.select("variety", "orders", "buyers", "top_flavor", F.col("rank").cast("int").alias("rank"))


# Jobs over the raw tables ----------------------------------------------------------


def subscription_services(spark: SparkSession, root: str) -> DataFrame:
    """Each subscription linked to the vehicle, movie and music services its user uses."""
    return build_subscription_services(raw.subscriptions(spark, root), raw.activity(spark, root))


def top_services(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions and users per linked service, ranked."""
    return build_top_services(subscription_services(spark, root))


def product_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Beer, coffee, vehicle and food purchases with buyer details."""
    return build_product_buyers(raw.activity(spark, root), raw.members(spark, root))


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products of each product line by units sold."""
    return build_best_sellers(raw.activity(spark, root))


def restaurant_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and visits per restaurant."""
    return build_restaurant_customers(raw.activity(spark, root), raw.members(spark, root))


def favorite_company(spark: SparkSession, root: str) -> DataFrame:
    """The company each customer searches for most."""
    return build_favorite_company(raw.activity(spark, root), raw.members(spark, root))


def most_rated_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The ten restaurants with the most valid ratings."""
    return build_most_rated_restaurants(raw.activity(spark, root))


def best_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with the best mean rating among those with enough ratings."""
    return build_best_companies(raw.activity(spark, root))


def dessert_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Orders and buyers per dessert variety, most ordered first."""
    return build_dessert_best_sellers(raw.desserts(spark, root))
