"""Warehouse models over the review lake and the rankings served from them.

The star schema (``dim_users``, ``dim_business``, ``fact_reviews``) keeps one
current row per entity; the gold table denormalizes each review with its
store and reviewer for serving engines. The store rankings answer "which
stores do rockstar reviewers review most", once over the gold table and once
over the star schema.

Functions named ``build_*``/``rank_*`` take DataFrames; the functions named
after a table or report take ``(spark, root)`` and read the raw tables below
``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import (
    date_from_text,
    first_category,
    importance,
    in_tier,
    subcategories,
    timestamp_from_text,
)
from lakeshore.operators.ranking import top_k
from lakeshore.operators.relational import filter_importance, group_count
from lakeshore.operators.spread import PAIRS, spread_join
from lakeshore.operators.versions import latest_by_key
from lakeshore.sources import raw

# Shared SQL (DuckDB dialect) stating the same models, used by the tests.
CURRENT_ENTITIES_SQL = r"""
current_reviews AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY dt_current_timestamp DESC) = 1
),
current_businesses AS (
  SELECT * FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY dt_current_timestamp DESC) = 1
),
current_reviewers AS (
  SELECT * FROM reviewers
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_id) = 1
),
dim_users AS (
  SELECT user_id, name, review_count, useful, fans, average_stars,
         CASE WHEN review_count >= 500 THEN 'rockstar'
              WHEN review_count IS NOT NULL THEN 'normal' END AS importance,
         CASE WHEN regexp_full_match(yelping_since, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_strptime(yelping_since, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS yelping_since
  FROM current_reviewers
),
business_categories AS (
  SELECT *,
         CASE WHEN regexp_replace(categories, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') <> ''
              THEN list_transform(string_split(categories, ','),
                                  lambda x: regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))
         END AS entries
  FROM current_businesses
),
dim_business AS (
  SELECT business_id, name, city, state,
         entries[1] AS category,
         CASE WHEN len(entries) > 1 THEN array_to_string(entries[2:], ', ') END AS subcategories,
         review_count, stars
  FROM business_categories
),
fact_reviews AS (
  SELECT business_id, user_id, review_id, cool, funny, useful, stars,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN CAST(try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS date
  FROM current_reviews
),
gold_reviews AS (
  SELECT f.review_id, f.business_id, f.user_id,
         f.stars AS review_stars, f.useful AS review_useful,
         b.name AS store_name, b.city AS store_city, b.state AS store_state,
         b.category AS store_category, b.review_count AS store_review_count,
         b.stars AS store_stars, u.name AS user_name,
         u.average_stars AS user_average_stars, u.importance AS user_importance
  FROM fact_reviews f
  JOIN dim_business b ON f.business_id = b.business_id
  JOIN dim_users u ON f.user_id = u.user_id
)
"""

DIM_USERS_SQL = f"WITH {CURRENT_ENTITIES_SQL} SELECT * FROM dim_users"
DIM_BUSINESS_SQL = f"WITH {CURRENT_ENTITIES_SQL} SELECT * FROM dim_business"
FACT_REVIEWS_SQL = f"WITH {CURRENT_ENTITIES_SQL} SELECT * FROM fact_reviews"
GOLD_REVIEWS_SQL = f"WITH {CURRENT_ENTITIES_SQL} SELECT * FROM gold_reviews"
GOLD_ROW_COUNT_SQL = f"WITH {CURRENT_ENTITIES_SQL} SELECT count(*) AS q FROM gold_reviews"

TOP_STORES_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT store_name, store_city, count(*) AS q
FROM gold_reviews
WHERE user_importance = 'rockstar'
GROUP BY store_name, store_city
ORDER BY q DESC, store_name ASC NULLS LAST, store_city ASC NULLS LAST
LIMIT 10
"""

TOP_STORES_STAR_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT b.name AS name, b.city AS city, count(*) AS q
FROM fact_reviews f
JOIN dim_business b ON f.business_id = b.business_id
JOIN dim_users u ON b.name = u.name
WHERE u.importance = 'rockstar'
GROUP BY b.name, b.city
ORDER BY q DESC, name ASC NULLS LAST, city ASC NULLS LAST
LIMIT 10
"""

TOP_STORES_BY_USER_ID_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT b.name AS name, b.city AS city, count(*) AS q
FROM fact_reviews f
JOIN dim_business b ON f.business_id = b.business_id
JOIN dim_users u ON f.user_id = u.user_id
WHERE u.importance = 'rockstar'
GROUP BY b.name, b.city
ORDER BY q DESC, name ASC NULLS LAST, city ASC NULLS LAST
LIMIT 10
"""

STAR_JOIN_SQL = f"""
WITH {CURRENT_ENTITIES_SQL}
SELECT f.review_id, f.business_id, b.name AS name, b.city AS city, u.user_id AS user_id,
       u.importance AS importance
FROM fact_reviews f
JOIN dim_business b ON f.business_id = b.business_id
JOIN dim_users u ON b.name = u.name
"""

BUSINESS_REVIEW_ROLLUP_SQL = f"""
WITH {CURRENT_ENTITIES_SQL},
per_business AS (
  SELECT business_id, count(*) AS reviews, avg(stars) AS avg_review_stars
  FROM current_reviews GROUP BY business_id
)
SELECT b.business_id, b.review_count AS declared_review_count, b.stars AS declared_stars,
       coalesce(p.reviews, 0) AS reviews, p.avg_review_stars,
       b.review_count - coalesce(p.reviews, 0) AS gap
FROM current_businesses b LEFT JOIN per_business p ON b.business_id = p.business_id
"""


# DataFrame builders ----------------------------------------------------------


def current_reviewers(reviewers: DataFrame) -> DataFrame:
    """One row per user_id. Rows sharing a user_id are identical copies, so a
    plain DISTINCT suffices and keeps every column a grouping key, which lets
    filters on reviewer columns reach the scan."""
    return reviewers.distinct()


def current_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id: the version landed last."""
    return latest_by_key(businesses, "business_id")


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the version landed last."""
    return latest_by_key(reviews, "review_id")


def build_dim_users(reviewers: DataFrame) -> DataFrame:
    users = current_reviewers(
        reviewers.select("user_id", "name", "review_count", "useful", "fans", "average_stars", "yelping_since")
    )
    return users.select(
        "user_id",
        "name",
        "review_count",
        "useful",
        "fans",
        "average_stars",
        importance("review_count").alias("importance"),
        timestamp_from_text("yelping_since").alias("yelping_since"),
    )


def build_dim_business(businesses: DataFrame) -> DataFrame:
    current = current_businesses(
        businesses.select(
            "business_id", "name", "city", "state", "categories", "review_count", "stars", "dt_current_timestamp"
        )
    )
    return current.select(
        "business_id",
        "name",
        "city",
        "state",
        first_category("categories").alias("category"),
        subcategories("categories").alias("subcategories"),
        "review_count",
        "stars",
    )


def build_fact_reviews(reviews: DataFrame) -> DataFrame:
    current = current_reviews(
        reviews.select(
            "review_id", "business_id", "user_id", "cool", "funny", "useful", "stars", "date", "dt_current_timestamp"
        )
    )
    return current.select(
        "business_id",
        "user_id",
        "review_id",
        "cool",
        "funny",
        "useful",
        "stars",
        date_from_text("date").alias("date"),
    )


def build_gold_reviews(fact: DataFrame, dim_business: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Each current review with its store and reviewer; unknown keys drop out.

    Both joins are plain equi-joins: the optimizer broadcasts a dimension only
    when its measured size is under the broadcast threshold, and adaptive
    execution splits the partition of a hot store.
    """
    b = dim_business.select(
        "business_id",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        F.col("category").alias("store_category"),
        F.col("review_count").alias("store_review_count"),
        F.col("stars").alias("store_stars"),
    )
    u = dim_users.select(
        "user_id",
        F.col("name").alias("user_name"),
        F.col("average_stars").alias("user_average_stars"),
        F.col("importance").alias("user_importance"),
    )
    f = fact.select(
        "review_id",
        "business_id",
        "user_id",
        F.col("stars").alias("review_stars"),
        F.col("useful").alias("review_useful"),
    )
    joined = f.join(b, "business_id").join(u, "user_id")
    return joined.select(
        "review_id",
        "business_id",
        "user_id",
        "review_stars",
        "review_useful",
        "store_name",
        "store_city",
        "store_state",
        "store_category",
        "store_review_count",
        "store_stars",
        "user_name",
        "user_average_stars",
        "user_importance",
    )


def store_order(name: str, city: str) -> list:
    return [F.col("q").desc(), F.col(name).asc_nulls_last(), F.col(city).asc_nulls_last()]


def rank_stores(gold: DataFrame, tier: str = "rockstar", k: int = 10) -> DataFrame:
    """Top-k (store_name, store_city) by reviews from reviewers of ``tier``.

    Plans as scan (3 of 14 columns) -> filter -> partial count -> exchange ->
    final count -> partial/merged top-k.
    """
    picked = filter_importance(gold, "user_importance", tier)
    counted = group_count(picked, ["store_name", "store_city"], "q")
    return top_k(counted, k, store_order("store_name", "store_city"))


def rank_stores_star(
    fact: DataFrame,
    dim_business: DataFrame,
    dim_users: DataFrame,
    tier: str = "rockstar",
    k: int = 10,
    user_key: str = "name",
) -> DataFrame:
    """Top-k (name, city) over the star schema.

    ``user_key="name"`` joins users on business name = user name, as the
    warehouse query is written; ``user_key="user_id"`` joins on the review's
    user. Either way the counts are aggregated before any join that could
    fan out: reviews per business first (map-side combined, so a hot store
    costs one row per partition), then per (name, city). ``dim_users`` needs
    user_id, name and review_count (or importance).
    """
    if "review_count" in dim_users.columns:
        users = dim_users.filter(in_tier(tier, "review_count"))
    else:
        users = dim_users.filter(F.col("importance") == F.lit(tier))
    stores = dim_business.select("business_id", "name", "city")
    if user_key == "user_id":
        reviews = fact.select("business_id", "user_id").join(users.select("user_id"), "user_id", "left_semi")
        per_business = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
        per_store = (
            per_business.join(stores, "business_id").groupBy("name", "city").agg(F.sum("n").alias("q"))
        )
    elif user_key == "name":
        per_business = fact.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
        per_store = (
            per_business.join(stores, "business_id")
            .filter(F.col("name").isNotNull())
            .groupBy("name", "city")
            .agg(F.sum("n").alias("n"))
        )
        users_per_name = users.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("m"))
        per_store = per_store.join(users_per_name, "name").select(
            "name", "city", (F.col("n") * F.col("m")).alias("q")
        )
    else:
        raise ValueError(f"user_key must be 'name' or 'user_id', not {user_key!r}")
    ranked = per_store.select("name", "city", F.col("q").cast("bigint").alias("q"))
    return top_k(ranked, k, store_order("name", "city"))


def ranking_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Narrow current versions for the rankings and the star join:
    (review_id, business_id, user_id), (business_id, name, city) and
    (user_id, name, review_count). Versions are picked over just these
    columns, so the scans read nothing else."""
    fact = current_reviews(
        raw.reviews(spark, root).select("review_id", "business_id", "user_id", "dt_current_timestamp")
    ).drop("dt_current_timestamp")
    stores = current_businesses(
        raw.businesses(spark, root).select("business_id", "name", "city", "dt_current_timestamp")
    ).drop("dt_current_timestamp")
    users = current_reviewers(raw.reviewers(spark, root).select("user_id", "name", "review_count"))
    return fact, stores, users


def build_star_join(
    fact: DataFrame, dim_business: DataFrame, dim_users: DataFrame, pairs: int = PAIRS
) -> DataFrame:
    """Every (review, user) pair where the review's business name equals the user's name.

    ``dim_users`` needs user_id, name and review_count (or importance). The
    pairs of a name that many reviews and users share are spread over tasks.
    """
    f = fact.select("review_id", "business_id")
    b = dim_business.select("business_id", "name", "city").filter(F.col("name").isNotNull())
    tier = importance("review_count") if "review_count" in dim_users.columns else F.col("importance")
    u = dim_users.select("name", "user_id", tier.alias("importance")).filter(F.col("name").isNotNull())
    per_business = f.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_business.join(b, "business_id").groupBy("name").agg(F.sum("n").alias("n"))
    return spread_join(f.join(b, "business_id"), u, "name", per_name, pairs).select("review_id", "business_id", "name", "city", "user_id", "importance")


def build_business_review_rollup(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Declared review count and stars of each business against its actual reviews."""
    current = current_businesses(
        businesses.select("business_id", "review_count", "stars", "dt_current_timestamp")
    )
    actual = (
        current_reviews(reviews.select("review_id", "business_id", "stars", "dt_current_timestamp"))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_review_stars"))
    )
    joined = current.join(actual, "business_id", "left")
    n = F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint")
    return joined.select(
        "business_id",
        F.col("review_count").alias("declared_review_count"),
        F.col("stars").alias("declared_stars"),
        n.alias("reviews"),
        "avg_review_stars",
        (F.col("review_count") - n).alias("gap"),
    )


# Jobs over the raw tables -----------------------------------------------------


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: one row per reviewer, parsed member-since time, importance tier."""
    return build_dim_users(raw.reviewers(spark, root))


def dim_business(spark: SparkSession, root: str) -> DataFrame:
    """Business dimension: latest landed version, categories split."""
    return build_dim_business(raw.businesses(spark, root))


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review fact: latest version of every review, typed date."""
    return build_fact_reviews(raw.reviews(spark, root))


def gold_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current reviews, stores and reviewers with just the gold columns, so
    version picking and de-duplication carry nothing the gold table drops."""
    fact = current_reviews(
        raw.reviews(spark, root).select("review_id", "business_id", "user_id", "stars", "useful", "dt_current_timestamp")
    )
    stores = current_businesses(
        raw.businesses(spark, root).select(
            "business_id", "name", "city", "state", "categories", "review_count", "stars", "dt_current_timestamp"
        )
    ).select(
        "business_id", "name", "city", "state", first_category("categories").alias("category"), "review_count", "stars"
    )
    users = current_reviewers(
        raw.reviewers(spark, root).select("user_id", "name", "average_stars", "review_count")
    ).select("user_id", "name", "average_stars", importance("review_count").alias("importance"))
    return fact, stores, users


def gold_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Wide gold table: each review with its store and reviewer attributes."""
    return build_gold_reviews(*gold_inputs(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The ten stores most reviewed by rockstar reviewers.

    Equal to ``rank_stores`` over the gold rows (use that over published
    gold files). Built from the raw tables, the gold rows of rockstar
    reviewers are counted per business before the store join, so a hot
    store is one row per partition instead of a skewed join key.
    """
    ranked = rank_stores_star(*ranking_inputs(spark, root), user_key="user_id")
    return ranked.select(F.col("name").alias("store_name"), F.col("city").alias("store_city"), "q")


def top_stores_star(spark: SparkSession, root: str) -> DataFrame:
    """Top ten over the star schema with users joined by name, as written."""
    return rank_stores_star(*ranking_inputs(spark, root), user_key="name")


def top_stores_by_user_id(spark: SparkSession, root: str) -> DataFrame:
    """Top ten over the star schema with users joined on the review's user_id."""
    return rank_stores_star(*ranking_inputs(spark, root), user_key="user_id")


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the star join where business name equals user name."""
    return build_star_join(*ranking_inputs(spark, root))


def business_review_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each business's declared review count and stars against its reviews."""
    return build_business_review_rollup(raw.businesses(spark, root), raw.reviews(spark, root))
