"""How stores change over time: their records, and what reviewers think of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import date_from_text, epoch_millis_to_timestamp
from lakeshore.operators.as_of import version_as_of
from lakeshore.operators.merge import table_exists
from lakeshore.operators.versions import latest_by_key, one_per_key
from lakeshore.plans.warehouse import CURRENT_ENTITIES_SQL
from lakeshore.schemas import BUSINESSES
from lakeshore.sources import raw
from lakeshore.sources.files import read_json_lines

# What a business's record says; a change in any of these opens a new period.
RECORD = (
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "stars",
    "review_count",
    "is_open",
    "categories",
)
VERSION_KEY = ["business_id", "dt_current_timestamp"]

BUSINESS_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT business_id, dt_current_timestamp AS t, {", ".join(RECORD)} FROM businesses),
c AS (SELECT *, lag(t) OVER w IS NULL OR ({", ".join(RECORD)}) IS DISTINCT FROM
             lag(({", ".join(RECORD)})) OVER w AS opens
      FROM v WINDOW w AS (PARTITION BY business_id ORDER BY t))
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(RECORD)},
       make_timestamp(t * 1000) AS valid_from, make_timestamp(lead(t) OVER w * 1000) AS valid_to
FROM c WHERE opens WINDOW w AS (PARTITION BY business_id ORDER BY t)
"""

STORE_MONTHLY_TREND_SQL = f"""
WITH {CURRENT_ENTITIES_SQL},
m AS (SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, sum(stars) AS stars
      FROM fact_reviews WHERE date IS NOT NULL GROUP BY ALL)
SELECT business_id, month, reviews, stars / reviews AS avg_stars,
       CAST(sum(reviews) OVER w AS BIGINT) AS reviews_to_date, sum(stars) OVER w / sum(reviews) OVER w AS avg_stars_to_date,
       stars / reviews - lag(stars / reviews) OVER w AS change
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY month)
"""

REVIEW_STORE_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id, dt_current_timestamp) * FROM reviews),
b AS (SELECT DISTINCT ON (business_id, dt_current_timestamp) * FROM businesses)
SELECT r.review_id, make_timestamp(r.dt_current_timestamp * 1000) AS landed_at, r.business_id, r.user_id,
       r.stars AS review_stars, b.name AS store_name, b.city AS store_city, b.stars AS store_stars,
       b.review_count AS store_review_count, b.is_open AS store_is_open,
       make_timestamp(b.dt_current_timestamp * 1000) AS store_landed_at
FROM r ASOF LEFT JOIN b ON r.business_id = b.business_id AND r.dt_current_timestamp >= b.dt_current_timestamp
"""


def merge_business_versions(spark: SparkSession, landing_path: str, versions_path: str) -> None:
    """Adds the business versions in landed files that ``versions_path`` does not hold yet.

    Versions are only ever added, so files may be replayed or land in any order.
    """
    landed = read_json_lines(spark, landing_path, BUSINESSES, source_column=None)
    new = landed.select(*VERSION_KEY, *RECORD).dropDuplicates(VERSION_KEY)
    if table_exists(spark, versions_path):
        new = new.join(spark.read.parquet(versions_path).select(*VERSION_KEY), VERSION_KEY, "left_anti")
    new.write.mode("append").parquet(versions_path)


def build_business_history(versions: DataFrame) -> DataFrame:
    """One row per business and period in which its record stayed the same.

    Periods of a business follow each other without gaps; ``valid_to`` is
    null for the running one.
    """
    order = Window.partitionBy("business_id").orderBy("dt_current_timestamp")
    record = F.struct(*RECORD)
    before = F.lag(record).over(order)
    changes = (
        versions.dropDuplicates(VERSION_KEY)
        .withColumn("opens", before.isNull() | ~record.eqNullSafe(before))
        .filter("opens")
    )
    return changes.select(
        "business_id",
        F.row_number().over(order).cast("int").alias("version"),
        *RECORD,
        epoch_millis_to_timestamp("dt_current_timestamp").alias("valid_from"),
        epoch_millis_to_timestamp(F.lead("dt_current_timestamp").over(order)).alias("valid_to"),
    )


def build_store_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per store and month, so far, and against the month before.

    Only the latest version of a review counts, and only with a valid date.
    Windows see one row per store and month.
    """
    columns = reviews.select("review_id", "business_id", "stars", "date", "dt_current_timestamp")
    month = F.trunc(date_from_text("date"), "month").alias("month")
    monthly = (
        latest_by_key(columns, "review_id")
        .select("business_id", month, "stars")
        .filter(F.col("month").isNotNull())
        .groupBy("business_id", "month")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"))
    )
    order = Window.partitionBy("business_id").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean = F.col("stars") / F.col("reviews")
    return monthly.select(
        "business_id",
        "month",
        "reviews",
        mean.alias("avg_stars"),
        F.sum("reviews").over(so_far).alias("reviews_to_date"),
        (F.sum("stars").over(so_far) / F.sum("reviews").over(so_far)).alias("avg_stars_to_date"),
        (mean - F.lag(mean).over(order)).alias("change"),
    )


def store_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, how many reviews each store gets and how its stars move."""
    return build_store_monthly_trend(raw.reviews(spark, root))


def build_review_store_as_of(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every landed version of a review with its store's record as it stood then.

    Where no record of the store had landed yet, the store columns are null.
    """
    landed = one_per_key(
        reviews.select("review_id", "dt_current_timestamp", "business_id", "user_id", "stars"),
        ["review_id", "dt_current_timestamp"],
    )
    records = one_per_key(
        businesses.select("business_id", "dt_current_timestamp", "name", "city", "stars", "review_count", "is_open"),
        VERSION_KEY,
    )
    valid = version_as_of(landed, records, "business_id", "dt_current_timestamp")
    stores = records.select(
        "business_id",
        F.col("dt_current_timestamp").alias("version"),
        *[F.col(c).alias(f"store_{c}") for c in ("name", "city", "stars", "review_count", "is_open")],
    )
    # The store's record joins the few moments first, then these join the many reviews.
    moments = valid.join(stores, ["business_id", "version"])
    return landed.join(moments, VERSION_KEY, "left").select(
        "review_id",
        epoch_millis_to_timestamp("dt_current_timestamp").alias("landed_at"),
        "business_id",
        "user_id",
        F.col("stars").alias("review_stars"),
        "store_name",
        "store_city",
        "store_stars",
        "store_review_count",
        "store_is_open",
        epoch_millis_to_timestamp("version").alias("store_landed_at"),
    )


def review_store_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each landed review with the record of its store that was valid when it landed."""
    return build_review_store_as_of(raw.reviews(spark, root), raw.businesses(spark, root))
