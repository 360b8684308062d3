"""Typing and validation of raw feeds before they are loaded.

A warehouse insert fails on the first bad row; here every row is checked in
one pass, valid rows go on to the processing zone and rejected rows go to a
quarantine folder with the first rule they broke, so valid plus rejected
always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import date_from_text, epoch_millis_to_timestamp, epoch_seconds_to_timestamp, is_valid_rating
from lakeshore.operators.ranking import sequence_number
from lakeshore.operators.versions import distinct_rows
from lakeshore.plans.warehouse import current_businesses
from lakeshore.schemas import RATINGS, REVIEWS
from lakeshore.session import fresh_dir, join_path
from lakeshore.sources import raw

# Longest id the review fact accepts (characters).
REVIEW_ID_WIDTH = 100

REVIEWS_CONFORM_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 THEN CAST(try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS parsed
  FROM reviews
)
SELECT review_id, user_id, business_id, stars, parsed AS date, landing_file, dt_current_timestamp,
       CASE WHEN review_id IS NULL OR business_id IS NULL OR user_id IS NULL THEN 'missing_key'
            WHEN stars IS NULL OR stars NOT BETWEEN 1 AND 5 THEN 'bad_stars'
            WHEN parsed IS NULL THEN 'bad_date'
            WHEN length(review_id) > 100 OR length(business_id) > 100 OR length(user_id) > 100 THEN 'too_long'
       END AS reason
FROM r
"""

RATINGS_CONFORM_SQL = """
SELECT user_id, movieid, rating, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(dt_current_timestamp * 1000) AS ingest_time, landing_file,
       CASE WHEN rating IS NULL THEN 'missing_rating'
            WHEN rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN NULL
            ELSE 'bad_rating' END AS reason
FROM (SELECT DISTINCT * FROM ratings)
"""

SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY business_id) AS id, business_id
FROM (SELECT DISTINCT business_id FROM businesses)
"""


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The label of the first rule whose condition holds, else NULL."""
    out = None
    for condition, label in rules:
        out = F.when(condition, F.lit(label)) if out is None else out.when(condition, F.lit(label))
    return out


def build_reviews_conform(reviews: DataFrame, id_width: int = REVIEW_ID_WIDTH) -> DataFrame:
    """Every review row with its parsed date and the first rule it breaks."""
    parsed = date_from_text("date")
    ids = [F.col(c) for c in ("review_id", "business_id", "user_id")]
    reason = first_failure(
        (ids[0].isNull() | ids[1].isNull() | ids[2].isNull(), "missing_key"),
        (F.col("stars").isNull() | ~F.col("stars").between(1, 5), "bad_stars"),
        (parsed.isNull(), "bad_date"),
        ((F.length(ids[0]) > id_width) | (F.length(ids[1]) > id_width) | (F.length(ids[2]) > id_width), "too_long"),
    )
    return reviews.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        parsed.alias("date"),
        "landing_file",
        "dt_current_timestamp",
        reason.alias("reason"),
    )


def build_ratings_conform(ratings: DataFrame) -> DataFrame:
    """Distinct rating rows with decoded times and a rejection reason."""
    rows = distinct_rows(ratings)
    reason = first_failure(
        (F.col("rating").isNull(), "missing_rating"),
        (~is_valid_rating("rating"), "bad_rating"),
    )
    return rows.select(
        "user_id",
        "movieid",
        "rating",
        epoch_seconds_to_timestamp("timestamp").alias("event_time"),
        epoch_millis_to_timestamp("dt_current_timestamp").alias("ingest_time"),
        "landing_file",
        reason.alias("reason"),
    )


def split_by_reason(
    checked: DataFrame, valid_path: str, quarantine_path: str, mode: str = "overwrite"
) -> None:
    """Writes rows without a reason to ``valid_path`` (reason column dropped)
    and the rest, with their reason, to ``quarantine_path``."""
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(valid_path)
    checked.filter(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)


def read_split(spark: SparkSession, valid_path: str, quarantine_path: str) -> DataFrame:
    """Valid and quarantined rows read back as one table with ``reason``."""
    valid = spark.read.parquet(valid_path).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(quarantine_path))


def build_surrogate_key(businesses: DataFrame) -> DataFrame:
    """Dense id 1..n over current businesses in business_id order."""
    keys = current_businesses(businesses.select("business_id", "dt_current_timestamp")).select("business_id")
    numbered = sequence_number(keys, [F.col("business_id").asc()], "id")
    return numbered.select("id", "business_id")


# Jobs -----------------------------------------------------------------------------


def conform_reviews_job(spark: SparkSession, reviews_path: str, valid_path: str, quarantine_path: str) -> None:
    """Validates the raw review table at ``reviews_path`` into two zones."""
    reviews = spark.read.schema(REVIEWS).parquet(reviews_path)
    split_by_reason(build_reviews_conform(reviews), valid_path, quarantine_path)


def conform_ratings_job(spark: SparkSession, ratings_path: str, valid_path: str, quarantine_path: str) -> None:
    """Types and validates the ratings feed at ``ratings_path`` into two zones."""
    ratings = spark.read.schema(RATINGS).parquet(ratings_path)
    split_by_reason(build_ratings_conform(ratings), valid_path, quarantine_path)


def reviews_conform(spark: SparkSession, root: str) -> DataFrame:
    """Review rows checked against the fact schema, read back from both zones."""
    out = fresh_dir(spark, "reviews-conform")
    valid, quarantine = join_path(out, "processing"), join_path(out, "quarantine")
    conform_reviews_job(spark, raw.table_path(root, "reviews"), valid, quarantine)
    return read_split(spark, valid, quarantine)


def ratings_conform(spark: SparkSession, root: str) -> DataFrame:
    """Typed rating rows, read back from the valid and quarantine zones."""
    out = fresh_dir(spark, "ratings-conform")
    valid, quarantine = join_path(out, "processing"), join_path(out, "quarantine")
    conform_ratings_job(spark, raw.table_path(root, "ratings"), valid, quarantine)
    return read_split(spark, valid, quarantine)


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Dense serial ids for every current business."""
    return build_surrogate_key(raw.businesses(spark, root))
