"""Streams that keep keyed curated tables current: reviews and the gold table.

Both use "newest version wins", which makes the sink idempotent: Spark's
at-least-once replay of a batch after a failure, a restart from the
checkpoint, or an old file arriving late all leave the current table as if
every file had been applied exactly once. Two layouts are offered:

- ``table=<catalog name>``: an append-only versioned table bucketed by
  review_id (``operators.versioned``). A micro-batch appends its versions
  and never rewrites stored data; reads pick the newest version without a
  shuffle, and ``compact_versions`` drops superseded versions. This suits
  tables the size of the review feed.
- no ``table``: a bucketed Parquet table at ``table_path`` merged in place
  (``operators.merge``), which stores exactly one row per key.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators.joins import rows_for_keys
from lakeshore.operators.merge import merge_into, read_table
from lakeshore.operators.versioned import append_versions, current_versions, declare_versioned_table
from lakeshore.operators.versions import latest_by_key
from lakeshore.schemas import GOLD_REVIEWS, REVIEWS
from lakeshore.session import checkpoint_root
from lakeshore.streaming.ingest import landing_stream, record_schema, run_stream

GOLD_LIVE = "in_gold"
REVIEW_KEY = ["review_id"]
# What the gold table takes from a review.
GOLD_INPUT = ["review_id", "business_id", "user_id", "stars", "useful", "dt_current_timestamp"]


def _run(stream: DataFrame, checkpoint_path: str, handler, every: str | None) -> StreamingQuery:
    return run_stream(stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(handler), every)


def review_stream_upsert_job(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Applies every newly landed review file to the curated review table."""
    stream = landing_stream(spark, landing_path, record_schema(REVIEWS), max_files_per_trigger)
    if table is not None:
        declare_versioned_table(spark, table, table_path, REVIEWS, REVIEW_KEY, buckets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*REVIEWS.fieldNames())
        if table is not None:
            append_versions(rows, table, REVIEW_KEY)
        else:
            merge_into(batch.sparkSession, rows, table_path, REVIEW_KEY, "dt_current_timestamp", buckets=buckets)

    return _run(stream, checkpoint_path, apply_batch, every)


def read_curated_reviews(spark: SparkSession, table_path: str, table: str | None = None) -> DataFrame:
    """The current version of every review."""
    if table is not None:
        return current_versions(spark, table, REVIEW_KEY).select(*REVIEWS.fieldNames())
    return read_table(spark, table_path).select(*REVIEWS.fieldNames())


GOLD_VERSIONS = T.StructType(
    GOLD_REVIEWS.fields
    + [T.StructField("dt_current_timestamp", T.LongType()), T.StructField(GOLD_LIVE, T.BooleanType())]
)


def gold_rows_for(reviews: DataFrame, dim_business: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Gold rows of the latest version of each review in ``reviews``.

    Dimensions are left-joined so that a newer version whose store or
    reviewer is unknown still replaces (and hides) an older gold row. They
    are first cut down to the keys the reviews name (``rows_for_keys``), so
    the outer joins meet small inputs. Those keys come from all versions, so
    the latest ones are picked only once.
    """
    latest = latest_by_key(reviews.select(*GOLD_INPUT), "review_id")
    dim_business = rows_for_keys(dim_business, reviews, "business_id")
    dim_users = rows_for_keys(dim_users, reviews, "user_id")
    b = dim_business.select(
        "business_id",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        F.col("category").alias("store_category"),
        F.col("review_count").alias("store_review_count"),
        F.col("stars").alias("store_stars"),
        F.lit(True).alias("_b"),
    )
    u = dim_users.select(
        "user_id",
        F.col("name").alias("user_name"),
        F.col("average_stars").alias("user_average_stars"),
        F.col("importance").alias("user_importance"),
        F.lit(True).alias("_u"),
    )
    joined = latest.join(b, "business_id", "left").join(u, "user_id", "left")
    live = F.coalesce(F.col("_b"), F.lit(False)) & F.coalesce(F.col("_u"), F.lit(False))
    return joined.select(
        "review_id",
        "business_id",
        "user_id",
        F.col("stars").alias("review_stars"),
        F.col("useful").alias("review_useful"),
        *[c for c in GOLD_REVIEWS.fieldNames()[5:]],
        "dt_current_timestamp",
        live.alias(GOLD_LIVE),
    )


def gold_reviews_stream_job(
    spark: SparkSession,
    landing_path: str,
    dim_business: DataFrame,
    dim_users: DataFrame,
    table_path: str,
    checkpoint_path: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    table: str | None = None,
    materialize_dimensions: bool = True,
) -> StreamingQuery:
    """Keeps the gold table current as review files land.

    The dimensions are materialized once (checkpointed) for the run, so a
    micro-batch joins against stored rows instead of re-deriving them; pass
    ``materialize_dimensions=False`` when they are already stored tables. A
    run that finds no new files reads neither.
    Each stored row carries its review version and whether it is live
    (both dimensions matched), so a newer version that loses its store or
    reviewer hides the older gold row.
    """

    @cache
    def dimensions() -> tuple[DataFrame, DataFrame]:
        if not materialize_dimensions:
            return dim_business, dim_users
        checkpoint_root(spark)
        return dim_business.checkpoint(eager=True), dim_users.checkpoint(eager=True)

    if every is not None:  # Files may come much later.
        dimensions()
    stream = landing_stream(spark, landing_path, record_schema(REVIEWS), max_files_per_trigger).select(*GOLD_INPUT)
    if table is not None:
        declare_versioned_table(spark, table, table_path, GOLD_VERSIONS, REVIEW_KEY, buckets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Several actions read the batch (key counts, the write); keep it for this handler only.
        batch.persist()
        try:
            rows = gold_rows_for(batch, *dimensions())
            if table is not None:
                append_versions(rows, table, REVIEW_KEY)
            else:
                merge_into(batch.sparkSession, rows, table_path, REVIEW_KEY, "dt_current_timestamp", buckets=buckets)
        finally:
            batch.unpersist()

    return _run(stream, checkpoint_path, apply_batch, every)


def read_gold(spark: SparkSession, table_path: str, table: str | None = None) -> DataFrame:
    """The gold rows currently live in the streamed gold table."""
    stored = current_versions(spark, table, REVIEW_KEY) if table is not None else read_table(spark, table_path)
    return stored.filter(F.col(GOLD_LIVE)).select(*GOLD_REVIEWS.fieldNames())
