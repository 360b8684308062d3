"""Streaming rollups: per-movie rating statistics and per-hour landing counts.

Rating statistics use Spark's stateful streaming aggregation (one state
row per movie, no watermark needed because totals are all-time); each
micro-batch upserts the changed movies' absolute totals, so replays cannot
double count. Landing counts need exact distinct counts, which streaming
aggregation lacks, so each micro-batch stores its distinct facts (records
per file, users per hour) in its own batch partition and the counts are
aggregated from those facts when read.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import hour_start_from_millis, is_valid_rating
from lakeshore.operators.merge import BATCH, merge_into, read_table, write_batch_partition
from lakeshore.plans.catalogue import current_movies
from lakeshore.schemas import RATINGS
from lakeshore.session import join_path
from lakeshore.streaming.ingest import landing_stream, record_schema, run_stream

TITLE_RATINGS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings
           WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
m AS (SELECT * FROM movies
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp DESC, vote_count DESC, title ASC) = 1)
SELECT m.id AS movie_id, m.title, count(*) AS ratings, avg(r.rating) AS avg_rating
FROM r JOIN m ON r.movieid = m.id
GROUP BY m.id, m.title
"""

# Feeds counted by the landing-window report.
WINDOW_FEEDS = ("ratings", "movies", "keywords", "desserts", "subscriptions", "members", "activity")

INGEST_WINDOW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed,
       make_timestamp((dt_current_timestamp - dt_current_timestamp % 3600000) * 1000) AS window_start,
       count(*) AS records, count(DISTINCT landing_file) AS files, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM {t})
GROUP BY window_start"""
    for t in WINDOW_FEEDS
)


def title_ratings_stream_job(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    buckets: int = 16,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Keeps (movie_id, ratings, avg_rating) current as rating files land.

    Titles are looked up when the table is read (``read_title_ratings``), so
    a renamed movie, or one that lands after its ratings, shows at once.
    """
    ratings = landing_stream(spark, landing_path, record_schema(RATINGS), max_files_per_trigger)
    totals = (
        ratings.filter(is_valid_rating("rating"))
        .groupBy(F.col("movieid").alias("movie_id"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
    )

    def upsert_changed(changed: DataFrame, batch_id: int) -> None:
        mean = (F.col("rating_sum") / F.col("ratings")).alias("avg_rating")
        rows = changed.filter("movie_id IS NOT NULL").select("movie_id", "ratings", mean)
        merge_into(changed.sparkSession, rows, table_path, ["movie_id"], buckets=buckets)

    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(upsert_changed)
    )
    return run_stream(writer, every)


def read_title_ratings(spark: SparkSession, table_path: str, movies: DataFrame) -> DataFrame:
    """The stored totals of all movies in ``movies``, under their current titles."""
    titles = current_movies(movies).select(F.col("id").alias("movie_id"), "title")
    return read_table(spark, table_path).join(titles, "movie_id").select("movie_id", "title", "ratings", "avg_rating")


def _feed_facts(stream: DataFrame, feed: str) -> DataFrame:
    record_cols = [c for c in stream.columns if c != "landing_file"]
    return stream.select(
        F.lit(feed).alias("feed"),
        "landing_file",
        "dt_current_timestamp",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.to_json(F.struct(*record_cols)).alias("record"),
    )


def ingest_window_counts_job(
    spark: SparkSession,
    feeds: Mapping[str, tuple[str, T.StructType]],
    state_path: str,
    checkpoint_path: str,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintains per-hour landing facts for every feed as files arrive.

    ``feeds`` maps a feed name to (landing folder, table schema). A file is
    read whole within one micro-batch and all its rows share one landing
    time, so its distinct-record count is final when first seen and a late
    file simply adds to its (older) hour. Each batch's facts go to their own
    batch partition, so a replayed batch rewrites rather than adds.
    """
    streams = [
        _feed_facts(landing_stream(spark, path, record_schema(schema), max_files_per_trigger), feed)
        for feed, (path, schema) in feeds.items()
    ]
    facts = reduce(DataFrame.unionByName, streams)
    files_path, users_path = join_path(state_path, "files"), join_path(state_path, "users")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch; keep it for this handler only.
        batch.persist()
        try:
            per_file = batch.groupBy("feed", "landing_file").agg(
                F.max("dt_current_timestamp").alias("dt_current_timestamp"),
                F.count_distinct("record").alias("records"),
            )
            write_batch_partition(per_file, files_path, batch_id)
            users = (
                batch.filter(F.col("user_id").isNotNull())
                .select("feed", hour_start_from_millis("dt_current_timestamp").alias("window_start"), "user_id")
                .distinct()
            )
            write_batch_partition(users, users_path, batch_id)
        finally:
            batch.unpersist()

    return run_stream(facts.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(store_batch), every)


def read_window_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """(feed, window_start, records, files, users) from the stored facts."""
    files = (
        spark.read.parquet(join_path(state_path, "files"))
        .drop(BATCH)
        .groupBy("feed", "landing_file")
        .agg(F.max("dt_current_timestamp").alias("dt_current_timestamp"), F.max("records").alias("records"))
    )
    per_window = files.groupBy("feed", hour_start_from_millis("dt_current_timestamp").alias("window_start")).agg(
        F.sum("records").cast("bigint").alias("records"), F.count(F.lit(1)).alias("files")
    )
    users = (
        spark.read.parquet(join_path(state_path, "users"))
        .select("feed", "window_start", "user_id")
        .distinct()
        .groupBy("feed", "window_start")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    joined = per_window.join(users, ["feed", "window_start"], "left")
    return joined.select(
        "feed", "window_start", "records", "files", F.coalesce(F.col("users"), F.lit(0)).alias("users")
    )
