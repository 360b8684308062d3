"""Members' sessions over all feeds, corrected as files land in any order.

A session is an interval with counts that add up, so new records are merged
with the stored sessions they touch, and earlier records are never read again.
A merge stores new versions of the sessions it changed, and marks those that
it joined into others as gone. Readers take the newest version of each.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import epoch_millis_to_timestamp
from lakeshore.operators.merge import BATCH, write_batch_partition
from lakeshore.operators.versions import latest_by_key
from lakeshore.streaming.ingest import landing_stream, record_schema, run_stream
from lakeshore.streaming.live_ranking import stored_before

SESSION_FEEDS = ("activity", "ratings", "desserts", "subscriptions")
HOUR_MILLIS = 3_600_000
_SESSION = "user_id long, started long, ended long, records long, ratings long, feeds long, live boolean"


def _newest(sessions: DataFrame) -> DataFrame:
    return latest_by_key(sessions, ["user_id", "started"], BATCH).filter("live").drop(BATCH)


def merge_sessions(stored: DataFrame, records: DataFrame, gap: int) -> DataFrame:
    """New versions of the sessions that ``records`` change.

    ``stored`` are the sessions so far; ``records`` has the same columns, with
    one short session for each member and moment. A pause of more than
    ``gap`` milliseconds ends a session.
    """
    both = stored.withColumn("fresh", F.lit(False)).unionByName(records.withColumn("fresh", F.lit(True)))
    order = Window.partitionBy("user_id").orderBy("started", "ended")
    reached = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("started") > reached + gap), 1).otherwise(0)
    numbered = both.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    session = Window.partitionBy("user_id", "session")
    numbered = (
        numbered.withColumn("first", F.min("started").over(session))
        .withColumn("last", F.max("ended").over(session))
        .withColumn("changed", F.max("fresh").over(session))
        .filter("changed")
    )
    merged = numbered.groupBy("user_id", F.col("first").alias("started"), F.col("last").alias("ended")).agg(
        F.sum("records").alias("records"), F.sum("ratings").alias("ratings"), F.bit_or("feeds").alias("feeds"), F.lit(True).alias("live")
    )
    # They end with the session that took them in, so reads by time find both or neither.
    gone = numbered.filter("NOT fresh AND started != first").select(
        "user_id", "started", F.col("last").alias("ended"), "records", "ratings", "feeds", F.lit(False).alias("live")
    )
    return merged.unionByName(gone)


def member_sessions_job(
    spark: SparkSession,
    feeds: Mapping[str, tuple[str, T.StructType]],
    sessions_path: str,
    checkpoint_path: str,
    gap_hours: float = 24,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merges newly landed records of all ``feeds`` (name to folder and schema) into the stored sessions.

    A file is read whole within one micro-batch, where its repeated records
    are dropped. No record is too late. Stored sessions are read only around
    the times of the new records.
    """
    gap = int(gap_hours * HOUR_MILLIS)
    streams = []
    for number, (feed, (path, schema)) in enumerate(feeds.items()):
        stream = landing_stream(spark, path, record_schema(schema), max_files_per_trigger)
        streams.append(
            stream.select(
                "user_id",
                F.col("dt_current_timestamp").alias("at"),
                F.lit(1 << number).cast("long").alias("feed"),
                F.lit(feed == "ratings").alias("rating"),
                "landing_file",
                F.xxhash64(*stream.columns).alias("record"),
            )
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        moments = batch.distinct().groupBy("user_id", F.col("at").alias("started")).agg(
            F.max("at").alias("ended"),
            F.count(F.lit(1)).alias("records"),
            F.count_if("rating").alias("ratings"),
            F.bit_or("feed").alias("feeds"),
            F.lit(True).alias("live"),
        )
        moments = moments.checkpoint()
        lowest, highest = moments.agg(F.min("started"), F.max("started")).first()
        if lowest is None:
            return
        near = (F.col("ended") >= lowest - gap) & (F.col("started") <= highest + gap)
        stored = stored_before(batch.sparkSession, sessions_path, _SESSION, batch_id).filter(near)
        stored = _newest(stored.join(moments.select("user_id").distinct(), "user_id", "left_semi"))
        write_batch_partition(merge_sessions(stored, moments, gap), sessions_path, batch_id)

    writer = reduce(DataFrame.unionByName, streams).writeStream.option("checkpointLocation", checkpoint_path)
    return run_stream(writer.foreachBatch(apply_batch), every)


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """All sessions as they stand now."""
    return _newest(stored_before(spark, sessions_path, _SESSION)).select(
        "user_id",
        epoch_millis_to_timestamp("started").alias("started_at"),
        epoch_millis_to_timestamp("ended").alias("ended_at"),
        "records",
        "ratings",
        F.bit_count("feeds").cast("int").alias("feeds"),
    )
