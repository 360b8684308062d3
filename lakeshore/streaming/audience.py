"""How many people each title reaches, day by day, from small sketches of its users.

Each batch of files stores one sketch per title and day. Sketches of a day, of
four weeks, or of all time are united when read, so no file is read twice, and
users who come back, repeated rows and replayed files count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import epoch_millis_to_timestamp
from lakeshore.operators.merge import write_batch_partition
from lakeshore.schemas import ACTIVITY
from lakeshore.streaming.ingest import landing_stream, record_schema, run_stream
from lakeshore.streaming.live_ranking import stored_before

TITLE_KINDS = ("music", "movie")
# Sketches with 2**16 places have a standard error of 0.4 %; 5 % is never exceeded in practice.
SKETCH_BITS = 16
_TITLE = ["kind", "item_id"]


def audience_job(
    spark: SparkSession,
    landing_path: str,
    sketches_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stores the users of every title and day in newly landed activity files."""
    stream = landing_stream(spark, landing_path, record_schema(ACTIVITY), max_files_per_trigger)
    day = epoch_millis_to_timestamp("dt_current_timestamp").cast("date").alias("day")
    used = stream.filter(F.col("kind").isin(*TITLE_KINDS)).select(*_TITLE, day, "user_id")

    def store(batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy(*_TITLE, "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        write_batch_partition(sketches, sketches_path, batch_id)

    return run_stream(used.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(store), every)


def read_audience_trend(spark: SparkSession, sketches_path: str, days: int = 28) -> DataFrame:
    """Users of each title in the last ``days`` days and so far, on each day it was used."""
    stored = stored_before(spark, sketches_path, "kind string, item_id long, day date, users binary")
    daily = stored.groupBy(*_TITLE, "day").agg(F.hll_union_agg("users").alias("users"))
    order = Window.partitionBy(*_TITLE).orderBy(F.unix_date("day"))
    recent, so_far = order.rangeBetween(1 - days, 0), order.rangeBetween(Window.unboundedPreceding, 0)
    estimate = lambda window: F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).cast("double")
    return daily.select(*_TITLE, "day", estimate(recent).alias(f"users_{days}d"), estimate(so_far).alias("users_to_date"))
