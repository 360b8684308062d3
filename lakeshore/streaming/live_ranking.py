"""The top-store ranking, kept current as review files land.

Spark's streaming state remembers the versions of every review. When a file
brings new ones, only their effect is worked out, as signed changes by store
and day: a re-sent review takes its old count back on the day it landed again.
Days are ranked from sums of these changes, so earlier reviews are not counted
again, and only from the first day that changed.

Everything is stored by micro-batch, and a batch reads only what earlier ones
stored. A batch that is run again after a failure writes the same rows anew.
"""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import epoch_millis_to_timestamp, in_tier
from lakeshore.operators.merge import BATCH, table_exists, write_batch_partition
from lakeshore.operators.ranking import top_k, top_k_per_group
from lakeshore.operators.versions import latest_by_key
from lakeshore.plans.warehouse import store_order
from lakeshore.schemas import REVIEWS
from lakeshore.session import checkpoint_root, join_path
from lakeshore.streaming.ingest import landing_stream, record_schema, run_stream

STORE = ["store_name", "store_city"]
_LOG = "day date, rank int, store_name string, store_city string, q long"


def stored_before(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What batches before ``batch_id``, or all, stored at ``path``; empty if nothing."""
    if not table_exists(spark, path):
        # The limit tells Spark that there are no rows, so joins with them cost nothing.
        return spark.createDataFrame([], f"{schema}, {BATCH} long").limit(0)
    rows = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    return rows if batch_id is None else rows.filter(F.col(BATCH) < batch_id)


def _day(millis: str) -> Column:
    return epoch_millis_to_timestamp(millis).cast("date")


def signed_changes(versions: DataFrame, stores: DataFrame, users: DataFrame) -> DataFrame:
    """``store_name``, ``store_city``, ``day`` and ``delta`` that new review versions bring.

    ``versions`` has all versions of the reviews concerned (review_id,
    dt_current_timestamp, business_id, user_id) and whether each is ``known``
    from earlier batches.

    A version counts from the day it landed, when the one before it stops
    counting. A known version has already stopped the known one before it;
    that is taken back if a new version lies between them.
    """
    in_order = Window.partitionBy("review_id").orderBy("dt_current_timestamp")
    version = F.struct("business_id", "user_id")
    last_known = F.last(F.when(F.col("known"), version), ignorenulls=True)
    steps = versions.select(
        _day("dt_current_timestamp").alias("day"),
        F.when(F.col("known"), last_known.over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .otherwise(version)
        .alias("starts"),
        F.lag(version).over(in_order).alias("ends"),
    )
    # What did not change drops out here, before any join.
    steps = steps.filter(F.col("day").isNotNull() & ~F.col("starts").eqNullSafe(F.col("ends")))
    signed = F.array(*[F.struct(f"{c}.*", F.lit(n).alias("delta")) for c, n in (("starts", 1), ("ends", -1))])
    changes = steps.select("day", F.inline(signed))
    counted = changes.join(users, "user_id", "left_semi").groupBy("business_id", "day").agg(F.sum("delta").alias("delta"))
    by_store = counted.join(stores, "business_id").groupBy(*STORE, "day").agg(F.sum("delta").alias("delta"))
    return by_store.filter("delta != 0")


def rank_days(changes: DataFrame, days: list[date], k: int = 10) -> DataFrame:
    """The ``k`` stores with most reviews at the end of each of ``days``, which are in order."""
    checkpoint_root(changes.sparkSession)
    start = F.lit(days[0])
    steps = changes.groupBy(*STORE, F.greatest("day", start).alias("day")).agg(F.sum("delta").alias("delta"))
    store = Window.partitionBy(*STORE)
    periods = (
        steps.withColumn("q", F.sum("delta").over(store.orderBy("day")))
        .withColumn("until", F.lead("day").over(store.orderBy("day")))
        .withColumn("most", F.max("q").over(store))
        .withColumn("least", F.when(F.min("day").over(store) == start, F.min("q").over(store)).otherwise(0))
        .checkpoint()
    )
    # k stores have at least this many reviews on all days; who never has so many can't be among the first k.
    steady = top_k(periods.select(*STORE, "least").distinct(), k, [F.desc("least")])
    n, bar = steady.agg(F.count(F.lit(1)), F.min("least")).first()
    able = periods.filter((F.col("q") > 0) & (F.col("most") >= (bar if n == k else 0)))
    valid = F.filter(
        F.array(*map(F.lit, days)), lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until")))
    )
    daily = able.select(*STORE, "q", F.explode(valid).alias("day"))
    return top_k_per_group(daily, ["day"], store_order(*STORE), k).select("day", "rank", *STORE, "q")


def live_ranking_job(
    spark: SparkSession,
    landing_path: str,
    businesses: DataFrame,
    reviewers: DataFrame,
    state_path: str,
    checkpoint_path: str,
    tier: str = "rockstar",
    k: int = 10,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Updates the stored ranking with every batch of review files.

    Files may land late and in any order. Businesses and reviewers are taken
    as they are when the job starts; a run that finds no new files reads
    neither. For many reviews, let the session keep streaming state in RocksDB.
    """
    checkpoint_root(spark)
    columns = businesses.select("business_id", "name", "city", "dt_current_timestamp")
    stores = latest_by_key(columns, "business_id").select(
        "business_id", F.col("name").alias("store_name"), F.col("city").alias("store_city")
    )
    users = reviewers.filter(in_tier(tier, "review_count")).select("user_id").distinct()

    @cache
    def dimensions() -> tuple[DataFrame, DataFrame]:
        return stores.checkpoint(), users.checkpoint()

    if every is not None:  # Files may come much later.
        dimensions()
    files_path, changes_path, log_path = (join_path(state_path, name) for name in ("files", "changes", "log"))

    landed = landing_stream(spark, landing_path, record_schema(REVIEWS), max_files_per_trigger)
    version = F.struct("dt_current_timestamp", "business_id", "user_id", F.xxhash64("landing_file").alias("file"))
    reviews = landed.groupBy("review_id").agg(F.collect_set(version).alias("versions"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        # A file belongs to one batch, so files not stored before tell what is new.
        known = stored_before(own, files_path, "file long", batch_id).select("file").distinct().withColumn("known", F.lit(True))
        rows = batch.select("review_id", F.inline("versions")).join(known, "file", "left").fillna(False, ["known"])
        # Dealt by review once, for all steps that compare the versions of a review.
        rows = rows.repartition("review_id").checkpoint()
        fresh = rows.filter("NOT known").select("file", _day("dt_current_timestamp").alias("day")).distinct().checkpoint()
        versions = rows.groupBy("review_id", "dt_current_timestamp").agg(
            F.min(F.struct("business_id", "user_id")).alias("v"), F.max("known").alias("known")
        )
        changes = signed_changes(versions.select("review_id", "dt_current_timestamp", "v.*", "known"), *dimensions())
        write_batch_partition(changes, changes_path, batch_id)

        log = stored_before(own, log_path, _LOG, batch_id)
        new_days = {r.day for r in fresh.select("day").distinct().collect()}
        if new_days:
            # A change takes effect on a landing day of the batch, or on a later one that is in the log.
            days = sorted(new_days | {r.day for r in log.filter(F.col("day") >= min(new_days)).select("day").distinct().collect()})
            upto = stored_before(own, changes_path, "store_name string, store_city string, day date, delta long", batch_id + 1)
            marks = own.createDataFrame([(d, 0, None, None, 0) for d in days], _LOG)
            write_batch_partition(rank_days(upto, days, k).unionByName(marks), log_path, batch_id)
        write_batch_partition(fresh.select("file").distinct(), files_path, batch_id)

    writer = reviews.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    return run_stream(writer.foreachBatch(apply_batch), every)


def read_live_ranking(spark: SparkSession, state_path: str) -> DataFrame:
    """How the ranking stood at the end of each day on which reviews landed."""
    log = stored_before(spark, join_path(state_path, "log"), _LOG)
    newest = F.max(BATCH).over(Window.partitionBy("day"))
    rows = log.withColumn("_newest", newest).filter((F.col(BATCH) == F.col("_newest")) & (F.col("rank") > 0))
    return rows.select("day", "rank", *STORE, "q")
