"""File-stream ingestion of landing feeds into raw Parquet tables.

A Structured Streaming file source replaces the poll-copy-delete cycle of a
scheduler: each newly landed file is read once, the Parquet file sink
commits each micro-batch atomically through its metadata log, and the
checkpoint lets a restarted job resume exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeshore.functions import epoch_millis_to_timestamp, epoch_seconds_to_timestamp
from lakeshore.schemas import RATINGS

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_stream(writer: DataStreamWriter, every: str | None = None, path: str | None = None) -> StreamingQuery:
    """Starts a stream.

    ``every=None`` processes every file landed so far, commits and returns
    (run it again, or on a schedule, for new files); an interval such as
    ``"1 minute"`` starts a continuously running query and returns its
    handle without waiting.
    """
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    query = writer.start(path) if path is not None else writer.start()
    if every is None:
        query.awaitTermination()
    return query


def record_schema(table_schema: T.StructType, drop: tuple[str, ...] = ("landing_file",)) -> T.StructType:
    """The schema of records inside landing files (the file name is not a field)."""
    return T.StructType([f for f in table_schema.fields if f.name not in drop])


def landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of landing-file records with ``landing_file`` = source file name.

    JSON arrays and JSON Lines are both read by the JSON source; the schema
    is declared because file streams cannot infer one.

    Spark lists the new files of a micro-batch in up to 10,000 tasks, for most
    feeds one for each file. The session's limit is lowered to four a core.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, tasks)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_path).withColumn("landing_file", F.col("_metadata.file_name"))


def typed_ratings(stream: DataFrame) -> DataFrame:
    """Rating records with decoded event (seconds) and ingest (milliseconds) times."""
    return stream.select(
        *RATINGS.fieldNames(),
        epoch_seconds_to_timestamp("timestamp").alias("event_time"),
        epoch_millis_to_timestamp("dt_current_timestamp").alias("ingest_time"),
    )


def landing_stream_ingest_job(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Appends every not-yet-ingested rating file to the raw Parquet table.

    The Parquet sink's metadata log commits each micro-batch once, so a
    restart from the checkpoint neither loses nor repeats files.
    """
    stream = typed_ratings(landing_stream(spark, landing_path, record_schema(RATINGS), max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    return run_stream(writer, every, output_path)
