"""Idempotent keyed upserts into a Parquet table.

The table is partitioned by a hash bucket of its key and holds one row per
key. A merge

1. picks the preferred update per key (newest version, or simply the
   update when the table holds derived results),
2. looks up which keys the table already holds, reading only key and
   version columns of the buckets the updates fall in,
3. appends the rows of new keys to their buckets (nothing is rewritten),
4. rewrites only the buckets where an update beats the stored row.

Most landed records are new keys, so a micro-batch writes roughly its own
size instead of rewriting the table. "Newest version wins" is commutative
and idempotent: replaying a batch, merging an older file after a newer one,
or re-running after a failure all converge to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeshore.operators.versions import latest_by_key
from lakeshore.session import checkpoint_root, join_path

BUCKET = "key_bucket"
BATCH = "batch_id"
_UPDATE_RANK = "_merge_update_rank"
_STORED = "_merge_stored"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged table without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)


def _bucket_count(spark: SparkSession, path: str, wanted: int) -> int:
    """The number of buckets the table was made with, noted beside them; ``wanted`` for a new table."""
    noted = join_path(path, "_layout")
    if not table_exists(spark, path):
        spark.range(1).select(F.lit(wanted).alias("buckets")).write.mode("overwrite").parquet(noted)
    elif table_exists(spark, noted):
        return spark.read.parquet(noted).first()["buckets"]
    return wanted


def _preference(version: str | None, tiebreak: Sequence[str]) -> Column:
    """Smaller is preferred: (-version, tiebreak...)."""
    if version is None:
        return F.struct(F.lit(0).alias("v"))
    parts = [(-F.col(version)).alias("v")]
    parts += [F.col(t).alias(f"t{i}") for i, t in enumerate(tiebreak)]
    return F.struct(*parts)


def _write_buckets(df: DataFrame, path: str, mode: str) -> None:
    writer = df.repartition(BUCKET).write.mode(mode).partitionBy(BUCKET)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    keys: Sequence[str],
    version: str | None = None,
    tiebreak_smallest: Sequence[str] = (),
    buckets: int = 64,
) -> None:
    """Upserts ``updates`` into the table at ``table_path`` by ``keys``.

    With ``version`` the row with the greatest version wins (ties to the
    smallest ``tiebreak_smallest`` columns), whether stored or new. Without
    it the update replaces the stored row. ``buckets`` counts when the table
    is new; later merges keep its number.
    """
    keys = list(keys)
    if version is None:
        staged = updates.dropDuplicates(keys)
    else:
        staged = latest_by_key(updates, keys, version, tiebreak_smallest)
    staged = staged.withColumn(BUCKET, bucket_of(keys, _bucket_count(spark, table_path, buckets)))
    columns = staged.columns

    if not table_exists(spark, table_path):
        _write_buckets(staged, table_path, "overwrite")
        return

    checkpoint_root(spark)
    # The staged rows feed several steps below; store them once.
    staged = staged.checkpoint(eager=True)
    touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored_keys = (
        spark.read.parquet(table_path)
        .filter(F.col(BUCKET).isin(touched))
        .select(*keys, _preference(version, tiebreak_smallest).alias(_STORED))
    )
    compared = staged.join(stored_keys, keys, "left")
    new_rows = compared.filter(F.col(_STORED).isNull()).select(*columns)
    beats = F.col(_STORED).isNotNull()
    if version is not None:
        beats = beats & (_preference(version, tiebreak_smallest) < F.col(_STORED))
    winners = compared.filter(beats).select(*columns)

    changed = [r[0] for r in winners.select(BUCKET).distinct().collect()]
    _write_buckets(new_rows, table_path, "append")
    if not changed:
        return
    stored = spark.read.parquet(table_path).filter(F.col(BUCKET).isin(changed)).select(*columns)
    ranked = stored.withColumn(_UPDATE_RANK, F.lit(0)).unionByName(winners.withColumn(_UPDATE_RANK, F.lit(1)))
    if version is None:
        merged = latest_by_key(ranked, keys, _UPDATE_RANK)
    else:
        merged = latest_by_key(ranked, keys, version, tiebreak_smallest)
    merged = merged.drop(_UPDATE_RANK)
    # Materialize the merged buckets before they overwrite the files they were read from.
    merged = merged.checkpoint(eager=True)
    _write_buckets(merged, table_path, "overwrite")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows as partition ``batch_id`` of the table.

    Only that partition is replaced, so replaying a batch after a failure
    rewrites the same rows instead of adding them twice.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def compact_buckets(spark: SparkSession, table_path: str, max_files: int = 8) -> int:
    """Rewrites every bucket holding more than ``max_files`` files as one file.

    Appends leave a small file per bucket per micro-batch; compaction keeps
    reads fast. File counts come from the table's own file index, the
    bucket numbers reaching the driver are bounded by the bucket count, and
    the rewritten buckets are checkpointed before they replace their files.
    Returns the number of buckets rewritten.
    """
    files = spark.read.parquet(table_path).select(BUCKET, F.col("_metadata.file_path").alias("file")).distinct()
    crowded = [
        r[0]
        for r in files.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_files).collect()
    ]
    if not crowded:
        return 0
    checkpoint_root(spark)
    rows = spark.read.parquet(table_path).filter(F.col(BUCKET).isin(crowded)).checkpoint(eager=True)
    _write_buckets(rows, table_path, "overwrite")
    return len(crowded)
