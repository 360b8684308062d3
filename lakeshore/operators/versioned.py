"""Append-only versioned tables: keep every version, read the newest.

A catalog table bucketed by its key receives each batch of versions as an
append, so a write costs the size of the batch however large the table
is. Reading the current table picks the newest version per key; because
the table is bucketed by key, Spark knows all versions of a key share a
bucket and the read needs no shuffle. A replayed batch appends versions
already present, which the read ignores. ``compact_versions`` rewrites the
table to its current rows, dropping superseded versions.

This suits the largest keyed tables (reviews, gold): re-sent records never
force a rewrite of stored data between compactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshore.operators.versions import latest_by_key
from lakeshore.session import checkpoint_root
from lakeshore.sinks.catalog import column_ddl, quote


def declare_versioned_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    buckets: int = 64,
) -> None:
    """Declares (if absent) a Parquet table at ``path`` bucketed by ``keys``.

    Declaring it again over existing files, for example in a new session,
    picks the stored versions back up.
    """
    key_list = ", ".join(f"`{k}`" for k in keys)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(name)} ({column_ddl(schema)}) USING parquet "
        f"CLUSTERED BY ({key_list}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )


def append_versions(
    versions: DataFrame,
    name: str,
    keys: Sequence[str],
    version: str = "dt_current_timestamp",
    tiebreak_smallest: Sequence[str] = (),
) -> None:
    """Appends the newest version per key of ``versions`` to table ``name``."""
    spark = versions.sparkSession
    columns = spark.table(name).columns
    newest = latest_by_key(versions.select(*columns), list(keys), version, tiebreak_smallest)
    newest.write.insertInto(name)


def current_versions(
    spark: SparkSession,
    name: str,
    keys: Sequence[str],
    version: str = "dt_current_timestamp",
    tiebreak_smallest: Sequence[str] = (),
) -> DataFrame:
    """One row per key: its newest stored version (a shuffle-free read)."""
    return latest_by_key(spark.table(name), list(keys), version, tiebreak_smallest)


def compact_versions(
    spark: SparkSession,
    name: str,
    keys: Sequence[str],
    version: str = "dt_current_timestamp",
    tiebreak_smallest: Sequence[str] = (),
) -> None:
    """Rewrites the table to its current rows only.

    The current rows are checkpointed first, so the rewrite never reads the
    files it replaces.
    """
    checkpoint_root(spark)
    current = current_versions(spark, name, keys, version, tiebreak_smallest).checkpoint(eager=True)
    current.write.insertInto(name, overwrite=True)
