"""Catalog tables: namespaces, external tables over files, managed loads.

Tables are declared with explicit column types, so readers of the catalog
(Spark SQL, or engines sharing the metastore) see the serving schema rather
than whatever the files happen to hold. VARCHAR(n) columns make Spark
reject longer values on insert instead of truncating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def column_ddl(schema: T.StructType, widths: dict[str, int] | None = None) -> str:
    """``name type, ...`` for a schema; string columns named in ``widths`` become VARCHAR(n)."""
    widths = widths or {}
    cols = []
    for f in schema.fields:
        sql_type = f"VARCHAR({widths[f.name]})" if f.name in widths else f.dataType.simpleString()
        cols.append(f"`{f.name}` {sql_type}")
    return ", ".join(cols)


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(name)}{where}")


def declare_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    widths: dict[str, int] | None = None,
) -> None:
    """(Re)declares ``name`` over the files at ``path`` with a fixed schema.

    Dropping an external table forgets its definition; the files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} ({column_ddl(schema, widths)}) USING {fmt} LOCATION '{path}'")


def declare_managed_table(
    spark: SparkSession, name: str, schema: T.StructType, fmt: str = "orc", widths: dict[str, int] | None = None
) -> None:
    """Creates a managed table in its namespace's location if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({column_ddl(schema, widths)}) USING {fmt}")


def overwrite_into(df: DataFrame, name: str, schema: T.StructType) -> None:
    """Replaces the table's contents with ``df`` (columns matched by name)."""
    df.select(*schema.fieldNames()).write.insertInto(name, overwrite=True)


def compute_column_statistics(spark: SparkSession, name: str) -> None:
    """Table and per-column statistics for the cost-based optimizer."""
    spark.sql(f"ANALYZE TABLE {quote(name)} COMPUTE STATISTICS FOR ALL COLUMNS")


def count_through(spark: SparkSession, name: str) -> DataFrame:
    """One row: the table name (without namespace) and COUNT(*) read through the catalog."""
    short = name.split(".")[-1]
    return spark.sql(f"SELECT '{short}' AS `table`, count(*) AS `rows` FROM {quote(name)}")
