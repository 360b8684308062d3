"""File readers for the lake zones.

Paths may be local folders or any Hadoop filesystem URI (s3a://, gs://,
abfs://, hdfs://); storage is chosen by the scheme, not by the reader.
Every reader can record which file each row came from, which is what
promotion, manifests and lineage reports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _with_source(df: DataFrame, column: str | None) -> DataFrame:
    if column is None:
        return df
    return df.withColumn(column, F.col("_metadata.file_name"))


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    source_column: str | None = "source_file",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """JSON Lines files below ``path`` (recursively), one row per line.

    With ``schema`` the fields are typed as declared and missing fields are
    NULL; without it Spark infers a schema merged across all files. Either
    way ``source_column`` names the file each line came from. ``mode`` is
    Spark's parse mode: PERMISSIVE (a malformed line becomes a row of
    NULLs), DROPMALFORMED or FAILFAST.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return _with_source(reader.json(path), source_column)


def read_json_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    source_column: str | None = "landing_file",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Landing files that each hold one JSON array; one row per element.

    The array stands on one line, which one task reads; an empty array
    yields no rows. A file whose array
    does not parse yields NULL rows (PERMISSIVE), no rows (DROPMALFORMED)
    or an error (FAILFAST).
    """
    df = spark.read.option("recursiveFileLookup", "true").option("mode", mode).schema(schema).json(path)
    return _with_source(df, source_column)


# CSV dialect shared by the writer and the reader: quotes doubled inside
# quoted fields, surrounding spaces kept, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Curated CSV with a header; quoted commas, quotes and line breaks intact.

    Without a schema the types are inferred (an extra pass over the data).
    ``multi_line`` allows line breaks inside quoted fields; it makes each
    file one task, so turn it off for large files known to have none.
    """
    options = dict(CSV_OPTIONS, header=str(header).lower(), multiLine=str(multi_line).lower())
    reader = spark.read.options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet dataset queried in place."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """An ORC dataset queried in place."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.orc(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text: column ``value``."""
    return spark.read.text(path)


def file_manifest(
    spark: SparkSession, path: str, glob: str = "*", rows_format: str | None = None
) -> DataFrame:
    """The files below ``path`` matching ``glob``: path, name, bytes, modified.

    Lists through Spark's file index (``binaryFile`` without reading
    contents). With ``rows_format`` (for example 'json') the files are also
    read in that format and a ``rows`` column counts the records of each.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    files = listing.select(
        F.col("path"),
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
    )
    if rows_format is None:
        return files
    records = (
        spark.read.format(rows_format)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .groupBy(F.col("_metadata.file_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counted = files.join(records, "path", "left")
    return counted.select("path", "name", "bytes", "modified", F.coalesce("rows", F.lit(0)).alias("rows"))
