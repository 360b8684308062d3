"""Reports on what lies in the landing zone."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _empty_files(spark: SparkSession, zone_path: str) -> DataFrame:
    """Files of 0 bytes in the folders of a zone. Spark's readers leave them out, so each folder is listed by a task."""
    uri = "file://" + zone_path[len("file:"):] if zone_path.startswith("file:/") and "://" not in zone_path else zone_path
    system, top = pafs.FileSystem.from_uri(uri)
    folders = [(f.base_name,) for f in system.get_file_info(pafs.FileSelector(top)) if f.type == pafs.FileType.Directory]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                system, top = pafs.FileSystem.from_uri(uri)
                found = system.get_file_info(pafs.FileSelector(f"{top}/{folder}"))
                names = [f.base_name for f in found if f.is_file and f.size == 0 and f.base_name[0] not in "_."]
                yield pa.RecordBatch.from_pydict(
                    {"folder": pa.array([folder] * len(names), pa.string()), "file": pa.array(names, pa.string())}
                )

    return spark.createDataFrame(folders, "folder string").mapInArrow(listed, "folder string, file string")


def zone_file_listing(spark: SparkSession, zone_path: str) -> DataFrame:
    """Every JSON file in the folders of ``zone_path``, with its bytes and records.

    Empty files are listed with 0 records, so they show. Files whose names
    start with ``_`` or ``.`` (markers, checksums) are not listed. Sizes come
    from the file index; only the count of records reads the files.
    """
    path = F.col("_metadata.file_path").alias("path")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(zone_path)
        .select(path, F.split("path", "/").alias("parts"), F.col("length").alias("bytes"))
    )
    records = (
        spark.read.option("recursiveFileLookup", "true")
        .schema("record string")
        .json(zone_path)
        .groupBy(path)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    filled = files.join(records, "path", "left").select(
        F.element_at("parts", -2).alias("folder"),
        F.element_at("parts", -1).alias("file"),
        "bytes",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )
    none = F.lit(0).cast("bigint")
    return filled.unionByName(_empty_files(spark, zone_path).select("folder", "file", none.alias("bytes"), none.alias("records")))
