"""Sharding over fixed virtual slots.

Every record is hashed into one of a few thousand slots, and a small stored
map says which shard owns which slot. The records never move between slots:
to even out the shards, whole slots change owner, and the edited map is
stored as the next version, so a reader of any version finds every record.

Balancing works on one row per slot. It leaves a slot with its owner while
that shard stays within an equal share of the bytes, and gives the rest,
largest first, to the shard with the least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import shared_folder
from lakeshore.operators.merge import table_exists

SLOTS = 4096
SHARDS = 16
MAP = "virtual_slot int, shard int, version int"


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: by its key, or by its text where it has none."""
    return F.pmod(F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes in each of all ``slots`` slots (0 for empty ones), from ``virtual_slot`` and ``size``."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["bytes"])


def first_map(spark: SparkSession, slots: int = SLOTS, shards: int = SHARDS) -> DataFrame:
    """Version 0 of the map: slots dealt out in turn."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(
        F.lit(0).alias("version"), slot.alias("virtual_slot"), F.pmod(slot, F.lit(shards)).alias("shard")
    )


def latest_map(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest version of the map in folder ``store``; None if there is none yet."""
    if not table_exists(spark, store):
        return None
    versions = spark.read.schema(MAP).parquet(store)
    newest = versions.agg(F.max("version")).first()[0]
    return None if newest is None else versions.filter(F.col("version") == newest)


def rebalanced(current: DataFrame, sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The next version of the map, with shards of nearly equal bytes.

    ``current`` is one version of the map and ``sizes`` has the bytes of its
    slots. Ties in size go by slot number, so equal inputs give equal maps.
    The fold below sees one entry per slot, never one per record.
    """
    slots = current.join(sizes, "virtual_slot").agg(
        F.max("version").alias("version"),
        F.sum("bytes").alias("total"),
        F.sort_array(
            F.collect_list(F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard"))
        ).alias("slots"),
    )

    def place(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        size = -slot["less"]
        stays = F.get(loads, slot["shard"]) + size <= F.ceil(F.col("total") / shards)
        least = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        owner = F.when(stays & (slot["shard"] < shards), slot["shard"]).otherwise(least)
        return F.struct(
            F.transform(loads, lambda load, i: F.when(i == owner, load + size).otherwise(load)).alias("loads"),
            F.concat(state["owners"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), owner.alias("shard")))).alias("owners"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("owners"),
    )
    owners = slots.select((F.col("version") + 1).alias("version"), F.aggregate("slots", start, place)["owners"].alias("owners"))
    return owners.select("version", F.inline("owners"))


def sharded(
    records: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = SHARDS,
    slots: int = SLOTS,
    store: str | None = None,
) -> DataFrame:
    """The shard of every record, balanced by bytes.

    One row per row of ``records``: its id, ``size`` (bytes of the text plus
    1; null text counts as none), ``text_crc32``, ``law``, ``shard``,
    ``virtual_slot``, ``map_version``, and ``slot``, its position within the
    shard from 0 without gaps. Repeated rows each take a position; other
    columns play no part. An empty table gives an empty result.

    ``store`` is the folder of the map. A run edits the newest version there
    and adds the result as the next one, so most records stay where earlier
    runs put them. Without a map there, ``first_map`` is stored first. If no
    folder is named, the run takes a new one below the shared checkpoint folder.
    """
    spark = records.sparkSession
    content = F.coalesce(F.col(text_col), F.lit(""))
    rows = records.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        slot_of(F.col(id_col), content, slots).alias("virtual_slot"),
    )
    store = store or shared_folder(spark, "slot-map")
    current = latest_map(spark, store)
    if current is None:
        first_map(spark, slots, shards).coalesce(1).write.partitionBy("version").mode("append").parquet(store)
        current = latest_map(spark, store)
    elif current.count() != slots:
        raise ValueError(f"the map in {store} does not have {slots} slots")
    # One file, so a version is there as a whole or not at all.
    edited = rebalanced(current, slot_bytes(rows, slots), shards).coalesce(1)
    edited.write.partitionBy("version").mode("append").parquet(store)
    latest = latest_map(spark, store)

    # A record's position: the rows of earlier slots of its shard, then its rank within the slot.
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
    owners = latest.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", "version", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("virtual_slot").orderBy("_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1)
    return ranked.join(F.broadcast(owners), "virtual_slot").select(
        F.col("_id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("before") + F.col("rank")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.col("version").alias("map_version"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return sharded(spark.read.parquet(f"{root}/documents.parquet"))
