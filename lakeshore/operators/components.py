"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root


def _both_ways(links: DataFrame) -> DataFrame:
    """Each link and its reverse; the links, often costly to find, are worked out once."""
    a, b = F.col("a"), F.col("b")
    return links.select(F.inline(F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))))


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``head``, the smallest member of its group, for all ids in ``links`` (a, b).

    Every pass points each id at the smallest id that it or its neighbours
    point at, and then at what that one points at, so chains shorten by half.
    A pass moves one row per link; ids with very many links are combined
    before the shuffle.
    """
    checkpoint_root(links.sparkSession)
    edges = _both_ways(links.select("a", "b").filter("a != b")).distinct().checkpoint()
    heads = edges.groupBy(F.col("a").alias("member")).agg(F.least(F.min("b"), F.first("a")).alias("head")).checkpoint()
    while True:
        near = edges.join(heads.withColumnRenamed("member", "b"), "b").groupBy(F.col("a").alias("member")).agg(F.min("head").alias("near"))
        # A head learns what its members have seen, too.
        told = near.join(heads, "member").groupBy(F.col("head").alias("member")).agg(F.min("near").alias("told"))
        best = heads.join(near, "member").join(told, "member", "left")
        best = best.select("member", "head", F.least("head", "near", "told").alias("target"))
        onward = heads.select(F.col("member").alias("target"), F.col("head").alias("next"))
        moved = best.join(onward, "target").select("member", "head", F.least("target", "next").alias("new")).checkpoint()
        heads = moved.select("member", F.col("new").alias("head"))
        if moved.filter("new != head").isEmpty():
            return heads
