"""Connected components of a graph held as a table of edges.

Alternates two steps that rewire edges towards the smallest neighbour until
every component is a star around its smallest node. The number of steps
grows with the logarithm of a component's size, and no step gathers a
component, or the neighbours of a node, in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored


def _rewired(pairs: DataFrame) -> DataFrame:
    """For each node ``u``, its neighbours ``v`` and itself linked to the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    near = pairs.join(smallest, "u")
    own = smallest.select(F.col("u").alias("v"), "m")
    return near.select("v", "m", "u").unionByName(own.withColumn("u", F.col("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) of all nodes in ``edges``.

    ``edges`` has columns ``u`` and ``v`` of one type; direction, repeats and
    loops do not matter, and rows with a null are ignored.
    """
    links = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") < F.col("v")).alias("_n"))
    links = stored(links.filter("_n IS NOT NULL AND u != v").select("u", "v").distinct(), "edges")
    state = None
    while True:
        summary = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours move to the node's smallest neighbour ...
        large = _rewired(both).filter("v > u AND v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # ... then the smaller ones do, and the node itself.
        small = _rewired(large).filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = stored(small, "edges")
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
