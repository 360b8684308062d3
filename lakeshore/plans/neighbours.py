"""Competing stores nearby: a distance join over a grid of cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.versions import latest_by_key
from lakeshore.sources import raw

EARTH_KM = 6371.0

NEARBY_COMPETITORS_SQL = """
WITH s AS (SELECT business_id, latitude, longitude, stars, is_open, list_distinct(list_filter(
             list_transform(string_split(coalesce(categories, ''), ','), lambda x: trim(x)), lambda x: x <> '')) AS cats
           FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY dt_current_timestamp DESC) = 1),
o AS (SELECT * FROM s WHERE is_open = 1),
p AS (SELECT a.business_id, a.stars AS own, b.business_id AS other, b.stars,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
      FROM o a JOIN o b ON a.business_id <> b.business_id AND list_has_any(a.cats, b.cats)),
n AS (SELECT * FROM p WHERE km <= 50)
SELECT o.business_id, count(other) AS competitors, count(*) FILTER (n.stars > own) AS better, avg(n.stars) AS avg_stars,
       (SELECT other FROM n m WHERE m.business_id = o.business_id ORDER BY km, other LIMIT 1) AS nearest_id, min(km) AS nearest_km
FROM o LEFT JOIN n ON n.business_id = o.business_id GROUP BY o.business_id
"""


def _cells(km: float) -> list[Column]:
    """The cell of a place in a grid of cubes through the globe, ``km`` wide.

    Cubes need no special case at the poles or at the 180th meridian.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis * EARTH_KM / km).alias(name) for axis, name in zip(axes, "xyz", strict=True)]


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two aliased tables."""
    def half_sine(column: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(f"{b}.{column}") - F.col(f"{a}.{column}")) / 2), 2)

    level = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude"))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half_sine("latitude") + level * half_sine("longitude"))))


def build_nearby_competitors(businesses: DataFrame, km: float = 50) -> DataFrame:
    """Every open store with the open stores at most ``km`` away that share a category.

    Stores are filed by category and grid cell, and look into their own and
    the 26 cells around it, so only neighbours of one trade meet. The join is
    an equi-join: adaptive execution splits the cells of a big city. Its sides
    hold many rows a store, which size estimates miss, so neither may be
    broadcast. A pair that shares several categories is counted under the
    first one.
    """
    columns = ("business_id", "dt_current_timestamp", "latitude", "longitude", "stars", "is_open", "categories")
    entries = F.filter(F.transform(F.split("categories", ","), lambda c: F.trim(c)), lambda c: c != "")
    stores = latest_by_key(businesses.select(*columns), "business_id").filter("is_open = 1")
    stores = stores.select("business_id", "latitude", "longitude", "stars", F.array_distinct(entries).alias("trades"), *_cells(km))
    filed = stores.withColumn("trade", F.explode("trades"))
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    looking = filed
    for axis in "xyz":
        looking = looking.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    a, b = looking.alias("a"), filed.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("trade", "x", "y", "z")]
    once = F.array_min(F.array_intersect("a.trades", "b.trades")) == F.col("a.trade")
    pairs = (
        a.join(b.hint("merge"), [*same_cell, F.col("a.business_id") != F.col("b.business_id")])
        .filter(once)
        .select("a.business_id", F.col("a.stars").alias("own"), "b.stars", F.col("b.business_id").alias("id"), distance_km("a", "b").alias("km"))
        .filter(F.col("km") <= km)
    )
    found = pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("competitors"),
        F.count_if(F.col("stars") > F.col("own")).alias("better"),
        F.avg("stars").alias("avg_stars"),
        F.min(F.struct("km", "id")).alias("nearest"),
    )
    return stores.select("business_id").join(found, "business_id", "left").select(
        "business_id",
        F.coalesce("competitors", F.lit(0)).alias("competitors"),
        F.coalesce("better", F.lit(0)).alias("better"),
        "avg_stars",
        F.col("nearest.id").alias("nearest_id"),
        F.col("nearest.km").alias("nearest_km"),
    )


def nearby_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Competitors within 50 km of each open store, and whether they are rated better."""
    return build_nearby_competitors(raw.businesses(spark, root))
