"""As-of lookup: for every event, the version of its entity that was valid then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MILLIS = 86_400_000


def version_as_of(events: DataFrame, versions: DataFrame, key: str, at: str, span: int = DAY_MILLIS) -> DataFrame:
    """Columns ``key``, ``at`` and ``version``: the greatest ``at`` in ``versions`` up to that of the events.

    One row for each distinct pair of key and time in ``events``, so events of
    one moment are looked up once; ``version`` is null where none was valid
    yet. Times are integers, and equal times match. Events never meet all
    versions of their key: both are put in order within ``span`` units of
    time, and only the newest version of each span is carried on to later
    ones. A key that most events name is thus spread over its spans.
    """
    moments = events.select(key, at).distinct().withColumn("_version", F.lit(None).cast("long"))
    known = versions.select(key, at, F.col(at).alias("_version"))
    rows = moments.withColumn("_event", F.lit(True)).unionByName(known.withColumn("_event", F.lit(False)))
    rows = rows.withColumn("_span", F.floor(F.col(at) / span))

    within = Window.partitionBy(key, "_span").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_own", F.max("_version").over(within)).filter("_event")

    spans = rows.groupBy(key, "_span").agg(F.max("_version").alias("_newest"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.max("_newest").over(earlier).alias("_carried"))
    return found.join(carried, [key, "_span"]).select(key, at, F.coalesce("_own", "_carried").alias("version"))
