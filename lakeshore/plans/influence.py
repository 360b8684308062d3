"""How reviewers influence each other through the stores they review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import sequence_number
from lakeshore.operators.versions import latest_by_key
from lakeshore.session import checkpoint_root
from lakeshore.sources import raw

PASSED_ON = 0.85


def rank_reviewers(links: DataFrame, tolerance: float = 0.0005, passed_on: float = PASSED_ON) -> DataFrame:
    """``user_id``, ``stores`` and ``score`` of all reviewers in ``links`` (user_id, business_id).

    Every reviewer starts with a share of 1 - ``passed_on``. In each step they
    spread what they last received evenly over their stores, and each store
    spreads it evenly over its reviewers, less what is lost. The score is all
    that a reviewer ever receives. Work per step grows with the links; the
    reviewers of a store are never paired.

    Once each reviewer's income shrinks by nearly the same factor from step to
    step, what is still to come is known within bounds. Steps end when these
    are closer than ``tolerance`` of every score.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("user_id", "business_id").dropna().distinct()
    by_user = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("stores"))
    by_store = links.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))
    # Each step moves all links, so they carry short numbers instead of ids.
    users = sequence_number(by_user, [F.col("user_id")], "reviewer").checkpoint()
    by_store = sequence_number(by_store, [F.col("business_id")], "store")
    links = links.join(by_store, "business_id").join(users.select("user_id", "reviewer"), "user_id")
    links = links.select("reviewer", "store", "reviewers").checkpoint()
    start = F.lit(1 - passed_on)
    state = users.select("reviewer", "stores", start.alias("income"), start.alias("score"))
    while True:
        given = state.select("reviewer", (F.col("income") / F.col("stores")).alias("part"))
        pools = links.join(given, "reviewer").groupBy("store").agg(F.sum("part").alias("pool"))
        received = links.join(pools, "store").groupBy("reviewer")
        received = received.agg((passed_on * F.sum(F.col("pool") / F.col("reviewers"))).alias("next"))
        # If no income shrinks by less than a factor now, none ever will.
        state = (
            state.join(received, "reviewer")
            .select("reviewer", "stores", F.col("next").alias("income"), (F.col("score") + F.col("next")).alias("score"), (F.col("next") / F.col("income")).alias("factor"))
            .checkpoint()
        )
        low, high, weight = state.agg(F.min("factor"), F.max("factor"), F.max(F.col("income") / F.col("score"))).first()
        if low is None:
            return users.select("user_id", "stores", F.lit(0.0).alias("score"))  # no links, no rows
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if weight * (most - least) / 2 <= tolerance:
                rest = F.col("income") * (least + most) / 2
                scores = state.select("reviewer", (F.col("score") + rest).alias("score"))
                return users.join(scores, "reviewer").select("user_id", "stores", "score")


def reviewer_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence score of every reviewer; the mean is 1."""
    reviews = raw.reviews(spark, root).select("review_id", "user_id", "business_id", "dt_current_timestamp")
    return rank_reviewers(latest_by_key(reviews, "review_id"))
