"""Movies offered to members by the taste that their ratings show.

Ratings are explained by a few hidden features of members and movies (Spark's
alternating least squares). The learned features are stored, so offers for new
members or a changed catalogue need no new learning.

The best offer may be any movie, but a movie with weak features fits nobody very
well. So members are first compared with the block of movies whose features are
strongest, and then only with blocks where a better fit than the last of their
offers so far is possible. Members and movies of a block meet in tasks that keep
only its best movies for each member. The offers are those of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.ranking import sequence_number, top_k_per_group
from lakeshore.operators.versions import latest_by_key
from lakeshore.session import checkpoint_root, join_path

FEATURES = 8
# How strongly features are drawn towards none, for each rating that shows them.
CAUTION = 0.2
LOWEST, HIGHEST = 0.5, 5.0
# Members and movies that meet in one task, and members compared at a time.
MEMBER_BLOCK, MOVIE_BLOCK, COMPARED = 10_000, 5_000, 500


def latest_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id``, ``movie_id``, ``timestamp``, ``rating``: what each member last said of a movie in the catalogue.

    Of ratings given at the same time the greatest counts; those without a value don't.
    """
    given = ratings.select("user_id", F.col("movieid").alias("movie_id"), "timestamp", "rating").dropna()
    known = movies.select(F.col("id").alias("movie_id")).distinct()
    return latest_by_key(given, ["user_id", "movie_id"], "timestamp", [-F.col("rating")]).join(known, "movie_id", "left_semi")


def learn_tastes(rated: DataFrame, path: str, features: int = FEATURES, caution: float = CAUTION) -> None:
    """Learns from ``rated`` (user_id, movie_id, rating; one row per pair) and stores the result below ``path``.

    ``members`` and ``movies`` hold the features by id. ``average`` has one
    row: the mean rating, and the features of an average member and movie.
    """
    checkpoint_root(rated.sparkSession)
    rated = rated.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).checkpoint()
    mean = rated.agg(F.coalesce(F.avg("rating"), F.lit((LOWEST + HIGHEST) / 2))).first()[0]
    # The learner takes 32-bit ids, so both sides are numbered.
    members, movies = (
        sequence_number(rated.select(key).distinct(), [F.col(key)], number).withColumn(number, F.col(number).cast("int"))
        for key, number in (("user_id", "member"), ("movie_id", "movie"))
    )
    if rated.isEmpty():
        learned = [ids.withColumn("features", F.array().cast("array<float>")).drop(n) for ids, n in ((members, "member"), (movies, "movie"))]
    else:
        numbered = rated.join(members, "user_id").join(movies, "movie_id")
        # Checkpointed, so that a lost executor's rows come back in the same order.
        numbered = numbered.select("member", "movie", (F.col("rating") - mean).cast("float").alias("rating")).checkpoint()
        als = ALS(rank=features, regParam=caution, maxIter=15, userCol="member", itemCol="movie", ratingCol="rating", seed=1)
        model = als.fit(numbered)
        learned = [
            ids.join(found.withColumnRenamed("id", n), n).drop(n)
            for ids, n, found in ((members, "member", model.userFactors), (movies, "movie", model.itemFactors))
        ]
    for name, table in zip(("members", "movies"), learned):
        table.write.mode("overwrite").parquet(join_path(path, name))
    averages = [
        table.agg(F.array(*[F.coalesce(F.avg(F.get("features", F.lit(i))), F.lit(0.0)).cast("float") for i in range(features)]).alias(name))
        for name, table in zip(("member", "movie"), learned)
    ]
    one_row = averages[0].join(F.broadcast(averages[1]))  # each side is one row
    one_row.select(F.lit(float(mean)).alias("rating"), "member", "movie").write.mode("overwrite").parquet(join_path(path, "average"))


def _with_features(spark: SparkSession, path: str, df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with the stored features of ``key`` as column ``name``; an unknown id has those of an average one."""
    average = spark.read.parquet(join_path(path, "average")).first()[name]
    known = spark.read.parquet(join_path(path, f"{name}s")).withColumnRenamed("features", name)
    return df.join(known, key, "left").withColumn(name, F.coalesce(name, F.lit(average).cast("array<float>")))


def _on_scale(rating: Column) -> Column:
    return F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), rating))


def predict_ratings(spark: SparkSession, path: str, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, movie_id, ...) with the rating that the tastes stored below ``path`` predict."""
    mean = spark.read.parquet(join_path(path, "average")).first()["rating"]
    both = _with_features(spark, path, _with_features(spark, path, pairs, "user_id", "member"), "movie_id", "movie")
    products = F.zip_with("member", "movie", lambda a, b: a.cast("double") * b)
    fit = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return both.select(*pairs.columns, _on_scale(mean + fit).alias("predicted"))


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(members: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if members.empty or movies.empty:
            return pd.DataFrame({"user_id": [], "movie_id": [], "fit": []})
        movies = movies.sort_values("movie_id")
        ids, features = movies["movie_id"].to_numpy(), np.stack(movies["movie"]).astype(float).T
        found = []
        for start in range(0, len(members), COMPARED):
            some = members.iloc[start : start + COMPARED]
            fit = np.stack(some["member"]).astype(float) @ features
            for row, rated in zip(fit, some["rated"]):
                if rated is not None:
                    at = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
                    row[at[ids[at] == rated]] = -np.inf
            least = some["least"].to_numpy(float, copy=True)
            unset = np.isneginf(least)
            if unset.any():
                last = len(ids) - min(k, len(ids))
                least[unset] = np.partition(fit[unset], last, axis=1)[:, last]
            member, movie = np.nonzero((fit >= least[:, None]) & (fit > -np.inf))
            values = fit[member, movie]
            order = np.lexsort((movie, -values, member))
            first = np.searchsorted(member, member)  # ``member`` ascends, before and after sorting
            order = order[np.arange(len(order)) - first < k]
            found.append(pd.DataFrame({
                "user_id": some["user_id"].to_numpy()[member[order]], "movie_id": ids[movie[order]], "fit": values[order]
            }))
        return pd.concat(found)

    return best


def _best_of_blocks(left: DataFrame, right: DataFrame, k: int, member_block: int) -> DataFrame:
    """The ``k`` best movies of each block ``q`` for each member that ``left`` lists there.

    The members of a block are dealt into places of about ``member_block``,
    each with a copy of the block's movies.
    """
    left = left.checkpoint()
    places = left.groupBy("q").agg(F.ceil(F.count(F.lit(1)) / member_block).cast("int").alias("places"))  # one row for each block
    left = left.join(F.broadcast(places), "q").withColumn("p", F.pmod(F.xxhash64("user_id"), "places").cast("int"))
    right = right.join(F.broadcast(places), "q").select(
        "movie_id", "movie", F.col("q").alias("block"), F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place")
    )
    return left.groupBy("q", "p").cogroup(right.groupBy("block", "place")).applyInPandas(
        _best_of_block(k), "user_id long, movie_id long, fit double"
    )


def _strength(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def offer_movies(
    spark: SparkSession, path: str, members: DataFrame, movies: DataFrame, rated: DataFrame, k: int = 10,
    member_block: int = MEMBER_BLOCK, movie_block: int = MOVIE_BLOCK,
) -> DataFrame:
    """``user_id``, ``rank``, ``movie_id``, ``predicted``: the ``k`` movies each member is likely to rate best.

    ``members`` has ``user_id``, ``movies`` has ``movie_id``, and ``rated``
    (user_id, movie_id) names movies that a member isn't offered. The tastes
    are those stored below ``path``. Ties go to the smaller movie id. A member
    with fewer than ``k`` unrated movies gets them all.
    """
    checkpoint_root(spark)
    members, movies = members.select("user_id").dropna().distinct(), movies.select("movie_id").dropna().distinct()
    strong = _with_features(spark, path, movies, "movie_id", "movie").withColumn("strength", _strength("movie"))
    numbered = sequence_number(strong, [F.desc("strength"), F.col("movie_id")], "number")
    right = numbered.withColumn("q", F.floor((F.col("number") - 1) / movie_block).cast("int")).drop("number").checkpoint()
    # At most one block of movies is listed for a member at a time.
    seen = rated.join(right.select("movie_id", "q"), "movie_id").groupBy("user_id", "q").agg(F.collect_set("movie_id").alias("rated"))
    left = _with_features(spark, path, members, "user_id", "member").withColumn("reach", _strength("member")).checkpoint()

    anything = F.lit(float("-inf"))
    first = left.select("user_id", "member", F.lit(0).alias("q"), anything.alias("least")).join(seen, ["user_id", "q"], "left")
    best = _best_of_blocks(first, right.filter("q = 0"), k, member_block).checkpoint()
    blocks = right.filter("q > 0").groupBy("q").agg(F.max("strength").alias("strength"), F.min("movie_id").alias("smallest"))
    # The last of k movies found so far; another one must fit better, or as well with a smaller id.
    last = best.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct((-F.col("fit")).alias("misfit"), "movie_id")).alias("last"))
    last = last.filter(F.col("n") == k).select("user_id", (-F.col("last.misfit")).alias("least"), F.col("last.movie_id").alias("last_id"))
    # No fit exceeds the product of both strengths, but for rounding.
    most = F.col("reach") * F.col("strength") * (1 + 1e-9)
    better = F.col("least").isNull() | (most > F.col("least")) | ((most == F.col("least")) & (F.col("smallest") < F.col("last_id")))
    further = (
        left.join(last, "user_id", "left")
        .join(F.broadcast(blocks), better)
        .select("user_id", "member", "q", F.coalesce("least", anything).alias("least"))
        .join(seen, ["user_id", "q"], "left")
    )
    best = best.unionByName(_best_of_blocks(further, right, k, member_block))
    ranked = top_k_per_group(best, ["user_id"], [F.desc("fit"), F.col("movie_id")], k)
    mean = spark.read.parquet(join_path(path, "average")).first()["rating"]
    return ranked.select("user_id", "rank", "movie_id", _on_scale(mean + F.col("fit")).alias("predicted"))


def movie_offers_job(ratings: DataFrame, movies: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Learns tastes, stores them below ``path``, and offers each member ``k`` movies.

    Each member's latest rating is kept from the learner. It is returned as
    rank 0 beside its prediction, which shows how far offers can be trusted;
    offers have no ``rating``.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    rated = latest_ratings(ratings, movies).checkpoint()
    held_out = latest_by_key(rated, "user_id", "timestamp", ["movie_id"])
    learn_tastes(rated.join(held_out, ["user_id", "movie_id"], "left_anti"), path)
    tested = predict_ratings(spark, path, held_out.select("user_id", "movie_id", "rating"))
    offers = offer_movies(spark, path, held_out, movies.select(F.col("id").alias("movie_id")), rated, k)
    columns = ("user_id", "rank", "movie_id", "predicted", "rating")
    return tested.withColumn("rank", F.lit(0)).select(*columns).unionByName(
        offers.withColumn("rating", F.lit(None).cast("double")).select(*columns)
    )
