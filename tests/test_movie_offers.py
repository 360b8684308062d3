"""Movie offers on ratings made up for the test: members like movies of their own kind."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict

import pytest

from lakeshore.plans import movie_offers

RATINGS = "user_id long, movieid long, timestamp long, rating double"


@pytest.fixture(scope="module")
def rated():
    rnd = random.Random(5)
    rows = {(u, m): (u, m, rnd.randrange(10_000), 4.5 if u % 2 == m % 2 else 1.0) for u in range(60) for m in rnd.sample(range(40), 12)}
    return list(rows.values()) + [(99, 3, 1, 2.0)]


@pytest.fixture(scope="module")
def job(spark, rated, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tastes"))
    odd = [(0, 500, 1, 5.0), (0, 1, None, 1.0), (None, 1, 1, 1.0), (1, 1, 1, None)]  # unknown movie and nulls
    repeated = [(u, m, t - 1, 3.0) for u, m, t, _ in rated[:50]] + rated[:50]
    movies = spark.createDataFrame([(m,) for m in [*range(41), 7]], "id long")
    offers = movie_offers.movie_offers_job(spark.createDataFrame(rated + odd + repeated, RATINGS), movies, path)
    return path, movies.withColumnRenamed("id", "movie_id"), offers.collect()


def test_offers_match_the_taste_and_skip_rated_movies(rated, job):
    seen, offers = defaultdict(set), defaultdict(list)
    for u, m, _, _ in rated:
        seen[u].add(m)
    for r in sorted(job[2]):
        offers[r.user_id].append(r)
    assert set(offers) == set(seen)
    for u, rows in offers.items():
        assert [r["rank"] for r in rows] == list(range(11))
        assert rows[0].movie_id in seen[u] and not seen[u] & {r.movie_id for r in rows[1:]}
        assert all(r.rating is None and 0.5 <= r.predicted <= 5 for r in rows[1:])
    liked = [r.user_id % 2 == r.movie_id % 2 for r in job[2] if r["rank"] in (1, 2, 3) and r.user_id != 99]
    assert sum(liked) > 0.95 * len(liked)


def test_latest_rating_is_held_out_and_predicted(rated, job):
    last = {}
    for u, m, t, value in sorted(rated, key=lambda r: (r[2], -r[1])):
        last[u] = (m, value)
    tested = {r.user_id: r for r in job[2] if r["rank"] == 0}
    assert {u: (r.movie_id, r.rating) for u, r in tested.items()} == last
    errors = [abs(r.predicted - r.rating) for u, r in tested.items() if u != 99]
    assert sum(errors) / len(errors) < 0.8  # always saying the mean misses by 1.75


def test_stored_tastes_give_the_same_offers_in_any_blocks(spark, rated, job):
    """Small blocks, compared with predicting every pair; one member is new and one has rated nearly all."""
    path, movies, _ = job
    users = [0, 1, 2, 99, 1000]
    seen = {(u, m) for u, m, _, _ in rated} | {(1000, m) for m in range(38)}
    members = spark.createDataFrame([(u,) for u in users], "user_id long")
    pairs = spark.createDataFrame([(u, m) for u in users for m in range(41) if (u, m) not in seen], "user_id long, movie_id long")
    predicted = {(r.user_id, r.movie_id): r.predicted for r in movie_offers.predict_ratings(spark, path, pairs).collect()}
    rows = movie_offers.offer_movies(
        spark, path, members, movies, spark.createDataFrame(sorted(seen), "user_id long, movie_id long"), 5, member_block=2, movie_block=6
    ).collect()
    for u in users:
        found = sorted((r["rank"], r.movie_id, r.predicted) for r in rows if r.user_id == u)
        best = sorted((p for (v, _), p in predicted.items() if v == u), reverse=True)[:5]
        assert [p for _, _, p in found] == pytest.approx(best, abs=1e-6)
        assert all(p == pytest.approx(predicted[u, m], abs=1e-6) for _, m, p in found)
    assert sum(r.user_id == 1000 for r in rows) == 3


def test_most_blocks_of_weak_movies_are_skipped(spark, tmp_path, monkeypatch):
    """Features made up for the test; the first member has none, so all movies fit alike, and the second has rated the strongest."""
    rnd = random.Random(8)
    tastes = {u: [rnd.gauss(0, 1) if u else 0.0 for _ in range(3)] for u in range(40)}
    features = {m: [float(int(64 * rnd.gauss(0, 1) * rnd.lognormvariate(0, 1))) / 64 for _ in range(3)] for m in range(600)}
    path = str(tmp_path / "tastes")
    spark.createDataFrame(list(tastes.items()), "user_id long, features array<float>").write.parquet(f"{path}/members")
    spark.createDataFrame(list(features.items()), "movie_id long, features array<float>").write.parquet(f"{path}/movies")
    spark.createDataFrame([(3.0, [0.0] * 3, [0.0] * 3)], "rating double, member array<float>, movie array<float>").write.parquet(f"{path}/average")
    strongest = sorted(features, key=lambda m: -sum(x * x for x in features[m]))
    rated = {(1, m) for m in strongest[:30]} | {(u, rnd.randrange(600)) for u in tastes for _ in range(9)}
    folder, compare = tmp_path / "compared", movie_offers._best_of_block
    folder.mkdir()

    def counting(k):
        best = compare(k)

        def counted(members, movies):
            (folder / uuid.uuid4().hex).write_text(str(len(members) * len(movies)))
            return best(members, movies)

        return counted

    monkeypatch.setattr(movie_offers, "_best_of_block", counting)
    members = spark.createDataFrame([(u,) for u in tastes], "user_id long")
    movies = spark.createDataFrame([(m,) for m in features], "movie_id long")
    rows = movie_offers.offer_movies(
        spark, path, members, movies, spark.createDataFrame(sorted(rated), "user_id long, movie_id long"), 5, member_block=15, movie_block=20
    ).collect()
    assert len(rows) == 5 * len(tastes)
    for u, taste in tastes.items():
        fits = {m: sum(a * b for a, b in zip(taste, f)) for m, f in features.items() if (u, m) not in rated}
        best = sorted(fits, key=lambda m: (-fits[m], m))[:5]
        assert [r.movie_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == u] == best
    assert sum(int(f.read_text()) for f in folder.iterdir()) < len(tastes) * len(features) / 2


def test_no_ratings_no_offers(spark, tmp_path):
    movies = spark.createDataFrame([(1,)], "id long")
    assert movie_offers.movie_offers_job(spark.createDataFrame([], RATINGS), movies, str(tmp_path / "tastes")).collect() == []
