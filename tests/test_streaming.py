"""Streams over small hand-written landing files: restarts, replays, late files."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from lakeshore.plans.catalogue import build_title_ratings
from lakeshore.schemas import ACTIVITY, MOVIES, RATINGS, REVIEWS
from lakeshore.streaming import ingest, rollups, upserts
from tests.conftest import rows_of

# Made-up landing records for the tests.


def _rating(user, movie, rating, ts, landed):
    return {"user_id": user, "movieid": movie, "rating": rating, "timestamp": ts, "dt_current_timestamp": landed}


def _land_array(folder, name, records):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(json.dumps(records))


def _land_lines(folder, name, records):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in records))


def test_landing_ingest_reads_each_file_once_across_restarts(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _land_array(landing, "ratings_2021_6_1_0_0_0.json", [_rating(1, 10, 4.5, 900000000, 1622505600000)])
    ingest.landing_stream_ingest_job(spark, str(landing), out, ckpt)
    _land_array(landing, "ratings_2021_5_1_0_0_0.json", [_rating(2, 10, 7.5, 900000001, 1619827200000),
                                                         _rating(3, 11, None, 900000002, 1619827200000)])
    ingest.landing_stream_ingest_job(spark, str(landing), out, ckpt)
    ingest.landing_stream_ingest_job(spark, str(landing), out, ckpt)
    rows = spark.read.parquet(out)
    assert rows.count() == 3
    first = rows.filter("user_id = 1").first()
    assert first["landing_file"] == "ratings_2021_6_1_0_0_0.json"
    assert first["event_time"].timestamp() == 900000000
    assert first["ingest_time"].timestamp() == 1622505600.0


def test_many_new_files_are_listed_in_few_tasks(spark, tmp_path):
    for n in range(60):
        _land_array(tmp_path / "landing", f"ratings_{n}.json", [_rating(n, 10, 4.5, 900000000, 1622505600000)])
    out = str(tmp_path / "raw")
    query = ingest.landing_stream_ingest_job(spark, str(tmp_path / "landing"), out, str(tmp_path / "ckpt"))
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(out).count() == 60


def _review(rid, business, user, stars, landed, text="ok"):
    return {"review_id": rid, "user_id": user, "business_id": business, "stars": stars, "useful": 0, "funny": 0,
            "cool": 0, "text": text, "date": "2020-01-01", "dt_current_timestamp": landed}


@pytest.mark.parametrize("versioned", [False, True], ids=["merged", "versioned"])
def test_review_upsert_keeps_newest_version_whatever_the_arrival(spark, tmp_path, versioned):
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "reviews"), str(tmp_path / "ckpt")
    name = f"reviews_{uuid.uuid4().hex[:8]}" if versioned else None
    _land_lines(landing, "review_2.json", [_review("r1", "b1", "u1", 5, 200, "new"), _review("r2", "b1", "u2", 3, 200)])
    upserts.review_stream_upsert_job(spark, str(landing), table, ckpt, buckets=4, table=name)
    _land_lines(landing, "review_1.json", [_review("r1", "b1", "u1", 1, 100, "old"), _review("r3", "b2", None, 4, 100)])
    upserts.review_stream_upsert_job(spark, str(landing), table, ckpt, buckets=4, table=name)
    upserts.review_stream_upsert_job(spark, str(landing), table, ckpt, buckets=4, table=name)
    current = upserts.read_curated_reviews(spark, table, name)
    got = {r["review_id"]: r for r in current.collect()}
    assert set(got) == {"r1", "r2", "r3"}
    assert got["r1"]["text"] == "new" and got["r1"]["landing_file"] == "review_2.json"
    assert current.columns == REVIEWS.fieldNames()


@pytest.mark.parametrize("versioned", [False, True], ids=["merged", "versioned"])
def test_gold_stream_hides_a_review_whose_newest_version_loses_its_store(spark, tmp_path, versioned):
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "gold"), str(tmp_path / "ckpt")
    name = f"gold_{uuid.uuid4().hex[:8]}" if versioned else None
    business = spark.createDataFrame(
        [("b1", "Shop", "Town", "ST", "Food", None, 10, 4.0)],
        "business_id string, name string, city string, state string, category string, subcategories string, "
        "review_count long, stars double",
    )
    users = spark.createDataFrame(
        [("u1", "Ann", 600, 1, 1, 4.5, "rockstar", None)],
        "user_id string, name string, review_count long, useful long, fans long, average_stars double, "
        "importance string, yelping_since timestamp_ntz",
    )
    _land_lines(landing, "review_1.json", [_review("r1", "b1", "u1", 5, 100), _review("r2", "b1", "u1", 4, 100)])
    upserts.gold_reviews_stream_job(spark, str(landing), business, users, table, ckpt, buckets=4, table=name)
    _land_lines(landing, "review_2.json", [_review("r2", "b-unknown", "u1", 4, 200)])
    upserts.gold_reviews_stream_job(spark, str(landing), business, users, table, ckpt, buckets=4, table=name)
    gold = upserts.read_gold(spark, table, name).collect()
    assert [(r["review_id"], r["store_name"], r["user_importance"]) for r in gold] == [("r1", "Shop", "rockstar")]


def test_gold_stream_reads_only_what_it_needs(spark, tmp_path, capsys):
    """Also with repeated records and records without a review, a store or a reviewer."""
    landing, places = tmp_path / "landing", [str(tmp_path / "gold"), str(tmp_path / "ckpt")]
    business = spark.createDataFrame(
        [("b1", "Shop"), ("b2", None)], "business_id string, name string"
    ).selectExpr("*", "'T' AS city", "'S' AS state", "'F' AS category", "1L AS review_count", "4D AS stars")
    users = spark.createDataFrame([("u1", "Ann")], "user_id string, name string").selectExpr(
        "*", "4.5D AS average_stars", "'normal' AS importance"
    )
    records = [_review("r1", "b1", "u1", 5, 200), _review("r1", "b2", "u1", 1, 100), _review("r2", None, "u1", 4, 100),
               _review("r3", "b1", None, 4, 100), _review(None, "b2", "u1", 2, 100), _review("r4", "b2", "u1", 3, 100)]
    _land_lines(landing, "review_1.json", records + records[:2])
    query = upserts.gold_reviews_stream_job(spark, str(landing), business, users, *places, buckets=4)
    query.explain()
    assert "review_id:string" in (plan := capsys.readouterr().out) and "text:string" not in plan
    # A run without new files reads no dimension.
    unreadable = F.raise_error(F.lit("read")).cast("string")
    upserts.gold_reviews_stream_job(
        spark, str(landing), business.withColumn("name", unreadable), users.withColumn("name", unreadable), *places, buckets=4
    )
    gold = upserts.read_gold(spark, places[0]).collect()
    assert {(r["review_id"], r["store_name"], r["review_stars"]) for r in gold} == {("r1", "Shop", 5), (None, None, 2), ("r4", None, 3)}
    assert len(gold) == 3


def test_title_ratings_stream_equals_batch(spark, tmp_path):
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "titles"), str(tmp_path / "ckpt")
    movies = spark.createDataFrame(
        [(10, "Ten", "TEN", None, 5, 1, 1, "movies_1.json"), (10, "Ten v2", "TEN", None, 9, 1, 2, "movies_2.json"),
         (11, "Eleven", "ELEVEN", "2000-01-01", 3, 1, 1, "movies_1.json")],
        MOVIES,
    )
    batches = [
        ("ratings_b.json", [_rating(1, 10, 4.0, 1, 2000), _rating(2, 11, 0.0, 1, 2000), _rating(3, 99, 5.0, 1, 2000)]),
        ("ratings_a.json", [_rating(4, 10, 3.0, 1, 1000), _rating(5, 11, 2.5, 1, 1000), _rating(6, 10, None, 1, 1000)]),
    ]
    all_rows = []
    for name, records in batches:
        _land_array(landing, name, records)
        all_rows += [dict(r, landing_file=name) for r in records]
        rollups.title_ratings_stream_job(spark, str(landing), table, ckpt, buckets=4)
    rollups.title_ratings_stream_job(spark, str(landing), table, ckpt, buckets=4)
    streamed = sorted(rows_of(rollups.read_title_ratings(spark, table, movies)))
    ratings = spark.createDataFrame(all_rows, RATINGS)
    batch = build_title_ratings(ratings, movies, spark.createDataFrame([], ACTIVITY))
    expected = sorted(tuple(r)[1:] for r in rows_of(batch))
    assert streamed == expected == [(10, "Ten v2", 2, 3.5), (11, "Eleven", 1, 2.5)]
    # A new title shows without another rating.
    renamed = movies.unionByName(spark.createDataFrame([(11, "XI", "XI", None, 3, 1, 5, "movies_3.json")], MOVIES))
    assert {r["title"] for r in rollups.read_title_ratings(spark, table, renamed).collect()} == {"Ten v2", "XI"}


def test_window_counts_include_late_files(spark, tmp_path):
    feeds = {"ratings": (str(tmp_path / "ratings"), RATINGS)}
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    hour = 1622505600000
    _land_array(tmp_path / "ratings", "ratings_late_hour.json",
                [_rating(1, 10, 4.0, 1, hour + 3_600_000), _rating(1, 11, 4.0, 1, hour + 3_600_000)])
    rollups.ingest_window_counts_job(spark, feeds, state, ckpt)
    _land_array(tmp_path / "ratings", "ratings_early_a.json", [_rating(1, 10, 4.0, 1, hour + 5)])
    _land_array(tmp_path / "ratings", "ratings_early_b.json", [_rating(2, 10, 4.0, 1, hour + 7),
                                                               _rating(1, 12, 4.0, 1, hour + 7)])
    rollups.ingest_window_counts_job(spark, feeds, state, ckpt)
    rollups.ingest_window_counts_job(spark, feeds, state, ckpt)
    got = {
        int(r["window_start"].timestamp() * 1000): (r["records"], r["files"], r["users"])
        for r in rollups.read_window_counts(spark, state).collect()
    }
    assert got == {hour: (3, 2, 2), hour + 3_600_000: (2, 1, 1)}
    assert spark.read.parquet(state + "/files").filter(F.col("feed") == "ratings").count() == 3
    # A replayed batch rewrites its own partition instead of adding rows.
    assert spark.read.parquet(state + "/files").select("batch_id").distinct().count() == 2


def test_continuous_trigger_returns_a_running_query(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _land_array(landing, "ratings_1.json", [_rating(1, 10, 4.5, 900000000, 1622505600000)])
    query = ingest.landing_stream_ingest_job(spark, str(landing), out, ckpt, every="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(out).count() == 1


def test_gold_batch_prunes_dimensions_with_a_broadcast_of_its_keys(spark, root):
    from lakeshore.plans.warehouse import build_dim_business, build_dim_users

    # A small batch of reviews stands in for one micro-batch.
    batch = spark.read.parquet(f"{root}/reviews.parquet").limit(20)
    businesses = build_dim_business(spark.read.parquet(f"{root}/businesses.parquet"))
    users = build_dim_users(spark.read.parquet(f"{root}/reviewers.parquet"))
    rows = upserts.gold_rows_for(batch, businesses, users)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LeftSemi") == 2 and "BroadcastExchange" in plan
    # The latest versions are picked once, not again for the keys they name.
    assert plan.count("SortAggregate(key=[review_id") == 2  # partial and final
    assert rows.count() == batch.select("review_id").distinct().count()
