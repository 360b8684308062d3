"""Stored results that files change as they land: rankings by day and member sessions.

Rows are made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeshore.schemas import BUSINESSES, RATINGS, REVIEWERS, REVIEWS, SUBSCRIPTIONS
from lakeshore.streaming import live_ranking, sessions

DAY = 86_400_000
START = 1_620_000_000_000


def land(folder, name, records):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(json.dumps(r) for r in records) + "\n")


def table(spark, schema, rows):
    return spark.createDataFrame([[r.get(f) for f in schema.fieldNames()] for r in rows], schema)


def plain_ranking(files, stores, users, k):
    """Counts all reviews afresh for every day."""
    rows = [r for records in files for r in records]
    day = lambda r: datetime.fromtimestamp(r["dt_current_timestamp"] / 1000, timezone.utc).date()
    out = []
    for today in {day(r) for r in rows}:
        latest = {}
        for r in sorted((r for r in rows if day(r) <= today), key=lambda r: r["dt_current_timestamp"]):
            latest[r["review_id"]] = r
        q = Counter(stores[r["business_id"]] for r in latest.values() if r["business_id"] in stores and r["user_id"] in users)
        ranked = sorted((-n, name, city is None, city or "") for (name, city), n in q.items())[:k]
        out += [(today, i, name, None if missing else city, -n) for i, (n, name, missing, city) in enumerate(ranked, 1)]
    return sorted(out, key=repr)


def test_ranking_equals_a_fresh_count_after_every_file(spark, tmp_path):
    """Files land late and twice, and re-sent reviews move to other stores and users."""
    rnd = random.Random(3)
    stores = {f"b{i}": (f"store {i // 2}", None if i % 3 == 0 else f"city {i % 2}") for i in range(8)}
    businesses = table(spark, BUSINESSES, [
        {"business_id": b, "name": name, "city": city, "dt_current_timestamp": START} for b, (name, city) in stores.items()
    ])
    reviewers = table(spark, REVIEWERS, [{"user_id": f"u{i}", "review_count": 500 if i % 2 else 499} for i in range(6)])
    users = {f"u{i}" for i in range(6) if i % 2}
    files = []
    for day in (3, 1, 2, 7, 5):
        landed = START + day * DAY + rnd.randrange(DAY // 2)
        ids = rnd.sample(range(40), 25)
        files.append([
            {"review_id": f"r{i}", "business_id": rnd.choice([*stores, "unknown"]), "user_id": rnd.choice(["u1", "u2", "u3", None]),
             "stars": 3, "text": "", "dt_current_timestamp": landed} for i in ids
        ])
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    done = []
    for n, records in enumerate([*files, None, files[0]]):
        if records:  # the last one is an earlier file under another name
            land(landing, f"file_{n}.json", records + records[:3])
            done.append(records)
        live_ranking.live_ranking_job(spark, str(landing), businesses, reviewers, state, str(tmp_path / "checkpoint"), k=3)
        found = sorted((tuple(r) for r in live_ranking.read_live_ranking(spark, state).collect()), key=repr)
        assert found == plain_ranking(done, stores, users, 3)


def test_replayed_batch_changes_nothing(spark):
    """Versions known from earlier batches cancel out."""
    versions = spark.createDataFrame(
        [("r1", START, "b1", "u1", True), ("r1", START + 2 * DAY, "b2", "u1", True), ("r2", START, "b1", "u1", False)],
        "review_id string, dt_current_timestamp long, business_id string, user_id string, known boolean",
    )
    stores = spark.createDataFrame([("b1", "one", "c"), ("b2", "two", "c")], "business_id string, store_name string, store_city string")
    users = spark.createDataFrame([("u1",)], "user_id string")
    assert [(r.store_name, r.delta) for r in live_ranking.signed_changes(versions, stores, users).collect()] == [("one", 1)]
    assert live_ranking.signed_changes(versions.filter("known"), stores, users).count() == 0


def held(versions):
    """Signed counts by store and day: each version counts until the next one of its review."""
    out = Counter()
    for review in {v[0] for v in versions}:
        rows = sorted((v for v in versions if v[0] == review), key=lambda v: v[1] or 0)  # without a time: the oldest
        for row, following in zip(rows, [*rows[1:], None]):
            if row[3] == "u1" and row[2]:
                for at, delta in ((row[1], 1), (following and following[1], -1)):
                    if at:
                        out[row[2], datetime.fromtimestamp(at / 1000, timezone.utc).date()] += delta
    return out


def test_changes_are_what_new_versions_add_to_known_ones(spark):
    """Also for versions without a review, a time, a store or a user."""
    rnd = random.Random(7)
    keys = {(rnd.choice([None, *"abcdefgh"]), rnd.choice([None, *range(12)])) for _ in range(80)}
    rows = [
        (r, None if t is None else START + t * DAY // 2, rnd.choice(["b1", "b2", None]), rnd.choice(["u1", "u1", "u2", None]), rnd.random() < 0.5)
        for r, t in sorted(keys, key=repr)
    ]
    versions = spark.createDataFrame(
        rows, "review_id string, dt_current_timestamp long, business_id string, user_id string, known boolean"
    )
    stores = spark.createDataFrame([("b1", "b1", "c"), ("b2", "b2", "c")], "business_id string, store_name string, store_city string")
    users = spark.createDataFrame([("u1",)], "user_id string")
    changes = live_ranking.signed_changes(versions, stores, users)
    # The versions are read, dealt by review and put in order once.
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(review_id") == plan.count("Window [") == 1
    expected = held(rows)
    expected.subtract(held([r for r in rows if r[4]]))
    assert {(r.store_name, r.day): r.delta for r in changes.collect()} == {k: n for k, n in expected.items() if n}


def test_ranking_run_without_new_files_reads_no_stores(spark, tmp_path):
    businesses = table(spark, BUSINESSES, [{"business_id": "b", "name": "store", "dt_current_timestamp": START}])
    reviewers = table(spark, REVIEWERS, [{"user_id": "u", "review_count": 500}])
    review = {"review_id": "r", "business_id": "b", "user_id": "u", "stars": 3, "text": "", "dt_current_timestamp": START}
    land(tmp_path / "landing", "file.json", [review])
    places = [str(tmp_path / name) for name in ("state", "checkpoint")]
    live_ranking.live_ranking_job(spark, str(tmp_path / "landing"), businesses, reviewers, *places)
    unreadable = F.raise_error(F.lit("read")).cast("string")
    live_ranking.live_ranking_job(
        spark, str(tmp_path / "landing"), businesses.withColumn("name", unreadable), reviewers.withColumn("user_id", unreadable), *places
    )
    assert [(r.store_name, r.q) for r in live_ranking.read_live_ranking(spark, places[0]).collect()] == [("store", 1)]


def plain_sessions(records, gap):
    """(user, start, end, records, ratings, feeds), going through each member's records in order."""
    out, last = [], None
    for user, at, feed in sorted(records):
        if last and last[0] == user and at - last[2] <= gap:
            last[2:] = [at, last[3] + 1, last[4] + (feed == "ratings"), last[5] | {feed}]
        else:
            last = [user, at, at, 1, int(feed == "ratings"), {feed}]
            out.append(last)
    return sorted((*s[:5], len(s[5])) for s in out)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_equal_a_fresh_pass_after_every_file(spark, tmp_path, seed):
    """Late files extend sessions, join two into one, and fall between others."""
    rnd = random.Random(seed)
    feeds = {"ratings": (str(tmp_path / "ratings"), RATINGS), "subscriptions": (str(tmp_path / "subscriptions"), SUBSCRIPTIONS)}
    for name in feeds:
        (tmp_path / name).mkdir()
    hours = [0, 24, 60, 12, 84, 48, 36, 200, 223]  # in order of arrival; exactly a day apart is one session
    seen = []
    for n, hour in enumerate([*hours, None]):
        if hour is not None:
            feed, at = rnd.choice(list(feeds)), START + hour * sessions.HOUR_MILLIS
            number = "movieid" if feed == "ratings" else "id"
            rows = [{"user_id": user, number: k, "dt_current_timestamp": at} for k, user in enumerate([1, 1, rnd.choice([2, 3])])]
            land(tmp_path / feed, f"file_{n}.json", rows + rows[:1])  # a repeated record counts once
            seen += [(r["user_id"], at, feed) for r in rows]
        sessions.member_sessions_job(spark, feeds, str(tmp_path / "sessions"), str(tmp_path / "checkpoint"))
        found = sessions.read_sessions(spark, str(tmp_path / "sessions")).collect()
        millis = lambda t: int(t.replace(tzinfo=timezone.utc).timestamp() * 1000)
        found = sorted((r.user_id, millis(r.started_at), millis(r.ended_at), r.records, r.ratings, r.feeds) for r in found)
        assert found == plain_sessions(seen, DAY)
