"""Quantile and audience sketches, influence scores and distances on small made-up rows."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timezone

import pytest

from lakeshore.plans.influence import rank_reviewers
from lakeshore.plans.neighbours import build_nearby_competitors
from lakeshore.plans.quantiles import FRACTIONS, add_sketches, read_quantiles
from lakeshore.schemas import BUSINESSES
from lakeshore.streaming import audience

DAY = 86_400_000


def test_quantiles_of_files_that_land_in_any_order(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(f"f{k % 7}", int(rnd.lognormvariate(5, 3)), rnd.choice([None, rnd.random()]), None, "x") for k in range(30_000)]
    df = spark.createDataFrame(rows, "landing_file string, a long, b double, nothing long, c string").repartition(4)
    path = str(tmp_path / "sketches")
    for files in ("f5", "f1"), ("f0", "f1", "f2", "f3"), tuple(f"f{k}" for k in range(7)):
        add_sketches(spark, df.filter(df.landing_file.isin(*files)), "t", path)
    found = {(r.column, r.fraction): r for r in read_quantiles(spark, path).collect()}
    assert len(found) == 3 * len(FRACTIONS)
    for column, values in (("a", [r[1] for r in rows]), ("b", [r[2] for r in rows if r[2] is not None])):
        for fraction in FRACTIONS:
            row = found[column, fraction]
            assert row["values"] == len(values) and row.value in set(values)
            assert sum(v < row.value for v in values) <= (fraction + 0.01) * len(values)
            assert sum(v <= row.value for v in values) >= (fraction - 0.01) * len(values)
    assert all((found["nothing", f]["values"], found["nothing", f].value) == (0, None) for f in FRACTIONS)


def test_audience_counts_users_once(spark, tmp_path):
    """A busy title and a rare one, with a file that lands late and one that lands twice."""
    rnd = random.Random(2)
    landing = tmp_path / "landing"
    landing.mkdir()
    seen = []
    for n, day in enumerate((0, 40, 20, 28, 27)):
        rows = [("movie", 1, rnd.randrange(3000)) for _ in range(1500)] + [("music", 1, day % 3), ("beer", 1, 5)]
        records = [{"kind": k, "item_id": i, "user_id": u, "dt_current_timestamp": day * DAY} for k, i, u in rows]
        (landing / f"f{n}.json").write_text(json.dumps(records))
        if n == 1:
            (landing / "again.json").write_text(json.dumps(records))
        seen += [(k, i, day, u) for k, i, u in rows if k != "beer"]
        audience.audience_job(spark, str(landing), str(tmp_path / "sketches"), str(tmp_path / "checkpoint"))
    found = audience.read_audience_trend(spark, str(tmp_path / "sketches")).collect()
    assert len(found) == len({r[:3] for r in seen})
    for r in found:
        day = (datetime(r.day.year, r.day.month, r.day.day, tzinfo=timezone.utc).timestamp() * 1000) // DAY
        days = [(d, u) for k, i, d, u in seen if (k, i) == (r.kind, r.item_id) and d <= day]
        assert r.users_28d == pytest.approx(len({u for d, u in days if d > day - 28}), rel=0.05)
        assert r.users_to_date == pytest.approx(len({u for _, u in days}), rel=0.05)


def test_influence_of_a_small_graph(spark):
    """Worked out by hand: two reviewers share one store, and one of them has another store alone."""
    links = spark.createDataFrame([("a", "s"), ("b", "s"), ("b", "t"), ("b", "t"), (None, "t"), ("c", "z")], "user_id string, business_id string")
    # a = 0.15 + 0.85 * (a + b / 2) / 2, and a + b = 2
    a = (0.15 + 0.425) / (1 - 0.425 / 2)
    found = {r.user_id: (r.stores, r.score) for r in rank_reviewers(links).collect()}
    assert {u: n for u, (n, _) in found.items()} == {"a": 1, "b": 2, "c": 1}
    assert [found[u][1] for u in "abc"] == pytest.approx([a, 2 - a, 1], rel=0.001)
    assert rank_reviewers(links.limit(0)).count() == 0


def test_influence_matches_plain_iteration(spark):
    """One store has half of all reviewers."""
    rnd = random.Random(4)
    links = {(u, 0 if rnd.random() < 0.3 else rnd.randrange(1, 60)) for u in range(200) for _ in range(rnd.randint(1, 6))}
    users, stores = ({k: [x for x in links if x[i] == k] for k in {x[i] for x in links}} for i in (0, 1))
    score = dict.fromkeys(users, 1.0)
    for _ in range(150):
        pools = {s: sum(score[u] / len(users[u]) for u, _ in own) for s, own in stores.items()}
        score = {u: 0.15 + 0.85 * sum(pools[s] / len(stores[s]) for _, s in own) for u, own in users.items()}
    found = rank_reviewers(spark.createDataFrame(sorted(links), "user_id long, business_id long")).collect()
    assert {r.user_id: r.score for r in found} == pytest.approx(score, rel=0.001)


def test_steps_of_influence_move_numbers_only(spark, monkeypatch):
    """Long ids are needed at the start and the end, not in every step."""
    links = spark.createDataFrame([(f"u{k % 7}", f"s{k % 5}") for k in range(20)], "user_id string, business_id string")
    kept, checkpoint = [], type(links).checkpoint

    def noted(df, *args, **kwargs):
        kept.append({kind for _, kind in df.dtypes})
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(links), "checkpoint", noted)
    assert rank_reviewers(links).count() == 7
    assert len(kept) > 4 and all("string" not in kinds for kinds in kept[3:])


def test_neighbours_match_all_pairs(spark):
    """Stores around a city, the 180th meridian and a pole; some at one spot, closed or without a trade."""
    rnd = random.Random(3)
    rows = []
    for k in range(400):
        lat, lon = rnd.choice([(48.0, 11.0), (0.0, 180.0), (89.8, 0.0)])
        lat = min(90.0, lat + rnd.uniform(-0.6, 0.6))
        lon = (lon + rnd.uniform(-0.6, 0.6) * (300 if lat > 89 else 1) + 180) % 360 - 180
        rows.append((f"b{k:03}", lat, lon, rnd.randint(2, 10) / 2, int(k % 9 > 0), rnd.choice(["x, y", "y , x,", "z", None, "", "y"])))
    rows += [(f"c{k}", 10.0, 10.0, 3.0, 1, "x, y, z") for k in range(3)]
    fields = ("business_id", "latitude", "longitude", "stars", "is_open", "categories")
    full = [[dict(zip(fields, row), dt_current_timestamp=1).get(f) for f in BUSINESSES.fieldNames()] for row in rows]

    def km(a, b):
        (p, q), (r, s) = ((math.radians(x[1]), math.radians(x[2])) for x in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    trades = {r[0]: {c.strip() for c in (r[5] or "").split(",")} - {""} for r in rows}
    stores = [r for r in rows if r[4]]
    found = {r.business_id: r for r in build_nearby_competitors(spark.createDataFrame(full, BUSINESSES)).collect()}
    assert len(found) == len(stores)
    for a in stores:
        near = [(km(a, b), b[0], b[3]) for b in stores if a is not b and trades[a[0]] & trades[b[0]] and km(a, b) <= 50]
        row = found[a[0]]
        assert (row.competitors, row.better) == (len(near), sum(stars > a[3] for *_, stars in near))
        if near:
            assert row.nearest_id == min(near)[1] and row.nearest_km == pytest.approx(min(near)[0], abs=1e-6)
            assert row.avg_stars == pytest.approx(sum(stars for *_, stars in near) / len(near))
        else:
            assert (row.nearest_id, row.nearest_km, row.avg_stars) == (None, None, None)
