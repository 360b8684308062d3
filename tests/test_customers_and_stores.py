"""Customer profiles, joint sales, business history and store trends on small made-up tables."""

from __future__ import annotations

from datetime import date

from lakeshore.plans.customers import build_cross_sell, build_member_profile
from lakeshore.plans.landing_zone import zone_file_listing
from lakeshore.plans.stores import RECORD, build_business_history, build_store_monthly_trend

ACTIVITY = "user_id long, kind string, item_id long, price double, dt_current_timestamp long"


def test_profile_counts_each_record_once_and_keeps_idle_members(spark):
    members = [(1, "A", 10), (1, "B", 20), (1, "C", 20), (2, "D", 10)]
    activity = [
        (1, "beer", 7, 2.5, 1000),
        (1, "beer", 7, 2.5, 1000),  # landed twice
        (1, "beer", 7, 2.5, 2000),
        (1, "food", 7, None, 1000),
        (1, "movie", 3, None, 1000),
        (1, "music", 3, None, 1000),
        (9, "beer", 7, 1.0, 9000),  # not a member
    ]
    got = build_member_profile(
        spark.createDataFrame(members, "user_id long, country string, dt_current_timestamp long"),
        spark.createDataFrame(
            [(1, 1, "ACTIVE", 5000), (1, 1, "ACTIVE", 5000), (2, 1, "Blocked", 1000)],
            "id long, user_id long, status string, dt_current_timestamp long",
        ),
        spark.createDataFrame(activity, ACTIVITY),
        spark.createDataFrame([], "uid string, user_id long, dt_current_timestamp long"),
        spark.createDataFrame([(1, None, 100)] * 2, "user_id long, rating double, dt_current_timestamp long"),
    ).orderBy("user_id")
    rows = [tuple(r) for r in got.drop("last_seen").collect()]
    assert rows == [(1, "B", 2, 1, 2, 3, 5.0, 0, 1, 0, 0), (2, "D", 0, 0, 0, 0, 0.0, 0, 0, 0, 0)]
    seen = got.selectExpr("unix_millis(last_seen) AS ms").collect()
    assert [r["ms"] for r in seen] == [5000, None]


def test_cross_sell_ranks_by_shared_buyers_then_product(spark):
    bought = [(1, "beer", 1), (2, "beer", 1), (1, "food", 1), (2, "food", 1), (1, "beer", 2), (3, "coffee", 5), (1, "movie", 1)]
    rows = [(u, kind, item, 1.0, 1) for u, kind, item in bought * 2]
    got = build_cross_sell(spark.createDataFrame(rows, ACTIVITY)).orderBy("kind", "item_id", "rank").collect()
    assert [(r["kind"], r["item_id"], r["rank"], r["other_kind"], r["other_item_id"], r["buyers"], r["shared"]) for r in got] == [
        ("beer", 1, 1, "food", 1, 2, 2),
        ("beer", 1, 2, "beer", 2, 2, 1),
        ("beer", 2, 1, "beer", 1, 1, 1),
        ("beer", 2, 2, "food", 1, 1, 1),
        ("food", 1, 1, "beer", 1, 2, 2),
        ("food", 1, 2, "beer", 2, 2, 1),
    ]
    assert (got[0]["share"], got[0]["lift"]) == (1.0, 1.5)
    assert build_cross_sell(spark.createDataFrame([], ACTIVITY)).count() == 0


def test_history_opens_a_period_only_when_the_record_changes(spark):
    def version(at, **changed):
        record = dict.fromkeys(RECORD) | {"name": "N", "stars": 4.0} | changed
        return ("b", at, *[record[c] for c in RECORD])

    kinds = {"latitude": "double", "longitude": "double", "stars": "double", "review_count": "long", "is_open": "long"}
    schema = "business_id string, dt_current_timestamp long, " + ", ".join(f"{c} {kinds.get(c, 'string')}" for c in RECORD)
    versions = [version(4000, stars=4.0), version(1000), version(2000), version(2000), version(3000, stars=3.5)]
    got = build_business_history(spark.createDataFrame(versions, schema)).orderBy("version")
    rows = got.selectExpr("version", "stars", "unix_millis(valid_from)", "unix_millis(valid_to)").collect()
    assert [tuple(r) for r in rows] == [(1, 4.0, 1000, 3000), (2, 3.5, 3000, 4000), (3, 4.0, 4000, None)]


def test_trend_uses_latest_versions_with_valid_dates(spark):
    reviews = [
        ("r1", "b", 1, "2020-01-31", 1),
        ("r1", "b", 5, "2020-01-31 10:00:00", 2),
        ("r2", "b", 2, "2020-03-01", 1),
        ("r3", "b", 4, "2020-03-02", 1),
        ("r4", "b", 4, "2020-02-30", 1),
        ("r5", "b", 4, None, 1),
    ]
    schema = "review_id string, business_id string, stars long, date string, dt_current_timestamp long"
    got = build_store_monthly_trend(spark.createDataFrame(reviews, schema)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        ("b", date(2020, 1, 1), 1, 5.0, 1, 5.0, None),
        ("b", date(2020, 3, 1), 2, 3.0, 3, 11 / 3, -2.0),
    ]


def test_listing_counts_lines_arrays_and_empty_files(spark, tmp_path):
    for folder, name, text in [
        ("a", "lines 1%.json", '{"x": 1}\n{"x": 2}\n'),
        ("a", "empty.json", ""),
        ("b", "array.json", '[{"x": 1},{"x": 2},{}]'),
        ("b", "none.json", "[]"),
        ("b", "_SUCCESS", ""),
    ]:
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_text(text)
    got = sorted(tuple(r) for r in zone_file_listing(spark, str(tmp_path)).collect())
    assert got == [("a", "empty.json", 0, 0), ("a", "lines 1%.json", 18, 2), ("b", "array.json", 22, 3), ("b", "none.json", 2, 0)]
