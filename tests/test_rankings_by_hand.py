"""Store rankings and reconciliation on small hand-built tables."""

from __future__ import annotations

from lakeshore.plans.warehouse import build_gold_reviews, rank_stores, rank_stores_star
from lakeshore.schemas import GOLD_REVIEWS

# Made-up gold rows for the test: ties, a NULL city, case variants.
GOLD = (
    [("r%d" % i, "b1", "u1", 5, 0, "Alpha", "Town", "S", "Food", 1, 4.0, "U", 4.0, "rockstar") for i in range(3)]
    + [("s%d" % i, "b2", "u1", 5, 0, "Beta", None, "S", "Food", 1, 4.0, "U", 4.0, "rockstar") for i in range(3)]
    + [("t%d" % i, "b3", "u2", 5, 0, "Alpha", "town", "S", "Food", 1, 4.0, "U", 4.0, "Rockstar") for i in range(5)]
    + [("v%d" % i, "b4", "u3", 5, 0, "Gamma", "Town ", "S", "Food", 1, 4.0, "U", 4.0, None) for i in range(5)]
    + [("w1", "b5", "u1", 5, 0, "Delta", "Town", "S", "Food", 1, 4.0, "U", 4.0, "rockstar")]
)


def test_rank_stores_ties_nulls_and_case(spark):
    gold = spark.createDataFrame(GOLD, GOLD_REVIEWS)
    got = [tuple(r) for r in rank_stores(gold, k=10).collect()]
    assert got == [("Alpha", "Town", 3), ("Beta", None, 3), ("Delta", "Town", 1)]
    assert [tuple(r) for r in rank_stores(gold, k=1).collect()] == [("Alpha", "Town", 3)]
    assert rank_stores(gold.limit(0)).count() == 0


def test_star_ranking_by_name_multiplies_users(spark):
    fact = spark.createDataFrame(
        [("r1", "b1", "u1"), ("r2", "b1", "u2"), ("r3", "b2", "u1")], "review_id string, business_id string, user_id string"
    )
    stores = spark.createDataFrame(
        [("b1", "Ann", "Town"), ("b2", "Bob", None)], "business_id string, name string, city string"
    )
    users = spark.createDataFrame(
        [("u1", "Ann", 600), ("u2", "Ann", 900), ("u3", "Bob", 499), ("u4", None, 700)],
        "user_id string, name string, review_count long",
    )
    by_name = [tuple(r) for r in rank_stores_star(fact, stores, users, user_key="name").collect()]
    assert by_name == [("Ann", "Town", 4)]
    by_user = [tuple(r) for r in rank_stores_star(fact, stores, users, user_key="user_id").collect()]
    assert by_user == [("Ann", "Town", 2), ("Bob", None, 1)]


def test_gold_drops_unknown_and_null_keys(spark):
    fact = spark.createDataFrame(
        [("r1", "b1", "u1", 5, 1), ("r2", "bx", "u1", 4, 0), ("r3", "b1", None, 3, 0)],
        "review_id string, business_id string, user_id string, stars long, useful long",
    )
    stores = spark.createDataFrame(
        [("b1", "Shop", "Town", "ST", "Food", 10, 4.0)],
        "business_id string, name string, city string, state string, category string, review_count long, stars double",
    )
    users = spark.createDataFrame(
        [("u1", "Ann", 4.5, "rockstar")], "user_id string, name string, average_stars double, importance string"
    )
    gold = build_gold_reviews(fact, stores, users).collect()
    assert [r["review_id"] for r in gold] == ["r1"]
    assert gold[0]["store_category"] == "Food" and gold[0]["user_importance"] == "rockstar"


def test_star_ranking_by_user_id_equals_the_flagship(spark, root, odd_root):
    from lakeshore.plans import warehouse

    for folder in (root, odd_root):
        flagship = [tuple(r) for r in warehouse.top_stores(spark, folder).collect()]
        by_user = [tuple(r) for r in warehouse.top_stores_by_user_id(spark, folder).collect()]
        assert flagship == by_user and flagship


def test_valid_plus_quarantined_equals_input(spark, odd_root):
    from lakeshore.plans import conform
    from lakeshore.sources import raw

    checked = conform.reviews_conform(spark, odd_root)
    valid = checked.filter("reason IS NULL").count()
    rejected = checked.filter("reason IS NOT NULL").count()
    assert valid + rejected == raw.reviews(spark, odd_root).count() and rejected > 0
    ratings = conform.ratings_conform(spark, odd_root)
    assert ratings.count() == raw.ratings(spark, odd_root).distinct().count()
