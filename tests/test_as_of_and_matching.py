"""As-of lookups, linked groups and store matching against plain Python.

Names and addresses are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeshore.operators.as_of import version_as_of
from lakeshore.operators.components import linked_groups
from lakeshore.operators.fuzzy import filing_keys, is_similar, lookup_keys
from lakeshore.plans.same_stores import keyed_spellings, match_stores


def test_version_as_of_matches_a_search(spark):
    """One key has most events; versions lie before, between, at and after them."""
    rnd = random.Random(1)
    events = [(rnd.choice("aaaaaabcd"), rnd.randrange(1000)) for _ in range(3000)]
    versions = [(key, rnd.randrange(100, 1100)) for key in "aabbbbx" for _ in range(20)]
    columns = "k string, t long"
    events_df = spark.createDataFrame(events, columns)
    found = version_as_of(events_df, spark.createDataFrame(versions, columns), "k", "t", span=50)
    expected = {(k, t, max((v for key, v in versions if key == k and v <= t), default=None)) for k, t in events}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert version_as_of(events_df, spark.createDataFrame([], columns), "k", "t").filter("version IS NOT NULL").count() == 0


def test_events_of_one_key_are_spread(spark):
    """No task orders more than one span of the key that all events name."""
    events = spark.range(20_000).select(F.lit("hot").alias("k"), F.col("id").alias("t"))
    found = version_as_of(events, events.filter("t % 100 = 0"), "k", "t", span=500)
    assert found.filter("version = t - t % 100").count() == 20_000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_span" in plan.split("Window", 2)[2]


def edited(text: str, rnd: random.Random, edits: int) -> str:
    for _ in range(edits):
        k = rnd.randint(0, len(text))
        text = rnd.choice([text[:k] + rnd.choice("abé") + text[k:], text[:k] + text[k + 1 :], text[:k] + "b" + text[k + 1 :]])
    return text


def test_similar_texts_share_a_key(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choices("abé ", k=rnd.randint(0, 25))) for _ in range(5000)]
    pairs = spark.createDataFrame([(t, edited(t, rnd, rnd.randint(0, 2))) for t in texts], "a string, b string")
    shared = F.arrays_overlap(filing_keys(F.col("a")), lookup_keys(F.col("b")))
    assert pairs.filter(is_similar(F.col("a"), F.col("b"))).count() == 5000
    assert pairs.filter(~shared).count() == 0


def test_linked_groups(spark):
    links = [(1, 2), (3, 2), (9, 8), (8, 9), (5, 5)] + [(k + 1, k) for k in range(100, 180)] + [(500, k) for k in range(501, 560)]
    found = {r.member: r["head"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8} | {k: 100 for k in range(100, 181)} | {k: 500 for k in range(500, 560)}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_are_worked_out_once(spark):
    """Also with links that repeat, lead back to their start or lack an end."""
    links, seen = [(1, 2), (2, 1), (1, 2), (3, 3), (None, 1), (4, None), (2, 5)], spark.sparkContext.accumulator(0)

    def noted(link):
        seen.add(1)
        return link

    found = linked_groups(spark.createDataFrame(spark.sparkContext.parallelize(links).map(noted), "a long, b long"))
    assert {r.member: r["head"] for r in found.collect()} == {1: 1, 2: 1, 5: 1}
    assert seen.value == len(links)


def test_no_side_of_the_store_match_has_hundreds_of_keys(spark):
    row = ("a", "the corner grill and bar", "1250 north main street", None)
    sides = keyed_spellings(spark.createDataFrame([row], "node string, name string, address string, city string"))
    assert all(0 < side.count() <= 3 * 19 for side in sides)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_stores_match_all_pairs(spark):
    """Spellings of 40 stores, a chain with many branches in one street, short names and missing values."""
    rnd = random.Random(5)
    rows = []
    for k in range(40):
        name, address = "".join(rnd.choices("abcdefgh ", k=12)), f"{rnd.randint(1, 99)} {''.join(rnd.choices('mnopq', k=8))} st"
        for _ in range(4):
            rows.append((edited(name, rnd, rnd.randint(0, 1)), edited(address, rnd, rnd.randint(0, 1)), rnd.choice(["x", "X ", None])))
    rows += [("grill", f"{n} main street", "y") for n in range(1, 120, 7)]
    rows += [("ab", "1 a", "y"), ("b", "1 b", "y"), ("ab", "", "y"), ("ab", None, "y"), (None, "1 a", "y"), ("ab", "1  A ", "Y"), ("ab", "1 a", None)]
    rows = [(f"id{k:03}", *row) for k, row in enumerate(rows)]
    plain = lambda t: None if t is None else " ".join(part for part in t.lower().split(" ") if part)
    tidy = [(i, *map(plain, row)) for i, *row in rows]
    head = {r[0]: r[0] for r in rows}

    def root(i):
        return i if head[i] == i else root(head[i])

    for n, (i, name, address, city) in enumerate(tidy):
        for j, other, place, town in tidy[:n]:
            if city == town and address and place and name is not None and other is not None:
                if distance(address, place) <= 2 and distance(name, other) <= 2:
                    a, b = sorted((root(i), root(j)))
                    head[b] = a
    heads = {i: root(i) for i in head}
    found = match_stores(spark.createDataFrame(rows, "record_id string, name string, address string, city string").repartition(5))
    rows = {r.record_id: (r.store_id, r.records) for r in found.collect()}
    assert rows == {i: (h, list(heads.values()).count(h)) for i, h in heads.items()}
