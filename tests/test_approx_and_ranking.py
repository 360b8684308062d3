"""Approximate counts stay within 5%; rankings and dense numbering are exact."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeshore.operators.ranking import modal_value, sequence_number, top_k_per_group
from lakeshore.plans import catalogue
from tests.conftest import rows_of


def test_title_audience_approx_is_close(spark, root):
    exact = {(r[0], r[1]): r[2] for r in rows_of(catalogue.title_audience(spark, root))}
    approx = {(r[0], r[1]): r[2] for r in rows_of(catalogue.title_audience_approx(spark, root))}
    assert exact.keys() == approx.keys()
    for key, users in exact.items():
        assert abs(approx[key] - users) <= 0.05 * users, key


def test_sequence_number_is_dense_and_ordered(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 50) for _ in range(5000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long").repartition(7)
    numbered = sequence_number(df, [F.col("v").desc(), F.col("k").asc()], "pos").collect()
    got = sorted((r["pos"], r["k"]) for r in numbered)
    expected_order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    assert [k for _, k in got] == expected_order
    assert [p for p, _ in got] == list(range(1, len(values) + 1))


def test_sequence_number_on_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert sequence_number(df, [F.col("k")], "pos").count() == 0


def test_top_k_per_group_breaks_ties_and_handles_small_groups(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 4, 1)]
    df = spark.createDataFrame(rows, "g string, id long, score long")
    got = sorted(
        tuple(r)
        for r in top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 2)
        .select("g", "rank", "id")
        .collect()
    )
    assert got == [("a", 1, 3), ("a", 2, 1), ("b", 1, 4)]


def test_modal_value_ties_go_to_smallest(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (2, "z"), (2, None), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = dict(tuple(r) for r in modal_value(df, ["k"], F.col("v"), "m").collect())
    assert got == {1: "a", 2: "z"}


def test_approx_distinct_is_exact_for_small_groups_and_close_for_large(spark):
    from lakeshore.operators.distinct import approx_distinct

    small = spark.range(0, 3000).select((F.col("id") % 100).alias("g"), (F.col("id") % 37).alias("v"))
    large = spark.range(0, 300_000).select(F.lit(1000).cast("long").alias("g"), F.col("id").alias("v"))
    nulls = spark.createDataFrame([(None, 1), (None, 2), (None, None)], "g long, v long")
    df = small.unionByName(large).unionByName(nulls)
    got = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "v", "n").collect()}
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for g, n in exact.items():
        if n < 256:
            assert got[g] == n, g
        else:
            assert abs(got[g] - n) <= 0.05 * n, g
    assert got[None] == 2
