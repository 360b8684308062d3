"""Append-only versioned tables: any arrival order, replays, shuffle-free reads."""

from __future__ import annotations

import itertools
import uuid

import pytest
from pyspark.sql import types as T

from lakeshore.operators.versioned import (
    append_versions,
    compact_versions,
    current_versions,
    declare_versioned_table,
)

SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("v", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("dt_current_timestamp", T.LongType()),
    ]
)
BATCHES = [
    [("a", 1, "old", 10), ("b", 1, "only", 10), ("a", 1, "old", 10)],
    [("a", 2, "new", 20), ("c", 7, None, 5)],
    [("c", 8, "late but newer", 6), ("a", 0, "older", 15)],
]
EXPECTED = [("a", 2, "new", 20), ("b", 1, "only", 10), ("c", 8, "late but newer", 6)]


def _table(spark, tmp_path):
    name = f"versions_{uuid.uuid4().hex[:8]}"
    declare_versioned_table(spark, name, str(tmp_path / name), SCHEMA, ["key"], buckets=4)
    return name


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_current_rows_whatever_the_order_and_replays(spark, tmp_path, order):
    name = _table(spark, tmp_path)
    for i in list(order) + [order[-1]]:
        append_versions(spark.createDataFrame(BATCHES[i], SCHEMA), name, ["key"])
    assert sorted(tuple(r) for r in current_versions(spark, name, ["key"]).collect()) == EXPECTED


def test_current_read_needs_no_shuffle(spark, tmp_path):
    name = _table(spark, tmp_path)
    append_versions(spark.createDataFrame(BATCHES[0], SCHEMA), name, ["key"])
    plan = current_versions(spark, name, ["key"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_compaction_keeps_current_rows_only(spark, tmp_path):
    name = _table(spark, tmp_path)
    for batch in BATCHES:
        append_versions(spark.createDataFrame(batch, SCHEMA), name, ["key"])
    assert spark.table(name).count() > 3
    compact_versions(spark, name, ["key"])
    assert spark.table(name).count() == 3
    assert sorted(tuple(r) for r in current_versions(spark, name, ["key"]).collect()) == EXPECTED


def test_redeclaring_picks_stored_versions_up(spark, tmp_path):
    name = _table(spark, tmp_path)
    append_versions(spark.createDataFrame(BATCHES[1], SCHEMA), name, ["key"])
    location = str(tmp_path / name)
    spark.sql(f"DROP TABLE {name}")
    declare_versioned_table(spark, name, location, SCHEMA, ["key"], buckets=4)
    assert sorted(r["key"] for r in current_versions(spark, name, ["key"]).collect()) == ["a", "c"]
