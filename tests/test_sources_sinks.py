"""Readers and writers round-trip awkward values; connectors fail clearly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T
from lakeshore.sources.files import file_manifest, read_json_batches, read_json_lines

CSV_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)

# Made-up business rows for the test, one per awkward case.
CSV_ROWS = [
    ("b1", "Comma, Inc.", "Lisbon", 4.5, 10),
    ("b2", 'Quote "The" Place', "  spaced  ", 3.0, 0),
    ("b3", "Line\nbreak", "Zürich", None, None),
    ("b4", None, "NA", 1.0, 2),
    ("b5", "Ünïcødé ☕", None, 5.0, 9_000_000_000),
]


def test_json_lines_merge_fields_across_files(spark, tmp_path):
    # Made-up reviewer records for the test; the second file lacks 'elite'.
    (tmp_path / "a.json").write_text(json.dumps({"user_id": "u1", "elite": "2019", "fans": 3}) + "\n")
    (tmp_path / "b.json").write_text(json.dumps({"user_id": "u2", "fans": 5}) + "\nnot json\n")
    inferred = read_json_lines(spark, str(tmp_path))
    rows = {r["user_id"]: r for r in inferred.collect() if r["user_id"]}
    assert rows["u1"]["elite"] == "2019" and rows["u2"]["elite"] is None
    assert rows["u1"]["source_file"] == "a.json" and rows["u2"]["source_file"] == "b.json"
    declared = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("fans", T.LongType())])
    typed = read_json_lines(spark, str(tmp_path), declared)
    assert dict(typed.dtypes)["fans"] == "bigint"
    assert typed.filter("user_id is not null").count() == 2


def test_json_batches_one_row_per_element(spark, tmp_path):
    (tmp_path / "ratings_1.json").write_text('[{"user_id": 1, "rating": 4.5}, {"user_id": 2, "rating": null}]')
    (tmp_path / "ratings_empty.json").write_text("[]")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("rating", T.DoubleType())])
    rows = sorted(tuple(r) for r in read_json_batches(spark, str(tmp_path), schema).collect())
    assert rows == [(1, 4.5, "ratings_1.json"), (2, None, "ratings_1.json")]


def test_file_manifest_lists_without_reading(spark, tmp_path):
    (tmp_path / "x_1.json").write_text("[]")
    (tmp_path / "y.csv").write_text("a\n")
    listed = {r["name"]: r["bytes"] for r in file_manifest(spark, str(tmp_path), "*.json").collect()}
    assert listed == {"x_1.json": 2}


def test_file_manifest_counts_records_per_file(spark, tmp_path):
    (tmp_path / "r_1.json").write_text('[{"a": 1}, {"a": 2}]')
    (tmp_path / "r_2.json").write_text("[]")
    listed = {r["name"]: r["rows"] for r in file_manifest(spark, str(tmp_path), "*.json", "json").collect()}
    assert listed == {"r_1.json": 2, "r_2.json": 0}


def test_malformed_records_by_mode(spark, tmp_path):
    # Made-up landing files for the test; the second line is deliberately broken.
    (tmp_path / "a.json").write_text('{"user_id": "u1"}\n{"user_id": \n')
    schema = T.StructType([T.StructField("user_id", T.StringType())])
    dropped = read_json_lines(spark, str(tmp_path), schema, mode="DROPMALFORMED")
    assert [r["user_id"] for r in dropped.collect()] == ["u1"]
    with pytest.raises(Exception):
        read_json_lines(spark, str(tmp_path), schema, mode="FAILFAST").collect()


def test_first_n_and_renaming(spark):
    from pyspark.sql import functions as F

    from lakeshore.operators.relational import first_n, project_renamed

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n long, s string")
    assert [r["n"] for r in first_n(df, 2, [F.col("n")]).collect()] == [1, 2]
    renamed = project_renamed(df, {"number": "n", "upper": F.upper("s")})
    assert renamed.columns == ["number", "upper"] and sorted(r["upper"] for r in renamed.collect()) == ["A", "B", "C"]


def test_file_manifest_with_no_matching_file_is_empty(spark, tmp_path):
    (tmp_path / "only.csv").write_text("a\n")
    assert file_manifest(spark, str(tmp_path), "*.json").count() == 0
