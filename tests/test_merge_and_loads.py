"""Keyed merges converge whatever the order; loads replace rather than append."""

from __future__ import annotations

import itertools
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.merge import merge_into, read_table
from lakeshore.plans import loads, pipelines
from lakeshore.sinks import catalog
from lakeshore.schemas import DIM_USERS
from tests.conftest import rows_of

SCHEMA = "key string, v long, note string, dt_current_timestamp long"

BATCHES = [
    [("a", 1, "old", 10), ("b", 1, "only", 10), ("a", 1, "old", 10)],
    [("a", 2, "new", 20), ("c", 7, None, 5)],
    [("c", 8, "late but newer", 6), ("a", 0, "older", 15)],
]
EXPECTED = {("a", 2, "new", 20), ("b", 1, "only", 10), ("c", 8, "late but newer", 6)}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_newest_version_wins_in_any_order_and_replays_are_harmless(spark, tmp_path, order):
    table = str(tmp_path / f"t-{uuid.uuid4().hex[:6]}")
    for i in list(order) + [order[0]]:
        merge_into(spark, spark.createDataFrame(BATCHES[i], SCHEMA), table, ["key"], "dt_current_timestamp", buckets=4)
    assert set(rows_of(read_table(spark, table).select("key", "v", "note", "dt_current_timestamp"))) == EXPECTED


def test_update_wins_without_version(spark, tmp_path):
    table = str(tmp_path / "derived")
    merge_into(spark, spark.createDataFrame([("a", 1), ("b", 2)], "key string, n long"), table, ["key"], buckets=2)
    merge_into(spark, spark.createDataFrame([("a", 5)], "key string, n long"), table, ["key"], buckets=2)
    assert sorted(rows_of(read_table(spark, table))) == [("a", 5), ("b", 2)]


def test_star_schema_rerun_replaces_contents(spark, root, tmp_path):
    out = str(tmp_path / "star")
    args = [f"{root}/reviewers.parquet", f"{root}/businesses.parquet", f"{root}/reviews.parquet", out, "star_rerun"]
    first = sorted(rows_of(loads.star_schema_load_job(spark, *args)))
    second = sorted(rows_of(loads.star_schema_load_job(spark, *args)))
    assert first == second
    assert spark.table("star_rerun.fact_reviews").count() == dict(first)["fact_reviews"]


def test_declared_width_rejects_long_values(spark, tmp_path):
    catalog.ensure_namespace(spark, "widths", str(tmp_path / "widths.db"))
    catalog.declare_external_table(
        spark, "widths.dm_users", str(tmp_path / "dm_users"), DIM_USERS, "parquet", {"name": 5}
    )
    too_long = spark.createDataFrame(
        [("u1", "abcdefgh", 1, 1, 1, 1.0, "normal", None)],
        "user_id string, name string, review_count long, useful long, fans long, average_stars double, "
        "importance string, yelping_since timestamp_ntz",
    )
    with pytest.raises(Exception) as err:
        catalog.overwrite_into(too_long, "widths.dm_users", DIM_USERS)
    assert "length" in str(err.value).lower() or "EXCEED" in str(err.value)


def test_gold_orc_load_reruns_and_records_statistics(spark, root, tmp_path):
    from lakeshore.plans.warehouse import gold_reviews

    files = str(tmp_path / "gold")
    loads.publish_gold_files(gold_reviews(spark, root), files)
    warehouse = str(tmp_path / "gold_orc.db")
    first = rows_of(loads.gold_orc_load_job(spark, files, warehouse, database="gold_orc_test"))
    second = rows_of(loads.gold_orc_load_job(spark, files, warehouse, database="gold_orc_test"))
    assert first == second and first[0][1] == spark.read.parquet(files).count()
    stats = spark.sql("DESCRIBE TABLE EXTENDED gold_orc_test.ds_gold_reviews_full_orc store_name").collect()
    assert any(r[0] == "distinct_count" for r in stats)
    assert os.listdir(files)


def test_a_table_keeps_its_number_of_buckets(spark, tmp_path):
    table = str(tmp_path / "buckets")
    for n, buckets in enumerate((16, 64, 3)):
        batch = spark.createDataFrame([(f"k{i}", n) for i in range(50)], "key string, n long")
        merge_into(spark, batch, table, ["key"], buckets=buckets)
    assert sorted(rows_of(read_table(spark, table))) == sorted((f"k{i}", 2) for i in range(50))


def test_retired_files_are_recorded_not_deleted(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text('{"x": 1}\n')
    files = spark.read.json(str(landing)).select(F.col("_metadata.file_name").alias("file"))
    ledger = str(tmp_path / "ledger")
    recorded = pipelines.record_retired(spark, files, ledger, "test")
    assert [r["file"] for r in recorded.collect()] == ["a.json"]
    assert (landing / "a.json").exists()


def test_promotion_skips_promoted_files_and_notes_those_removed_since(spark, tmp_path):
    import json

    from lakeshore.schemas import BUSINESSES

    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name, lines):
        # Made-up business lines for the test.
        records = [
            {f: None for f in BUSINESSES.fieldNames()}
            | {"business_id": b, "name": n, "landing_file": name, "line_no": i, "dt_current_timestamp": 1,
               "is_open": 1, "latitude": 0.0, "longitude": 0.0, "stars": 4.0, "review_count": 1}
            for i, (b, n) in enumerate(lines, start=1)
        ]
        (landing / name).write_text("".join(json.dumps(r) + "\n" for r in records + records[:1]))

    paths = [str(tmp_path / p) for p in ("processing", "ledger", "retired")]
    land("business_1.json", [("b1", "One"), ("b2", "Two")])
    assert pipelines.promote_zone_job(spark, str(landing), paths[0], paths[1], retire=True, retired_path=paths[2]) == 1
    assert [r["retired_at"] for r in pipelines.promotion_ledger(spark, paths[1], paths[2]).collect()] == [None]
    (landing / "business_1.json").unlink()
    land("business_2.json", [("b3", "Three")])
    assert pipelines.promote_zone_job(spark, str(landing), paths[0], paths[1], retire=True, retired_path=paths[2]) == 1
    assert pipelines.promote_zone_job(spark, str(landing), paths[0], paths[1]) == 0
    promoted = pipelines.read_promoted(spark, paths[0], paths[1]).select("landing_file", "line_no", "business_id").collect()
    assert sorted(tuple(r) for r in promoted) == [
        ("business_1.json", 1, "b1"), ("business_1.json", 2, "b2"), ("business_2.json", 1, "b3")
    ]
    ledger = pipelines.promotion_ledger(spark, paths[1], paths[2]).collect()
    assert {r["landing_file"]: r["retired_at"] is None for r in ledger} == {"business_1.json": False, "business_2.json": True}
    assert all(r["retired_at"] is None or r["retired_at"] >= r["promoted_at"] for r in ledger)
    assert (landing / "business_2.json").exists()


def test_compaction_keeps_rows_and_shrinks_files(spark, tmp_path):
    from lakeshore.operators.merge import compact_buckets

    table = str(tmp_path / "many_files")
    for i in range(6):
        batch = spark.createDataFrame([(f"k{i}-{j}", i, "x", i) for j in range(20)], SCHEMA)
        merge_into(spark, batch, table, ["key"], "dt_current_timestamp", buckets=2)
    before = sorted(rows_of(read_table(spark, table)))
    files = spark.read.parquet(table).select(F.col("_metadata.file_path")).distinct().count()
    assert files > 2
    assert compact_buckets(spark, table, max_files=1) == 2
    assert sorted(rows_of(read_table(spark, table))) == before
    assert spark.read.parquet(table).select(F.col("_metadata.file_path")).distinct().count() == 2


def test_review_elt_reads_json_lines_like_parquet(spark, root, tmp_path):
    inputs = {}
    for name in ("reviews", "businesses", "reviewers"):
        path = str(tmp_path / f"{name}_json")
        spark.read.parquet(f"{root}/{name}.parquet").write.json(path)
        inputs[name] = path
    from_json = pipelines.review_elt_job(
        spark, inputs["reviews"], inputs["businesses"], inputs["reviewers"],
        profile_path=str(tmp_path / "profile"),
    )
    from_parquet = pipelines.review_elt_job(
        spark, f"{root}/reviews.parquet", f"{root}/businesses.parquet", f"{root}/reviewers.parquet",
        input_format="parquet",
    )
    assert sorted(rows_of(from_json.enriched), key=repr) == sorted(rows_of(from_parquet.enriched), key=repr)
    profile = spark.read.parquet(str(tmp_path / "profile"))
    assert profile.select("dataset").distinct().count() == 3



def test_uncommitted_promotion_rows_stay_invisible(spark, tmp_path):
    import json

    from lakeshore.schemas import BUSINESSES

    landing = tmp_path / "landing"
    landing.mkdir()
    # A made-up business line for the test.
    record = {f: None for f in BUSINESSES.fieldNames()} | {
        "business_id": "b1", "landing_file": "business_9.json", "line_no": 1, "dt_current_timestamp": 1,
        "is_open": 1, "latitude": 0.0, "longitude": 0.0, "stars": 4.0, "review_count": 1, "name": "N",
    }
    (landing / "business_9.json").write_text(json.dumps(record) + "\n")
    processing, ledger = str(tmp_path / "processing"), str(tmp_path / "ledger")
    # Rows of a run that crashed before its ledger entry was written.
    rows = spark.read.schema(BUSINESSES).json(str(landing)).withColumn("run_id", F.lit("crashed-run"))
    rows.write.partitionBy("run_id").parquet(processing)
    assert pipelines.promote_zone_job(spark, str(landing), processing, ledger) == 1
    assert pipelines.read_promoted(spark, processing, ledger).count() == 1


def test_upsert_with_a_ledger_merges_only_new_files(spark, tmp_path):
    import json

    from lakeshore.schemas import MEMBERS

    landing = tmp_path / "members"
    landing.mkdir()

    def member(user, uid, ts, email):
        # Made-up member records for the test.
        return {f: None for f in MEMBERS.fieldNames()} | {
            "user_id": user, "uid": uid, "dt_current_timestamp": ts, "email": email, "first_name": "F",
        }

    (landing / "members_2.json").write_text(json.dumps([member(1, "b", 20, "new@example.com")]))
    table, ledger = str(tmp_path / "curated"), str(tmp_path / "ledger")
    assert pipelines.members_upsert_job(spark, str(landing), table, ledger) == 1
    (landing / "members_1.json").write_text(json.dumps([member(1, "a", 10, "old@example.com"),
                                                         member(2, "c", 10, "two@example.com")]))
    assert pipelines.members_upsert_job(spark, str(landing), table, ledger) == 1
    assert pipelines.members_upsert_job(spark, str(landing), table, ledger) == 0
    got = {r["user_id"]: r["email"] for r in read_table(spark, table).collect()}
    assert got == {1: "new@example.com", 2: "two@example.com"}
