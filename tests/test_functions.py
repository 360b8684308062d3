"""Column functions on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import ast
import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions import (
    date_from_text,
    first_category,
    hour_start_from_millis,
    is_valid_rating,
    keyword_entries,
    split_words,
    subcategories,
    timestamp_from_text,
)


def test_date_texts(spark):
    texts = [
        "2016-02-29 23:59:59",
        "2016-02-30 12:00:00",
        "2019-13-01",
        "2015-10-20",
        "",
        None,
        "2020-01-01 25:00:00",
        " 2020-01-01",
        "2020-1-01",
        "20200-01-01",
        "2021-04-25 00:00:00",
        "2020-01-01 00:00:60",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", timestamp_from_text("s").alias("ts"), date_from_text("s").alias("d")).collect()
    by_text = {r["s"]: (r["ts"], r["d"]) for r in got}
    assert by_text["2016-02-29 23:59:59"] == (dt.datetime(2016, 2, 29, 23, 59, 59), dt.date(2016, 2, 29))
    assert by_text["2015-10-20"] == (dt.datetime(2015, 10, 20), dt.date(2015, 10, 20))
    assert by_text["2021-04-25 00:00:00"][1] == dt.date(2021, 4, 25)
    for bad in ["2016-02-30 12:00:00", "2019-13-01", "", None, "2020-01-01 25:00:00", " 2020-01-01", "2020-1-01",
                "20200-01-01", "2020-01-01 00:00:60"]:
        assert by_text[bad] == (None, None), bad
    assert dict(df.select(timestamp_from_text("s")).dtypes).popitem()[1] == "timestamp_ntz"


def test_words_split_only_on_the_five_separators(spark):
    text = "\t Food  food.\r\nFOOD\x0bfish café bar\fend \n"
    df = spark.createDataFrame([(text,), ("",), ("   ",)], "t string")
    got = [r[0] for r in df.select(split_words("t")).collect()]
    assert got[0] == ["Food", "food.", "FOOD\x0bfish", "café bar", "end"]
    assert got[1] == [] and got[2] == []
    # Brute force: Python's split on exactly those separators.
    import re

    assert got[0] == [w for w in re.split("[ \t\n\r\f]+", text) if w]


def test_categories(spark):
    rows = [
        ("Pizza, Nightlife",),
        ("Restaurants",),
        ("  Bars ,Breakfast & Brunch,  Vegan ",),
        ("",),
        (None,),
        ("A, ",),
    ]
    df = spark.createDataFrame(rows, "c string")
    got = [(r[0], r[1]) for r in df.select(first_category("c"), subcategories("c")).collect()]
    assert got == [
        ("Pizza", "Nightlife"),
        ("Restaurants", None),
        ("Bars", "Breakfast & Brunch, Vegan"),
        (None, None),
        (None, None),
        ("A", ""),
    ]


def test_valid_ratings(spark):
    values = [0.0, 0.5, 1.0, 4.5, 5.0, 5.5, 7.5, None, 2.25, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [r[0] for r in df.select(is_valid_rating("r")).collect()]
    assert got == [False, True, True, True, True, False, False, False, False, False]


def test_hour_start_is_utc_regardless_of_session_zone(spark):
    ms = 1623192000577 + 45 * 60 * 1000
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = spark.range(1).select(
            F.unix_timestamp(hour_start_from_millis(F.lit(ms))).alias("s")
        ).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == (ms // 3_600_000) * 3600


# Made-up keyword lists for the test, in the feed's Python-literal layout.
KEYWORD_LISTS = [
    "[]",
    "[{'id': 37, 'name': 'ton evemiraash'}, {'id': 481, 'name': 'sa rafu'}]",
    "[{'id': 370, 'name': \"l'amour fou\"}, {'id': 518, 'name': 'rock \\\\ roll'}]",
    "[{'id': 444, 'name': 'caf\\xa0noir'}, {'id': 7, 'name': 'x\\\\xa0y'}]",
    "[{'id': 1, 'name': 'Café UPPER  two'}]",
    "[{'id': 5, 'name': 'it\\'s \"quoted\"'}, {'id': 6, 'name': 'tab\\there'}]",
    "not a list",
]


def test_keyword_lists_match_python_literal_parsing(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(KEYWORD_LISTS)], "i int, s string")
    got = {r["i"]: r["e"] for r in df.select("i", keyword_entries("s").alias("e")).collect()}
    for i, text in enumerate(KEYWORD_LISTS):
        try:
            expected = [(d["id"], d["name"]) for d in ast.literal_eval(text)]
        except (ValueError, SyntaxError):
            expected = None
        actual = None if got[i] is None else [(e["id"], e["name"]) for e in got[i]]
        assert actual == expected, text
    assert got[3][0]["name"] == "caf noir"
    assert got[3][1]["name"] == "x\\xa0y"
