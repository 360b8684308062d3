"""Property checks of the text and date functions against plain Python.

Each example is a batch of values checked in one Spark call, so examples
are few but large.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshore.functions import split_words, timestamp_from_text

SEPARATORS = re.compile("[ \t\n\r\f]+")
TEXT = st.lists(st.sampled_from(list("ab Éé.,'\t\n\r\f\x0b\xa0-") + ["\r\n", "  "]), max_size=40).map("".join)


@settings(max_examples=3, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.data_too_large], deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=50))
def test_split_words_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", split_words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == [w for w in SEPARATORS.split(t) if w], repr(t)


def _python_parse(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", text):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if len(text) > 10 else "%Y-%m-%d"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


DATE_TEXT = st.builds(
    lambda y, m, d, t: f"{y:04d}-{m:02d}-{d:02d}" + (f" {t[0]:02d}:{t[1]:02d}:{t[2]:02d}" if t else ""),
    st.integers(1900, 2030),
    st.integers(0, 14),
    st.integers(0, 33),
    st.one_of(st.none(), st.tuples(st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))),
)


@settings(max_examples=5, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.data_too_large], deadline=None)
@given(st.lists(st.one_of(DATE_TEXT, st.none(), st.just("")), min_size=500, max_size=500))
def test_date_texts_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", timestamp_from_text("t").alias("ts")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_parse(t), t
