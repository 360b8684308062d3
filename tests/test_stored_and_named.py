"""Texts that only look valid, the input report, and SQL over named datasets."""

from __future__ import annotations

from lakeshore.functions.dates import is_valid_datetime_text
from lakeshore.functions.keywords import keyword_entries
from lakeshore.plans import pipelines

from tests.conftest import rows_of, same_bag


def test_date_text_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("2020-01-02",), ("2020-01-02\n",), ("2020-01-02 03:04:05\n",)], "d string")
    assert [r[0] for r in rows.select(is_valid_datetime_text("d")).collect()] == [True, False, False]


def test_keyword_text_that_is_no_list_has_no_entries(spark):
    texts = ["[{'id': 1, 'name': 'a'}]", "[{'id': 1, 'name': 'a'}] junk", "{'id': 1, 'name': 'a'}", "[]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "keywords string")
    found = [r[0] for r in rows.select(keyword_entries()).collect()]
    assert [None if f is None else len(f) for f in found] == [1, None, None, 0, None]


def test_sql_over_datasets_under_any_names(spark, root, duck):
    expected = duck.execute(
        "SELECT b.state, count(*), avg(r.stars) FROM reviews r JOIN businesses b USING (business_id) "
        "JOIN reviewers u ON r.user_id = u.user_id GROUP BY b.state"
    ).fetchall()
    same_bag(rows_of(pipelines.sql_over_datasets(spark, root)), expected)
    other = pipelines.sql_over_datasets(spark, root, "SELECT count(*) AS n FROM shops", {"shops": "businesses"})
    assert other.first().n == duck.execute("SELECT count(*) FROM businesses").fetchone()[0]
