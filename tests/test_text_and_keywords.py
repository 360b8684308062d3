"""Word and keyword jobs against brute-force Python over the same tables."""

from __future__ import annotations

import ast
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from lakeshore.operators.words import tokenize, word_count
from lakeshore.plans import catalogue, pipelines
from tests.conftest import rows_of, same_bag

SEPARATORS = re.compile("[ \t\n\r\f]+")


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_word_count_laws(spark, root):
    texts = [r["text"] for r in _table(root, "reviews")]
    expected = Counter(w for t in texts if t is not None for w in SEPARATORS.split(t) if w)
    got = dict(rows_of(pipelines.word_count(spark, root)))
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())
    assert all(w and not SEPARATORS.search(w) for w in got)


def test_word_count_output_is_sorted_and_refuses_existing_folder(spark, root, tmp_path):
    out = str(tmp_path / "counts")
    pipelines.word_count_job(spark, f"{root}/reviews.parquet", out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    words = [line.split("\t")[0] for line in lines]
    parts = sorted((tmp_path / "counts").glob("part-*"))
    in_file_order = [
        line.split("\t")[0]
        for p in parts
        for line in p.read_text(encoding="utf-8").split("\n")
        if line
    ]
    assert in_file_order == sorted(words, key=lambda w: w.encode("utf-8"))
    try:
        pipelines.word_count_job(spark, f"{root}/reviews.parquet", out)
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("a second run must not overwrite the counts")


def test_tokenize_positions_on_hand_built_rows(spark):
    # Made-up review texts for the test.
    rows = [("r1", "  Good\tfood!\r\nGOOD food "), ("r2", ""), ("r3", "one")]
    df = spark.createDataFrame(rows, "review_id string, text string")
    got = sorted(tuple(r) for r in tokenize(df, "text", ("review_id",)).collect())
    assert got == [("r1", 1, "Good"), ("r1", 2, "food!"), ("r1", 3, "GOOD food"), ("r3", 1, "one")]
    counts = dict(tuple(r) for r in word_count(df, "text").collect())
    assert counts == {"Good": 1, "food!": 1, "GOOD food": 1, "one": 1}


def _brute_force_keywords(root):
    rows = {tuple(sorted(r.items())) for r in _table(root, "keywords")}
    entries = []
    for row in rows:
        r = dict(row)
        try:
            parsed = ast.literal_eval(r["keywords"])
        except (ValueError, SyntaxError):
            continue
        for pos, item in enumerate(parsed, start=1):
            entries.append((r["id"], r["landing_file"], pos, item["id"], item["name"]))
    return entries


def test_explode_keywords_matches_python_literal_parsing(spark, root, odd_root):
    for folder in (root, odd_root):
        same_bag(rows_of(catalogue.explode_keywords(spark, folder)), _brute_force_keywords(folder))


def test_keyword_frequency_matches_brute_force(spark, root):
    entries = _brute_force_keywords(root)
    movies, mentions, names = defaultdict(set), Counter(), defaultdict(set)
    for movie_id, _, _, kid, name in entries:
        movies[kid].add(movie_id)
        mentions[kid] += 1
        names[kid].add(name)
    order = sorted(movies, key=lambda k: (-len(movies[k]), k))
    expected = [
        (k, min(names[k], key=lambda s: s.encode("utf-8")), len(movies[k]), mentions[k], i)
        for i, k in enumerate(order, start=1)
    ]
    same_bag(rows_of(catalogue.keyword_frequency(spark, root)), expected)
