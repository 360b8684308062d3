"""License scans by diagonal voting.

License names, notices and further paragraphs are cut into overlapping pairs of words,
and so is every document. A join on the pairs' hashes gives matches of a
document position with a template position. Matches of one copy of a template
share the difference of the two, a diagonal; small edits shift it a little.
Votes are counted by diagonal and neighbouring diagonals merged. Each span found
so is then compared with its template in order: it counts if enough of the
template stands there, each place once, with the words that identify the
license. Names must stand there whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.line_dedup import longest_rising

# License names, which must be found word for word, by label.
NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
# How license notices begin, by label.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc": "this work is licensed under a creative commons attribution",
}
# Words of a notice without which it is not that license's.
IDENTIFYING = {
    "mit": "free of charge",
    "apache": "apache license",
    "gpl": "general public license",
    "bsd": "redistribution and use",
    "isc": "with or without fee",
    "mpl": "mozilla public license",
    "cc": "creative commons",
}
# Further paragraphs of the licenses: label, words without which they are not that license's, text.
PARAGRAPHS = [
    ("mit", "permission notice shall be included", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "authors or copyright holders", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other liability"),
    ("apache", "required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("gpl", "general public license", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details"),
    ("bsd", "redistributions of source code", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd", "copyright holders and contributors", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("isc", "author disclaims all warranties", "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
    ("mpl", "copy of the mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
]
# Share of a notice's word pairs that a span needs, and how far an edit may shift a diagonal.
MIN_SHARE = 0.6
MAX_SHIFT = 4
# Words that a copy of a template may take up, as a multiple of the template's.
MAX_STRETCH = 1.5

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _pairs(words: Column) -> Column:
    """Each word with the next one; the last has none."""
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))


def templates(spark: SparkSession, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row for each word pair of names, notices and paragraphs; ``needed`` has the places of the identifying pairs."""
    texts = [(label, "", text) for label, text in names.items()]
    texts += [(label, IDENTIFYING[label], text) for label, text in notices.items()] + PARAGRAPHS
    rows = []
    for number, (label, identifying, text) in enumerate(texts):
        words, wanted = text.split(), identifying.split()
        start = next(i for i in range(len(words)) if words[i : i + len(wanted)] == wanted)
        rows.append((number, label, not wanted, words, list(range(start, start + len(wanted) - 1))))
    pairs = spark.createDataFrame(rows, "template int, label string, exact boolean, words array<string>, needed array<int>")
    return pairs.select(
        "template", "label", "exact", "needed", (F.size("words") - 1).alias("size"), F.posexplode(_pairs(F.col("words"))).alias("place", "pair")
    ).filter("pair.b IS NOT NULL").withColumn("hash", F.xxhash64("pair"))


def in_order(hits: list[tuple[int, int]], size: int, needed: set[int]) -> tuple[int, int]:
    """The most template places that one stretch of text holds in order, and where it starts.

    ``hits`` are places of the text with equal places of the template, which
    has ``size`` pairs. Stretches without all ``needed`` places don't count.
    """
    # Places of one word fall, so a rising sequence has one of them at most.
    hits = sorted(hits, key=lambda hit: (hit[0], -hit[1]))
    starts, best = [at for at, _ in hits], (0, 0)
    for i, at in enumerate(starts):
        near = [place for _, place in hits[i : bisect_left(starts, at + MAX_STRETCH * size)]]
        if len(set(near)) > best[0] and needed.issubset(near):
            chain = [near[k] for k in longest_rising(near)]
            if len(chain) > best[0] and needed.issubset(chain):
                best = (len(chain), at)
    return best


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, needed, hits = (batch.column(name).to_pylist() for name in ("size", "needed", "hits"))
        found = [in_order([(h["at"], h["place"]) for h in own], n, set(need)) for own, n, need in zip(hits, sizes, needed, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("label"),
                pa.array([at for _, at in found], pa.int32()),
                pa.array([count / n for (count, _), n in zip(found, sizes, strict=True)], pa.float64()),
            ],
            ["id", "label", "first_word", "share"],
        )


def spans(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the texts hold the templates in ``known``.

    Columns ``id``, ``label``, ``exact``, ``first_word`` (from 0) and
    ``share`` of the template found. ``known`` is as small as its texts and
    is sent to all tasks.
    """
    pairs = docs.select(F.col(id_col).alias("id"), F.posexplode(_pairs(words_of(F.col(text_col)))).alias("at", "own"))
    pairs = pairs.withColumn("hash", F.xxhash64("own"))
    hits = pairs.join(F.broadcast(known), "hash").filter("own = pair")
    votes = hits.groupBy("id", "template", "label", "exact", "size", "needed", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set(F.struct("at", "place")).alias("hits")
    )
    names = votes.filter("exact AND size(hits) = size").select("id", "label", "exact", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("share"))
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    shifted = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT, F.lit(True)).cast("int")
    merged = (
        votes.filter("NOT exact")
        .withColumn("new", shifted)
        .withColumn("span", F.sum("new").over(order))
        .groupBy("id", "template", "label", "size", "needed", "span")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
        .filter(F.size(F.array_distinct("hits.place")) >= MIN_SHARE * F.col("size"))
    )
    kind = merged.schema["id"].dataType.simpleString()
    notices = merged.mapInArrow(_verified, f"id {kind}, label string, first_word int, share double").filter(F.col("share") >= MIN_SHARE)
    return names.unionByName(notices.withColumn("exact", F.lit(False)))


def _joined(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def labelled(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every document, one row per row of ``docs``.

    ``n_words``; ``n_base``, the places where a license name stands;
    ``first_word`` and ``last_word``, the smallest and largest of these;
    ``base_labels`` and ``labels``, from names only and with notices; and
    ``score``, the largest share of a template found. Null text is empty.
    Rows that share an id each have their own places. Other columns play no
    part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Names a row's text apart from others with its id.
    rows = rows.withColumn("key", F.struct("id", F.xxhash64("text").alias("text")))
    found = spans(rows, templates(docs.sparkSession), "key", "text")
    found = found.groupBy(F.col("id").alias("_id")).agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        _joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        _joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    rows = rows.select("id", "key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(found, F.col("key") == F.col("_id"), "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the licenses that they name or quote."""
    return labelled(spark.read.parquet(f"{root}/documents.parquet"))
