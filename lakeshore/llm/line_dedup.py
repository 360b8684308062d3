"""Line dedup by pairwise alignment.

From and up to every line, the shortest run of consecutive lines with at least
``MIN_CHARS`` characters is hashed: long enough to be hardly shared by chance.
A run that several documents hold points each later one at its first holder,
so frequent runs add one pair per document and never all pairs. Such runs cover
every line of every passage that an earlier document holds, even if parts of it
were first seen in different ones.

The runs only name the pairs. The two documents of a pair are then aligned line
by line with patience diff, and what goes from the later one are the aligned
blocks of at least ``MIN_CHARS`` characters. The first holder of a run always
keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

# Characters that an aligned run of lines must have, about 25 English words.
MIN_CHARS = 150
_SPACES = " \t\x0b\x0c\r"


def _numbered(lines: list[int]) -> list[tuple[int, int]]:
    """Each line with the number of equal lines before it, which makes all unique."""
    seen: Counter = Counter()
    out = []
    for line in lines:
        out.append((line, seen[line]))
        seen[line] += 1
    return out


def longest_rising(values: list[int]) -> list[int]:
    """Indices of a longest strictly rising subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect_left(tops, value)
        before[i] = piles[at - 1] if at else -1
        tops[at : at + 1] = [value]
        piles[at : at + 1] = [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def aligned_blocks(
    later: list[int], earlier: list[int], sizes: list[int], runs: list[tuple[int, int]], min_chars: int
) -> list[tuple[int, int]]:
    """Ranges of ``later`` of at least ``min_chars`` characters that equal consecutive lines of ``earlier``.

    Lines that match in order anchor the alignment, and each anchor grows as
    far as the lines around it are equal. Passages that moved or repeat lie off
    that path: ``runs`` that are not covered yet are anchored at their line
    that is rarest in ``earlier``.
    """
    total = np.r_[0, np.cumsum(sizes)].tolist()
    covered = bytearray(len(later))
    blocks = []

    def align(i: int, j: int) -> int:
        start, end = i, i + 1
        while start and j - i + start and later[start - 1] == earlier[j - i + start - 1]:
            start -= 1
        while end < len(later) and j - i + end < len(earlier) and later[end] == earlier[j - i + end]:
            end += 1
        if total[end] - total[start] >= min_chars:
            blocks.append((start, end))
            covered[start:end] = b"\1" * (end - start)
        return end

    place = {line: j for j, line in enumerate(_numbered(earlier))}
    shared = [(i, place[line]) for i, line in enumerate(_numbered(later)) if line in place]
    done = 0
    for i, j in (shared[k] for k in longest_rising([j for _, j in shared])):
        if i >= done:
            done = align(i, j)

    places: dict[int, list[int]] = {}
    for start, end in runs:
        if all(covered[start:end]):
            continue
        if not places:
            for j, line in enumerate(earlier):
                places.setdefault(line, []).append(j)
        anchor = min(range(start, end), key=lambda i: len(places.get(later[i], ())))
        for j in places.get(later[anchor], ()):
            align(anchor, j)
            if all(covered[start:end]):
                break
    return blocks


def shortest_runs(hashes: np.ndarray, sizes: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the shortest runs of ``min_chars`` characters from and up to each line."""
    n, total = len(sizes), np.r_[0, np.cumsum(sizes)]
    ends = np.searchsorted(total, total[:-1] + min_chars)
    starts = np.searchsorted(total, total[1:] - min_chars, side="right") - 1
    runs = np.r_[np.stack([np.arange(n), ends], 1)[ends <= n], np.stack([starts, np.arange(1, n + 1)], 1)[starts >= 0]]
    start, end = np.unique(runs, axis=0).T
    # Sums of hashes times powers of an odd number; its inverse takes the place in the text out again.
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _ODD, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers[:-1])]
    return ((sums[end] - sums[start]) * inverse[start]).view(np.int64), start, end


_ODD = 0x9E3779B97F4A7C15


def _runs(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [np.empty(0, np.int64)], [(np.empty(0, np.int64),) * 3]
            for i, (hashes, sizes) in enumerate(zip(batch.column("hashes"), batch.column("sizes"), strict=True)):
                hashes, sizes = hashes.values.to_numpy(), sizes.values.to_numpy()
                found.append(shortest_runs(hashes[sizes > 0], sizes[sizes > 0].astype(np.int64), min_chars))
                rows.append(np.full(len(found[-1][0]), i))
            own = pa.array(np.concatenate(rows))
            hashes, start, end = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(own), batch.column("digest").take(own), pa.array(hashes), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                ["id", "digest", "hash", "start", "end"],
            )

    return run


def _common_blocks(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name) for name in ("hashes", "sizes", "others", "runs"))
            found = []
            for hashes, sizes, others, runs in zip(*columns, strict=True):
                hashes, sizes = hashes.as_py(), sizes.as_py()
                full = [i for i, size in enumerate(sizes) if size]  # blank lines take no part
                named = [(run["start"], run["end"]) for run in runs.as_py()]
                later, weights = [hashes[i] for i in full], [sizes[i] for i in full]
                blocks = aligned_blocks(later, others.as_py(), weights, named, min_chars)
                own = [i for a, b in blocks for i in full[a:b]]
                found.append(own)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("id", "digest", "other")), pa.array(found, pa.list_(pa.int32()))],
                ["id", "digest", "other", "lines"],
            )

    return run


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Line numbers (from 0) to delete from each document that repeats an earlier one.

    Columns ``id``, ``digest`` (of the text), ``lines`` and ``sources``, the
    ids of the earlier documents. A document is a pair of id and text, in
    that order. Rows without id or text neither lose lines nor cost others any.
    """
    line = F.split("text", "\n")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = rows.select(
        "id",
        F.xxhash64("text").alias("digest"),
        F.transform(line, lambda x: F.xxhash64(F.btrim(x, F.lit(_SPACES)))).alias("hashes"),
        F.transform(line, lambda x: F.length(F.btrim(x, F.lit(_SPACES)))).alias("sizes"),
    )
    rows = stored(rows, "line-hashes")
    kind = rows.schema["id"].dataType.simpleString()
    key = F.struct("id", "digest").alias("key")
    runs = rows.mapInArrow(_runs(min_chars), f"id {kind}, digest long, hash long, start int, end int").select(key, "hash", "start", "end")
    first = runs.groupBy("hash").agg(F.min("key").alias("other"), F.max("key").alias("last")).filter("other < last")
    pairs = (
        runs.join(first.drop("last"), "hash")
        .filter("key > other")
        .groupBy("key", "other")
        .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
        .select("key.id", "key.digest", "other", "runs")
    )
    known = rows.dropDuplicates(["id", "digest"])
    others = known.select(key.alias("other"), F.expr("filter(hashes, (h, i) -> sizes[i] > 0)").alias("others"))
    both = pairs.join(known, ["id", "digest"]).join(others, "other")
    found = both.select("id", "digest", F.col("other.id").alias("other"), "hashes", "sizes", "others", "runs").mapInArrow(
        _common_blocks(min_chars), f"id {kind}, digest long, other {kind}, lines array<int>"
    )
    return (
        found.filter(F.size("lines") > 0)
        .groupBy("id", "digest")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"),
            F.array_sort(F.collect_set("other")).alias("sources"),
        )
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with its columns, less the lines that earlier documents hold.

    Adds ``deleted_lines`` and ``sources``. Texts that repeat nothing, and
    rows without id or text, are unchanged, with 0 and no sources. Repeated
    rows of one id and text count as one document and are changed alike.
    """
    found = repeated_lines(docs, id_col, text_col, min_chars)
    found = found.select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("lines").alias("_lines"), F.col("sources").alias("_sources")
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.col(id_col).alias("_own"), F.col(text_col).alias("_text"))
    joined = rows.join(found, (F.col("_own") == F.col("_id")) & (F.xxhash64("_text") == F.col("_digest")), "left")
    rest = F.array_join(
        F.filter(F.split("_text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n"
    )
    text = F.when(F.col("_lines").isNull(), F.col("_text")).otherwise(rest)
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns],
        F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).alias("deleted_lines"),
        F.coalesce("_sources", F.array().cast(found.schema["_sources"].dataType)).alias("sources"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
