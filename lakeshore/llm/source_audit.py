"""Which sources of a corpus use words differently from the rest of their language.

Terms are counted by sorting pointers, not strings. Each task marks where
words start in the text buffers of a slice of documents and sorts these
pointers by multikey quicksort, eight bytes at a time: words that are equal so
far and go on are compared by their next eight bytes. A run of equal words
then gives a term's occurrences and documents for every source, and only these
counts are shuffled.

Terms are letters and all characters beyond ASCII, with A-Z lower-cased. Terms
in at least ``MIN_DOCS`` documents of a language are compared. All arithmetic
is on integers, so results do not depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

MIN_DOCS = 10
TOP_TERMS = 10
# Frequencies are counted in billionths.
SCALE = 1_000_000_000
# Bytes of text whose words are sorted together.
SLICE = 8_000_000
# Terms compared at a time.
TERMS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def _eight_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as a number; shorter words end in zeros."""
    found = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8").ravel().astype(np.uint64)
    spare = (8 - np.clip(lengths, 1, 8)).astype(np.uint64) * np.uint64(8)
    return np.where(lengths > 0, found >> spare << spare, np.uint64(0))


def sorted_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of the words at ``starts``, and whether each differs from the one before it.

    ``data`` has at least eight bytes after the last word, and words no zero bytes.
    """
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, bool)
    keys = _eight_bytes(data, starts, lengths)
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, np.diff(keys[order]) != 0]
    depth, open_ = 8, np.arange(len(order))
    while True:
        # Runs of several words, of which some go on.
        first = np.flatnonzero(new[open_])
        longest = np.maximum.reduceat(lengths[order[open_]], first)
        sizes = np.diff(np.r_[first, len(open_)])
        open_ = open_[np.repeat((sizes > 1) & (longest > depth), sizes)]
        if not len(open_):
            return order, new
        run, words = np.cumsum(new[open_]), order[open_]
        rest = np.maximum(lengths[words] - depth, 0)
        keys = _eight_bytes(data, np.where(rest > 0, starts[words] + depth, 0), rest)
        by = np.lexsort((keys, run))
        order[open_] = words[by]
        new[open_[1:]] |= np.diff(keys[by]) != 0
        depth += 8


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in groups of about ``SLICE`` bytes of text."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term, by language and source."""
    text = rows.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    buffer = text.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    data = np.r_[_LOWER[data], np.zeros(8, np.uint8)]
    letter = _LETTER[data]
    border = np.zeros(len(data), bool)  # a document starts here
    border[offsets[:-1]] = True
    starts = np.flatnonzero(letter & (border | ~np.r_[False, letter[:-1]]))
    ends = np.flatnonzero(letter & np.r_[border[1:] | ~letter[1:], True]) + 1
    # Words in the order of their documents' groups, which the stable sort keeps within a run.
    lang, source = (rows.column(name).dictionary_encode() for name in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    doc = np.searchsorted(offsets, starts, side="right") - 1
    by_group = np.argsort(group[doc], kind="stable")
    starts, lengths, doc = starts[by_group], (ends - starts)[by_group], doc[by_group]
    order, new = sorted_pointers(data, starts, lengths)
    doc, own = doc[order], group[doc[order]]
    first = np.flatnonzero(new | np.r_[True, np.diff(own) != 0][: len(own)])
    seen = np.diff(np.r_[first, len(own)])
    fresh = new | np.r_[True, np.diff(doc) != 0][: len(doc)]
    docs = np.add.reduceat(fresh.astype(np.int64), first) if len(first) else seen
    starts, lengths = starts[order[first]], lengths[order[first]]
    ends = np.cumsum(lengths)
    letters = data[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
    term = pa.StringArray.from_buffers(len(ends), pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(letters))
    places = rows.column("lang").take(pa.array(doc[first])), rows.column("source").take(pa.array(doc[first]))
    return pa.RecordBatch.from_arrays([*places, term, pa.array(seen, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(_terms, _slices(batch))


def term_counts(rows: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Terms of ``rows`` (lang, source, text) in at least ``min_docs`` documents of their language.

    ``n`` occurrences by source, ``lang_n`` in the whole language; ``first``
    marks one row of each term and language.
    """
    counted = rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves both the sums by source and those by language.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return (
        counted.withColumn("lang_docs", F.sum("docs").over(term))
        .withColumn("lang_n", F.sum("n").over(term))
        .withColumn("first", F.col("source") == F.min("source").over(term))
        .filter(F.col("lang_docs") >= min_docs)
        .select("lang", "source", "term", "n", "lang_n", "first")
    )


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1."""
    wide = (count + F.lit(2)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", wide, (total + 2 * terms).cast("decimal(20,0)"))


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(groups: dict[str, tuple[list[str], np.ndarray]]):
    """Sums the differences between all sources of a language over sorted rows (lang, term, source, p).

    ``groups``: for each language its sources, and their frequency of a term that they lack.
    """
    places = {lang: {source: k for k, source in enumerate(sources)} for lang, (sources, _) in groups.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        lang, term, block = None, None, []

        def add() -> None:
            if block:
                table = np.array(block)
                total = totals.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
                for k in range(table.shape[1]):
                    total[k] += _difference(table, table[:, k : k + 1]).sum(axis=0)
                block.clear()

        for batch in batches:
            for row_lang, row_term, source, p in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_lang != lang or len(block) >= TERMS and row_term != term:
                    add()
                if row_lang != lang or row_term != term or not block:
                    lang, term = row_lang, row_term
                    block.append(groups[lang][1].copy())
                block[-1][places[lang][source]] = p
        add()
        for lang, total in totals.items():
            sources = groups[lang][0]
            n = len(sources)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n * n, pa.string()), pa.array([s for s in sources for _ in range(n)], pa.string())]
                + [pa.array(sources * n, pa.string()), pa.array(total.ravel())],
                ["lang", "source", "item", "value"],
            )

    return run


def audit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How far the word use of each source lies from others of its language.

    Two parts, each ranked from 1 by falling ``value`` within language and
    source: ``pair`` names every other source of the language, with the
    difference summed over all terms; ``term`` names the terms that the source
    uses more than its language does, the first ``top_terms`` of them. Null
    texts, languages and sources count as empty text; an empty table gives no
    rows. Repeated rows count as documents of their own, and other columns play
    no part. As every pair of sources has a row in the result, their number is
    taken to be in the thousands at most.
    """
    rows = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    )
    terms = stored(term_counts(rows, min_docs), "source-terms")
    lang_sizes = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    sizes = (
        rows.select("lang", "source")
        .distinct()
        .join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(lang_sizes, "lang", "left")
        .fillna(0)
    )
    sizes = stored(sizes, "source-sizes")
    p = frequency(F.col("n"), F.col("total"), F.col("terms"))
    shares = terms.join(sizes, ["lang", "source"]).withColumn("p", p)

    groups: dict[str, tuple[list[str], np.ndarray]] = {}
    lacking = sizes.filter("terms > 0").select("lang", "source", frequency(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("p"))
    for r in lacking.orderBy("lang", "source").collect():  # one row for each source
        groups.setdefault(r.lang, ([], []))
        groups[r.lang][0].append(r.source)
        groups[r.lang][1].append(r.p)
    groups = {lang: (sources, np.array(ps, np.int64)) for lang, (sources, ps) in groups.items()}
    by_term = shares.select("lang", "term", "source", "p").repartition("lang", "term").sortWithinPartitions("lang", "term")
    sums = by_term.mapInArrow(_compared(groups), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sizes.select("lang", F.col("source").alias("item"))
    pairs = sizes.select("lang", "source").join(others, "lang").filter("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    q = frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    excess = F.expr("(p - q) * (p - q) div (p + q)")
    more = shares.withColumn("q", q).filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    top = more.withColumn("rank", rank).filter(F.col("rank") <= top_terms).select(*columns)
    return pairs.withColumn("rank", rank).select(*columns).unionByName(top)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return audit(spark.read.parquet(f"{root}/documents.parquet"))
