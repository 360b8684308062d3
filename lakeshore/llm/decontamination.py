"""Benchmark decontamination by latent semantic retrieval.

1. Benchmark items are cut into passages, weighted by TF-IDF, and factorised
   by a distributed randomised SVD. Each benchmark word gets a short vector.
2. Documents are read once. Sums of word vectors over sliding windows are
   compared with the item passages of about their length by cosine, so that
   the words around a short item don't hide it. What both share as meaning-bearing
   words stands out even if the words between them changed.
3. Each candidate is checked by the longest common subsequence of words. A
   passage that keeps most words in order is a copy; one that keeps fewer is
   a paraphrase, and counts only if the item's answer is there as well.

The word and passage vectors of a block of items are sent to all tasks; the
number of items in a block bounds their size, and further blocks mean
further reads of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored
from lakeshore.llm.words import WordHashes, texts

DIMENSIONS, EXTRA = 64, 16
# Words in a passage of an item, at most, and between the starts of a document's windows.
PASSAGE, STEP = 36, 6
# Words on both sides of a window in which the rest of a passage may stand.
MARGIN = 12
ITEMS_PER_BLOCK = 10_000
MIN_COSINE = 0.7
# Share of an item's words found in order: copies, and paraphrases that hold the answer.
COPIED, PARAPHRASED = 0.7, 0.55


def item_passages(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Columns ``item``, ``passage``, ``words`` and ``answer`` of all passages of at most ``PASSAGE`` words.

    Without ``answer_col`` the last sentence serves as the answer. Items
    without words have no passage.
    """
    rows = benchmark.select(
        F.col(id_col).cast("string").alias("item"),
        F.col(text_col).cast("string").alias("text"),
        (F.col(answer_col) if answer_col else F.regexp_extract(text_col, r"([^.!?\n]+)[.!?\s]*$", 1)).cast("string").alias("answer"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for item, text, answer in zip(batch.column(0), texts(batch.column(1)), texts(batch.column(2)), strict=True):
                words = hashes.of(plain(text)).view(np.int64).tolist()
                wanted = hashes.of(plain(answer)).view(np.int64).tolist()
                # Passages of about equal length cover the whole item.
                n = -(-len(words) // PASSAGE)
                cuts = [len(words) * k // n for k in range(n + 1)] if n else []
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    own = wanted if k == n - 1 else []
                    out.append({"item": item.as_py(), "passage": k, "words": words[a:b], "answer": own})
            yield pa.RecordBatch.from_pylist(out, kind)

    numbers = pa.list_(pa.int64())
    kind = pa.schema([("item", pa.string()), ("passage", pa.int32()), ("words", numbers), ("answer", numbers)])
    return rows.mapInArrow(run, "item string, passage int, words array<long>, answer array<long>")


def plain(text: bytes) -> list[bytes]:
    """Lower-case words without the punctuation around them."""
    return text.decode().lower().encode().translate(_LETTERS).split()


_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _random(words: np.ndarray, columns: int) -> np.ndarray:
    """The same pseudo-random signs for a word wherever they are needed."""
    bits = words.astype(np.int64).view(np.uint64)[:, None] * (
        np.random.default_rng(11).integers(0, 2**63, columns, np.uint64) * np.uint64(2) + np.uint64(1)
    )
    return np.where(bits >> np.uint64(63), 1.0, -1.0)


def word_vectors(passages: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Right singular vectors of the TF-IDF matrix of ``passages``, scaled by the words' IDF.

    The IDF is squared, or else frequent words would fill the few dimensions.

    Columns ``word`` and ``vector``. The matrix stays a table with one row
    for each passage, and the driver sees only matrices as large as the
    number of dimensions.
    """
    width = dimensions + EXTRA
    n = max(passages.count(), 1)
    idf = passages.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.pow(F.log((n + 1) / F.count(F.lit(1))), F.lit(2)).alias("idf")
    )
    cells = passages.select("item", "passage", F.explode("words").alias("word")).join(idf, "word")
    rows = stored(cells.groupBy("item", "passage").agg(F.collect_list("word").alias("words"), F.collect_list("idf").alias("idfs")), "tf-idf")

    def each(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words, idfs in zip(batch.column("words"), batch.column("idfs"), strict=True):
            weights = idfs.values.to_numpy()
            yield words.values.to_numpy(), weights / np.linalg.norm(weights)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for words, weights in each(batch):
                y = weights @ _random(words, width)
                total += np.outer(y, y)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["m"])

    def summed(frame: DataFrame) -> np.ndarray:
        parts = frame.select(F.posexplode("m").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
        out = np.zeros(width * width)
        for r in parts:
            out[r.i] = r.x
        return out.reshape(width, width)

    def half_inverse(square: np.ndarray) -> np.ndarray:
        values, vectors = np.linalg.eigh(square)
        good = values > 1e-9 * max(values.max(), 1e-300)
        return vectors[:, good] / np.sqrt(values[good])

    # Orthonormal basis of the sketched rows, then the matrix seen from it, word by word.
    basis = half_inverse(summed(rows.mapInArrow(squares, "m array<double>")))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, weights in each(batch):
                q = (weights @ _random(words, width)) @ basis
                vectors = np.zeros((len(words), width))
                vectors[:, : len(q)] = weights[:, None] * q
                flat = pa.array(vectors.ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.ListArray.from_arrays(np.arange(0, flat.__len__() + 1, width, dtype=np.int32), flat)],
                    ["word", "b"],
                )

    seen = rows.mapInArrow(projected, "word long, b array<double>")
    seen = stored(seen.groupBy("word").agg(F.array(*[F.sum(F.col("b")[k]) for k in range(width)]).alias("b")), "projected")

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            b = batch.column("b").flatten().to_numpy().reshape(-1, width)
            total += b.T @ b
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["m"])

    turn = half_inverse(summed(seen.select("b").mapInArrow(outer, "m array<double>")))[:, -dimensions:]

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column("b").flatten().to_numpy().reshape(-1, width)
            vectors = (b @ turn) * batch.column("idf").to_numpy()[:, None]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(list(vectors), pa.list_(pa.float64()))], ["word", "vector"])

    return stored(seen.join(idf, "word").mapInArrow(turned, "word long, vector array<double>"), "word-vectors")


def common_in_order(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each of ``length`` words.

    ``masks`` has the places of each word of the first text as bits.
    """
    full = (1 << length) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            match = row & mask
            row = ((row + match) | (row - match)) & full
    return length - row.bit_count()


def _signed(value: int) -> int:
    """A 64-bit hash as Spark's long holds it."""
    return value - (1 << 64) if value >> 63 else value


def _masks(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


class _Search:
    """Finds the passages of one block of items in texts."""

    def __init__(self, passages: list, vectors: list):
        self.place = {r.word: i for i, r in enumerate(vectors)}
        self.vectors = np.zeros((len(vectors) + 1, len(vectors[0].vector) if vectors else 1), np.float32)
        if vectors:
            self.vectors[:-1] = [r.vector for r in vectors]
        self.passages = passages
        # From here on a word is its row in the table.
        items = [[self.place[w] for w in r.words] for r in passages]
        self.answers = [[self.place.get(w, -1) for w in r.answer] for r in passages]
        self.sizes = [len(words) for words in items]
        self.masks = [_masks(words) for words in items]
        sums = np.array([self.vectors[words].sum(axis=0) for words in items], np.float32)
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        self.items = sums
        # Passages by the steps that their windows are wide.
        widths = np.array([max(2, -(-size // STEP)) for size in self.sizes], np.int64)
        self.by_width = {int(w): (own := np.flatnonzero(widths == w), np.ascontiguousarray(sums[own].T)) for w in np.unique(widths)}

    def _similar(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Passages with the ranges of words around windows of like meaning."""
        windows = np.add.reduceat(self.vectors[words], np.arange(0, len(words), STEP), axis=0)
        steps = windows.copy()
        for width in range(2, max(self.by_width, default=0) + 1):
            windows[: 1 - width] += steps[width - 1 :]
            if width in self.by_width:
                own, items = self.by_width[width]
                cosines = (windows @ items) / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
                for at, k in np.argwhere(cosines >= MIN_COSINE).tolist():
                    yield int(own[k]), max(0, at * STEP - MARGIN), (at + width) * STEP + MARGIN

    def __call__(self, words: np.ndarray) -> list[tuple[int, float, float]]:
        """Passages that the text holds, each with the share of its words found and the cosine of the place."""
        if not len(words):
            return []
        best: dict[int, tuple[int, float, float]] = {}
        for item, start, end in self._similar(words):
            if item in best and best[item][1] == 1:
                continue
            size, near = self.sizes[item], words[start:end].tolist()
            share = common_in_order(self.masks[item], size, near) / size
            if share >= COPIED or share >= PARAPHRASED and self._answered(item, near):
                if item not in best or share > best[item][1]:
                    place = self.vectors[near].sum(axis=0)
                    cosine = float(place @ self.items[item] / max(np.linalg.norm(place), 1e-9))
                    best[item] = (item, share, cosine)
        return list(best.values())

    def _answered(self, item: int, near: list[int]) -> bool:
        """Whether the answer stands in the text word for word."""
        answer = self.answers[item]
        return bool(answer) and any(near[i : i + len(answer)] == answer for i in range(len(near) - len(answer) + 1))


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    answer_col: str | None = None,
) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair.

    Columns: the document's id, the item's id, ``overlap`` (the largest share
    of a passage's words found in order) and ``cosine``, that of the passage and
    the words around the place. Null and empty texts
    hold nothing; an empty benchmark finds nothing. Repeated rows give one
    pair. Other columns of both tables play no part.
    """
    spark = docs.sparkSession
    passages = stored(item_passages(benchmark, item_col, "text", answer_col).filter("item IS NOT NULL").dropDuplicates(["item", "passage"]), "passages")
    vectors = word_vectors(passages)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item string, overlap double, cosine double"
    blocks = -(-passages.count() // ITEMS_PER_BLOCK)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = passages.filter(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block)
        words = own.select(F.explode("words").alias("word")).distinct()
        search = _Search(own.collect(), vectors.join(words, "word", "left_semi").collect())
        found = found.unionByName(rows.mapInArrow(_searched(search), schema))
    item = benchmark.schema[item_col].dataType
    return found.groupBy("id", "item").agg(F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine")).select(
        F.col("id").alias(id_col), F.col("item").cast(item).alias(item_col), "overlap", "cosine"
    )


def _searched(search: _Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        unknown = len(search.vectors) - 1
        places = _Places(search.place, unknown, hashes)
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(texts(batch.column(1))):
                words = plain(text)
                if len(places) > 1_000_000:
                    places.clear()
                known = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                for hit in search(known):
                    rows.append(i)
                    found.append(hit)
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array([search.passages[k].item for k in columns[0]], pa.string()),
                    pa.array(columns[1], pa.float64()),
                    pa.array(columns[2], pa.float64()),
                ],
                ["id", "item", "overlap", "cosine"],
            )

    return run


class _Places(dict):
    """The row of each word in the table of vectors; the last row for unknown words."""

    def __init__(self, place: dict[int, int], unknown: int, hashes: WordHashes):
        super().__init__()
        self.place, self.unknown, self.hashes = place, unknown, hashes

    def __missing__(self, word: bytes) -> int:
        self[word] = found = self.place.get(_signed(self.hashes[word]), self.unknown)
        return found


def clean(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    gone = leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
