"""Interpolated modified Kneser-Ney n-gram model, counted in Spark.

Counting: each task reduces its texts to distinct n-grams with counts and
deals them out by the hash of their context (all words but the last). One
group of them at a time is merged and written as sorted hash arrays. The
distinct n-grams then count as evidence for their last n-1 words, which gives
the next lower order, down to single words.

Scoring: workers memory-map these arrays from the shared folder and look up
the n-grams of a block of texts in sorted order, so a lookup touches only the
pages it needs and no worker loads the model.

Most n-grams of a corpus occur once, after a context that occurs once. Such a
pair is one entry of the arrays. A hash takes three bytes there (single words:
four), since the bits before them follow from its place; an unseen n-gram is
taken for a known one about once in a million lookups.

The number of groups is the session's ``spark.sql.shuffle.partitions``, which
therefore bounds the memory of a merge. No n-gram is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.hash_tables import HashTable, joined, split
from lakeshore.llm.storage import mapped, new_file, open_output, shared_folder
from lakeshore.llm.words import hashed, mix, words_of

ORDER = 3
# N-grams held before they are reduced to distinct ones, and tokens scored at a time.
COUNTED, SCORED = 3_000_000, 1_500_000
# Bytes of a word's hash: of ten million distinct words, two share one in every fifth corpus.
WORD_BYTES = 6
# Stand for the start and the end of a text; white space is never a word.
BEGIN, END = b"\n", b" "

# Rows between the steps: packed n-grams of one group, or the description of a written file.
_ROW = (
    "level int, part int, words binary, grams binary, uri string, "
    "n1 long, n2 long, n3 long, n4 long, total long, raw_total long, distinct long"
)


class ShortHashes:
    """Word hashes of ``WORD_BYTES`` bytes."""

    SHIFT = np.uint64(8 * (8 - WORD_BYTES))

    def of(self, words: list[bytes]) -> np.ndarray:
        sizes = np.array([len(word) for word in words])
        return hashed(np.frombuffer(b"".join(words) + bytes(8), np.uint8), np.cumsum(sizes) - sizes, sizes) >> self.SHIFT

    def grams(self, column: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The last ``order`` words up to each token, and the number of tokens in each text; some texts at a time.

        A text's tokens are its words and its end. Before them, it has ``order - 1`` starts.
        """
        begin, end = self.of([BEGIN, END])
        for words, counts in words_of(column):
            lasts = np.cumsum(counts + order) - 1
            tokens = np.full(lasts[-1] + 1, begin)
            tokens[lasts] = end
            at = np.arange(len(words) + len(counts)) + np.repeat(np.arange(1, len(counts) + 1) * (order - 1), counts + 1)
            inner = np.ones(len(at), bool)
            inner[np.cumsum(counts + 1) - 1] = False
            tokens[at[inner]] = words >> self.SHIFT
            yield np.stack([tokens[at - k] for k in range(order - 1, -1, -1)], 1), counts + 1


def _keys(grams: np.ndarray) -> np.ndarray:
    """One hash for each row of words; 0 for rows of no words."""
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        keys = mix(keys, column)
    return keys


def _summed(grams: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of ``grams`` in the order of their hash, with summed counts."""
    keys = _keys(grams)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(keys) else np.empty(0, int)
    return grams[order[starts]], *(np.add.reduceat(c[order], starts) if len(starts) else c for c in counts)


def _planes(columns: np.ndarray) -> bytes:
    """Compressed rows of unsigned numbers, bytes of equal weight side by side: most of the high ones are zero."""
    return zstandard.compress(columns.view(np.uint8).reshape(*columns.shape, -1).transpose(0, 2, 1).tobytes(), 3)


def _packed(grams: np.ndarray, *counts: np.ndarray) -> dict[str, bytes]:
    """N-grams and their counts, with each distinct word once.

    Words used repeatedly have numbers from 1, short for frequent ones. The
    others, most of a large vocabulary, have number 0 and follow in order of
    use, column by column. Words are stored as differences, which are small
    where they ascend: among those used equally often, and where n-grams are in their order.
    """
    words, codes, uses = np.unique(grams.T, return_inverse=True, return_counts=True)
    repeated = np.argsort(-uses, kind="stable")[: np.count_nonzero(uses > 1)]
    numbers = np.zeros(len(words), np.int64)
    numbers[repeated] = np.arange(1, len(repeated) + 1)
    codes = codes.reshape(grams.shape[::-1])
    # First those with a word used once, by column and word, then the others by their first two numbers.
    key = numbers[codes[0]] * len(words) + (numbers[codes[1]] if len(codes) > 1 else 0) + len(codes) * len(words)
    for k in reversed(range(len(codes))):
        key = np.where(numbers[codes[k]] == 0, k * len(words) + codes[k], key)
    order = np.argsort(key)
    codes = codes[:, order]
    numbered = numbers[codes]
    listed = np.concatenate([words[repeated], words[codes[numbered == 0]]])
    steps = np.diff(listed, prepend=np.uint64(0)).astype("<u8")
    kind = "<u4" if max(int(c.max()) for c in counts) < 2**32 else "<u8"
    columns = np.stack([*numbered, *(c[order] for c in counts)]).astype(kind)
    return {
        "words": zstandard.compress(steps.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].T.tobytes(), 1),
        "grams": kind[2].encode() + _planes(columns),
    }


def _unpacked(level: int, words: bytes, grams: bytes) -> tuple[np.ndarray, ...]:
    width = int(grams[:1])
    planes = np.frombuffer(zstandard.decompress(grams[1:]), np.uint8).reshape(level + 2, width, -1)
    columns = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(f"<u{width}")[:, :, 0].astype(np.int64)
    short = np.frombuffer(zstandard.decompress(words), np.uint8).reshape(WORD_BYTES, -1)
    steps = np.zeros((short.shape[1], 8), np.uint8)
    steps[:, :WORD_BYTES] = short.T
    listed = np.cumsum(steps.view("<u8")[:, 0], dtype=np.uint64) & np.uint64(256**WORD_BYTES - 1)
    places = columns[:level] - 1
    once = places < 0
    places[once] = np.arange(len(listed) - np.count_nonzero(once), len(listed))
    return listed[places.T], columns[level], columns[level + 1]


def _dealt(level: int, grams: np.ndarray, counts: np.ndarray, raw: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each part that has any of the n-grams; single words are dealt by themselves."""
    owner = (_keys(grams[:, :-1]) if level > 1 else _keys(grams)) % np.uint64(parts)
    order = np.argsort(owner)
    cuts = np.searchsorted(owner[order], np.arange(parts + 1, dtype=np.uint64))
    for part in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[part] : cuts[part + 1]]
        row = {"level": level, "part": int(part)} | _packed(grams[own], counts[own], raw[own])
        yield pa.RecordBatch.from_pylist([row], _arrow(_ROW))


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _counted(order: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, waiting, held = ShortHashes(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(waiting)
            grams, counts = _summed(grams, np.ones(len(grams), np.int64))
            yield from _dealt(order, grams, counts, counts, parts)

        for batch in batches:
            for grams, _ in hashes.grams(batch.column(0), order):
                if waiting and held + len(grams) > COUNTED:
                    yield from flush()
                    waiting, held = [], 0
                waiting.append(grams)
                held += len(grams)
        if waiting:
            yield from flush()

    return run


def _evidence(keys: np.ndarray) -> np.ndarray:
    """Three small numbers that tell the n-grams of one context apart."""
    return np.stack([keys >> np.uint64(shift) & np.uint64(127) for shift in (0, 7, 14)], 1)


def _tables(grams: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The arrays of distinct n-grams: lone ones by context, the other contexts, and their n-grams."""
    context = _keys(grams[:, :-1])
    keys = mix(context, grams[:, -1])
    order = np.argsort(context)
    keys, context, counts = keys[order], context[order], counts[order]
    starts = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
    kinds = np.stack([counts, counts == 1, counts == 2, counts > 2], 1).astype(np.int64)
    sums = np.add.reduceat(kinds, starts)
    lone = sums[:, 0] == 1
    rest = np.repeat(~lone, np.diff(np.r_[starts, len(keys)]))
    by_key = np.argsort(keys[rest])
    return [
        *HashTable.arrays(context[starts[lone]], _evidence(keys[starts[lone]]), 3),
        *HashTable.arrays(context[starts[~lone]], sums[~lone], 3),
        *HashTable.arrays(keys[rest][by_key], counts[rest][by_key][:, None], 3),
    ]


def _merged(level: int, parts: int, folder: str):
    """Merges one part: writes its arrays, returns their description and the next lower order."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        done = [r for r in rows if r["level"] > level]  # files of the higher orders
        tables = [pa.Table.from_pylist(done, _arrow(_ROW))]
        packed = [_unpacked(level, r["words"], r["grams"]) for r in rows if r["level"] == level]
        part = rows[0]["part"]
        del table, rows
        if packed:
            grams, counts, raw = _summed(*(np.concatenate(column) for column in zip(*packed, strict=True)))
            del packed
            arrays = _tables(grams, counts) if level > 1 else HashTable.arrays(_keys(grams), np.stack([counts, raw], 1))
            uri = new_file(folder, ".ngrams")
            with open_output(uri) as out:
                out.write(joined(arrays))
            row = {"level": level, "part": part, "uri": uri} | {f"n{k}": int((counts == k).sum()) for k in (1, 2, 3, 4)}
            row |= {"total": int(counts.sum()), "raw_total": int(raw.sum()), "distinct": len(grams)}
            tables.append(pa.Table.from_pylist([row], _arrow(_ROW)))
            if level > 1:
                lower, seen, raw = _summed(grams[:, 1:], np.ones(len(grams), np.int64), raw)
                tables += [pa.Table.from_batches([b]) for b in _dealt(level - 1, lower, seen, raw, parts)]
        return pa.concat_tables(tables)

    return run


@dataclass
class Level:
    """One order of the model: its files by part, and the statistics of all of them."""

    files: list[str]  # by part; empty where a part has no n-grams
    counts: list[int]  # n-grams seen once, twice, three and four times
    total: int
    raw_total: int
    distinct: int

    @property
    def discounts(self) -> np.ndarray:
        """Discounts by count (0 to 3 and more), after Chen and Goodman.

        Where too few counts are known to estimate one, it is half its count.
        """
        n1, n2, n3, n4 = self.counts
        found = [0.0]
        for k, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1):
            value = k - (k + 1) * n1 / (n1 + 2 * n2) * b / a if a and n1 else 0.0
            found.append(value if 0 < value < k else k / 2)
        return np.array(found)


def trained(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> list[Level]:
    """The model of all texts in ``docs``, lowest order first; an empty table gives an empty model."""
    if order < 2:
        raise ValueError("the order is at least 2")
    spark = docs.sparkSession
    folder, parts = shared_folder(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_counted(order, parts), _ROW)
    for level in range(order, 0, -1):
        rows = rows.groupBy("part").applyInArrow(_merged(level, parts, folder), _ROW)
    files = [[""] * parts for _ in range(order)]
    sums = np.zeros((order, 7), np.int64)
    for r in rows.drop("words", "grams").collect():  # one row for each part and order
        files[r.level - 1][r.part] = r.uri
        sums[r.level - 1] += np.array([r.n1, r.n2, r.n3, r.n4, r.total, r.raw_total, r.distinct])
    return [Level(f, n[:4].tolist(), *n[4:].tolist()) for f, n in zip(files, sums, strict=True)]


class Scorer:
    """Looks up n-grams in the mapped arrays of a model."""

    def __init__(self, levels: list[Level], files: ExitStack):
        self.levels = levels
        self.tables = [
            [self._opened(files.enter_context(mapped(uri, np.uint8))) if uri else None for uri in level.files]
            for level in levels
        ]

    @staticmethod
    def _opened(data: np.ndarray) -> list[HashTable]:
        arrays = split(data)
        return [HashTable(*arrays[i : i + HashTable.ARRAYS]) for i in range(0, len(arrays), HashTable.ARRAYS)]

    def _by_part(self, owners: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, list[HashTable]]]:
        """Positions in ``owners``, in their order, and tables of each part that has any."""
        tables = self.tables[level - 1]
        owner = owners % np.uint64(len(tables))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(tables) + 1, dtype=np.uint64))
        for part in np.flatnonzero(np.diff(cuts)):
            if tables[part]:
                yield order[cuts[part] : cuts[part + 1]], tables[part]

    def words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token by itself, and its count in the training texts."""
        level = self.levels[0]
        keys, back = np.unique(_keys(tokens[:, None]), return_inverse=True)
        seen, raw = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for own, (table,) in self._by_part(keys, 1):
            seen[own], raw[own] = table.find(keys[own]).T
        discounts = level.discounts
        n1, n2 = level.counts[:2]
        spare = discounts @ [0, n1, n2, level.distinct - n1 - n2]
        share = seen - discounts[np.minimum(seen, 3)]
        # The rest is spread evenly over the known words and one for all unknown ones.
        chance = (share + spare / (level.distinct + 1)) / level.total if level.total else np.ones(len(keys))
        return chance[back], raw[back]

    def __call__(self, tokens: np.ndarray, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after its context, and its count in the training texts.

        ``grams[k]`` has the last ``k + 2`` words up to each token.
        """
        chance, raw = self.words(tokens)
        for level, words in enumerate(grams, 2):
            context = _keys(words[:, :-1])
            keys = mix(context, words[:, -1])
            order = np.argsort(context)
            seen = np.zeros(len(keys), np.int64)
            sums = np.zeros((len(keys), 4), np.int64)
            for own, (lone, contexts, ngrams) in self._by_part(context[order], level):
                own = order[own]
                first = np.r_[True, context[own][1:] != context[own][:-1]]
                wanted, back = context[own][first], np.cumsum(first) - 1
                evidence, there = lone.lookup(wanted)
                once = there[back]
                seen[own[once]] = (evidence[back[once]] == _evidence(keys[own[once]])).all(1)
                sums[own[once]] = (1, 1, 0, 0)
                found = np.zeros((len(wanted), 4), np.int64)
                found[~there] = contexts.find(wanted[~there])
                more = found[back, 0] > 0
                sums[own[more]] = found[back[more]]
                own = own[more]
                own = own[np.argsort(keys[own])]
                seen[own] = ngrams.find(keys[own])[:, 0]
            discounts = self.levels[level - 1].discounts
            known = sums[:, 0] > 0
            total = np.maximum(sums[:, 0], 1)
            # Not as a product of matrices, for which each worker would start threads.
            spare = sum(sums[:, k] * discounts[k] for k in (1, 2, 3)) / total
            chance = np.where(known, (seen - discounts[np.minimum(seen, 3)]) / total + spare * chance, chance)
        return chance, raw


def scored(docs: DataFrame, levels: list[Level], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The model's view of every document, one row per row of ``docs``.

    Its id; ``n_tokens``, the words and the end; ``n_known``, those seen in
    training; ``train_tokens``; ``base_score``, the log10 probability under
    add-one counts of single words; ``score``, under the model; and
    ``perplexity``. Null and empty texts have the end as their only token.
    """
    order = len(levels)
    fields = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = ShortHashes()
        with ExitStack() as files:
            scorer = Scorer(levels, files)

            def block(ids: pa.Array, waiting: list[np.ndarray], sizes: np.ndarray) -> pa.RecordBatch:
                words = np.concatenate(waiting)
                chance, raw = scorer(words[:, -1], [words[:, order - n :] for n in range(2, order + 1)])
                starts = np.cumsum(sizes) - sizes
                base = np.log10((raw + 1) / (levels[0].raw_total + levels[0].distinct + 1))
                sums = [np.add.reduceat(x, starts) for x in ((raw > 0).astype(np.int64), base, np.log10(chance))]
                columns = [pa.array(c, kind) for c, (_, kind) in zip([sizes, *sums], fields, strict=True)]
                return pa.RecordBatch.from_arrays([ids, *columns], ["id", *(name for name, _ in fields)])

            for batch in batches:
                start, waiting, sizes = 0, [], np.empty(0, np.int64)
                for grams, own in hashes.grams(batch.column(1), order):
                    waiting.append(grams)
                    sizes = np.append(sizes, own)
                    if sizes.sum() >= SCORED or start + len(sizes) == batch.num_rows:
                        yield block(batch.column(0).slice(start, len(sizes)), waiting, sizes)
                        start, waiting, sizes = start + len(sizes), [], np.empty(0, np.int64)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return found.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(levels[0].raw_total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def held_out(key: Column) -> Column:
    """Whether the document with this id is kept from training: about one in seven."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 7 == 2


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by a model of those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    levels = trained(docs.filter(~held_out(F.col("doc_id"))))
    return scored(docs, levels).withColumn("held_out", held_out(F.col("doc_id")))
