"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts, up to ``ORDER`` bytes long, with
the bytes that followed each context in texts of that language. A byte costs
what it takes to code it after its longest known context; where it never
followed that context, an escape is coded and the next shorter context tried.
The statistics are frozen after training, so the costs of all contexts are
worked out once, and a text's length in each language's code is exact. The
language with the shortest code wins.

Texts are compared by their letters: A-Z are lower-cased, and every other
ASCII character stands for a word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.words import texts

ORDER = 4
# Bytes of text that each language is learned from, about; a bound on the model's size too.
SAMPLE_BYTES = 8_000_000
# Bytes looked at in one go.
BLOCK = 1_000_000
UNKNOWN = "und"

_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _grams(pieces: list[bytes], order: int) -> np.ndarray:
    """For every place in the joined pieces, the ``order + 1`` bytes from there on as a number."""
    data = np.frombuffer(b"".join([*pieces, b" " * order]), np.uint8)
    n = len(data) - order
    keys = data[:n].astype(np.uint64)
    for k in range(1, order + 1):
        keys = (keys << np.uint64(8)) | data[k : n + k]
    return keys


def _pieces(text: bytes, order: int) -> Iterator[bytes]:
    """The text after ``order`` blanks, in pieces that overlap by that much."""
    data = b" " * order + text.translate(_FOLDED)
    for start in range(0, max(len(data) - order, 1), BLOCK):
        yield data[start : start + BLOCK + order]


def _counted(order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held: dict[str, int] = {}

        def flush(lang: str) -> pa.RecordBatch:
            pieces = waiting.pop(lang)
            held.pop(lang)
            grams, lengths = _grams(pieces, order), np.array([len(p) for p in pieces])
            # Grams that start in the last bytes of a piece run into the next one.
            edge = (np.cumsum(lengths)[:, None] - np.arange(1, order + 1)).ravel()
            found, counts = np.unique(np.delete(grams, edge), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "gram", "n"],
            )

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                for piece in _pieces(text, order):
                    waiting.setdefault(lang, []).append(piece)
                    held[lang] = held.get(lang, 0) + len(piece)
                    if held[lang] >= BLOCK:
                        yield flush(lang)
        for lang in list(waiting):
            yield flush(lang)

    return run


@dataclass
class Contexts:
    """One context length: what each language pays for known bytes, and for an escape."""

    grams: np.ndarray  # context and byte, sorted
    costs: np.ndarray  # bits, a column for each language
    contexts: np.ndarray  # sorted
    escapes: np.ndarray  # bits; nothing where the language does not know the context


@dataclass
class Model:
    languages: list[str]
    levels: list[Contexts]  # shortest context first

    @property
    def order(self) -> int:
        return len(self.levels) - 1

    def bits(self, grams: np.ndarray, level: int | None = None) -> np.ndarray:
        """Cost of the last byte of each gram after the bytes before it, by language."""
        level = self.order if level is None else level
        if level < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        known = self.levels[level]
        at = np.minimum(np.searchsorted(known.grams, grams), len(known.grams) - 1)
        out = known.costs[at]
        new = np.flatnonzero(known.grams[at] != grams)
        if len(new):
            out[new] = self._escaped(grams[new], level)
        return out

    def _escaped(self, grams: np.ndarray, level: int) -> np.ndarray:
        known, wanted = self.levels[level], grams >> np.uint64(8)
        at = np.minimum(np.searchsorted(known.contexts, wanted), len(known.contexts) - 1)
        escapes = known.escapes[at] * (known.contexts[at] == wanted)[:, None]
        shorter = grams & np.uint64((1 << 8 * level) - 1)
        return escapes + self.bits(shorter, level - 1)


def frozen(languages: list[str], lang: np.ndarray, grams: np.ndarray, counts: np.ndarray, order: int) -> Model:
    """The model of counted grams of ``order + 1`` bytes; ``lang`` has positions in ``languages``."""
    model = Model(languages, [])
    for level in range(order + 1):
        tail = grams & np.uint64((1 << 8 * (level + 1)) - 1)
        keys, at = np.unique(tail, return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (at, lang), counts)
        contexts, own = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, own, seen)
        np.add.at(kinds, own, seen > 0)
        both = np.maximum(total + kinds, 1)
        escapes = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / both), 0).astype(np.float32)
        model.levels.append(Contexts(keys, np.empty(0), contexts, escapes))
        paid = -np.log2(np.maximum(seen, 1) / both[own])
        model.levels[level].costs = np.where(seen > 0, paid, model._escaped(keys, level)).astype(np.float32)
    return model


def trained(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> Model:
    """A model of the languages named in ``docs``; rows without text or language are left out.

    Languages with more than ``sample_bytes`` of text are learned from a part
    of their documents, chosen by a hash of the text. There should be at most
    some hundred languages, as each has its column in the model.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order is from 1 to 7")
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text").cast("double")).alias("size"))
    share = F.least(F.lit(1.0), F.lit(float(sample_bytes)) / F.greatest("size", F.lit(1.0)))
    shares = {r["lang"]: r["share"] for r in sizes.select("lang", share.alias("share")).collect()}  # one row a language
    if not shares:
        return Model([], [])
    chosen = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chosen * 1_000_000)
    counts = sample.mapInArrow(_counted(order), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    if not found.num_rows:
        return Model([], [])
    names = sorted(set(found["lang"].unique().to_pylist()), key=str.encode)
    lang = np.searchsorted(np.array(names, object), found["lang"].to_numpy(zero_copy_only=False))
    return frozen(names, lang, found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy(), order)


def identified(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``.

    The score is the probability of that language among those of the model,
    given the text. Null texts, texts without a letter, and all texts if the
    model knows no language, are ``und`` with score 0. Ties go to the
    language that comes first by name. Only the text is looked at.
    """
    letters = F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select(F.col(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        order = model.order

        def lengths(pieces: list[bytes]) -> np.ndarray:
            ends = np.cumsum([len(p) for p in pieces])
            starts = np.r_[0, ends[:-1]]
            bits = model.bits(_grams(pieces, order)).astype(np.float64)
            return np.add.reduceat(bits, np.stack([starts, ends - order], 1).ravel())[::2]

        for batch in batches:
            total = np.zeros((batch.num_rows, len(model.languages)))
            pieces, owners, held = [], [], 0
            for i, text in enumerate(texts(batch.column(1))):
                for piece in _pieces(text, order):
                    pieces.append(piece)
                    owners.append(i)
                    held += len(piece)
                    if held >= BLOCK:
                        np.add.at(total, owners, lengths(pieces))
                        pieces, owners, held = [], [], 0
            if pieces:
                np.add.at(total, owners, lengths(pieces))
            best = total.argmin(axis=1)
            chance = 1 / np.exp2(np.maximum(total.min(axis=1)[:, None] - total, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.languages[k] for k in best], pa.string()), pa.array(chance), batch.column(2)],
                ["id", "lang_pred", "score", "letters"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.when(letters, F.col(text_col).cast("string")).alias("text"), letters.alias("letters"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, letters boolean")
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def held_out(key: Column) -> Column:
    """Whether the document with this id is kept from training: about one in three."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = trained(docs.filter(~held_out(F.col("doc_id"))))
    found = identified(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
