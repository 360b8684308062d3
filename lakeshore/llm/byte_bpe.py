"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and the bytes of each piece are merged, lowest
rank first and leftmost first among equals, until no neighbouring tokens form
a known one. A segment tree over the byte positions of a piece keeps the
leftmost lowest rank at its root; a merge changes three leaves (the merged
pair, its left neighbour and the token that vanished), so it costs a number
of steps that grows with the logarithm of the piece. The trees of many pieces
advance side by side as numpy arrays, and a task encodes each distinct piece
once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# Splits text before merging: English clitics, words, numbers and other
# characters with the space before them, then white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Characters of text split at a time, and distinct pieces remembered by a task.
CHUNK_CHARS = 1_000_000
REMEMBERED = 1_000_000
# Bytes of pieces merged side by side, few enough for the processor's cache.
BLOCK_BYTES = 1 << 16
_NONE = np.int64(1) << np.int64(62)


class Vocabulary:
    """Token bytes by id, and the id that each mergeable pair of ids becomes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:k]] << 32) | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[int(k)] for k in self.keys], np.int64)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a base64 token and its rank on each line."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, or a value above all ids."""
        if not len(self.keys):
            return np.full(left.shape, _NONE)
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_width.setdefault(max(1, (len(piece) - 1).bit_length()), []).append(i)
        for depth, members in by_width.items():
            step = max(1, BLOCK_BYTES >> depth)
            for start in range(0, len(members), step):
                part = members[start : start + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], depth), strict=True):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], depth: int) -> list[bytes]:
        """Encodes pieces of at most ``2 ** depth`` bytes with one tree each."""
        n, width = len(pieces), 1 << depth
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        # Column ``width`` stands for what lies beyond either end.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][np.arange(width) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        after[np.arange(n), sizes - 1] = width
        places = np.arange(width)
        tree = np.full((n, 2 * width), _NONE, np.int64)

        def leaf(rank: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(rank == _NONE, _NONE, (rank << depth) | place)  # the leftmost of equal ranks is smallest

        tree[:, width:] = leaf(self.rank(ids[:, :width], ids[:, 1:]), places)
        for level in range(depth - 1, -1, -1):
            low, high = 1 << level, 2 << level
            tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])
        # Flat views: entry (row, place) is at row * (width + 1) + place, node k of a tree at row * 2 * width + k.
        ids_, after_, before_, tree_ = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            row, root = rows * (width + 1), rows * (2 * width)
            best = tree_[root + 1]
            at = best & (width - 1)
            gone = after_[row + at]
            right, left = after_[row + gone], before_[row + at]
            merged = best >> depth
            ids_[row + at] = merged
            ids_[row + gone] = -1
            after_[row + at] = right
            before_[row + right] = at
            # Without a left neighbour, the vanished leaf takes its place in the update.
            first = left == width
            rank = self.rank(
                np.concatenate([merged, ids_[row + left]]), np.concatenate([ids_[row + right], merged])
            )
            nodes = np.concatenate([gone, at, np.where(first, gone, left)]) + width
            roots = np.concatenate([root, root, root])
            tree_[roots + nodes] = np.concatenate(
                [np.full(len(rows), _NONE), leaf(rank, np.concatenate([at, left]))]
            )
            for _ in range(depth):
                nodes >>= 1
                below = roots + 2 * nodes
                tree_[roots + nodes] = np.minimum(tree_[below], tree_[below + 1])
            rows = rows[tree_[root + 1] != _NONE]
        live = ids[:, :width] >= 0
        flat = ids[:, :width][live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class _Encoder:
    """Encodes texts, remembering the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self.vocabulary.encode([piece.encode() for piece in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]


def encoded(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``token_ids``, one row per row of ``docs``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, as training
    jobs map them. Null and empty texts have none. The vocabulary, a file of
    fixed size, is read where this is called and sent to the tasks.
    """
    vocabulary = Vocabulary.read(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(vocabulary)
        for batch in batches:
            start = chars = 0
            waiting: list[str] = []
            for i, text in enumerate(batch.column(1), 1):
                waiting.append(text.as_py() or "")
                chars += len(waiting[-1])
                if chars >= CHUNK_CHARS or i == batch.num_rows:
                    ids = pa.array(encode(waiting), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, i - start), ids], ["id", "token_ids"])
                    start, chars, waiting = i, 0, []

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decoded(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``text_bytes``, the UTF-8 text behind ``token_ids``, to each row (empty for null)."""
    tokens = Vocabulary.read(ranks_path).tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                for ids in batch.column("token_ids")
            ]
            yield batch.append_column("text_bytes", pa.array(found, pa.binary()))

    schema = StructType([*rows.schema.fields, StructField("text_bytes", BinaryType())])
    return rows.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of the ids, and of the text decoded from them, for each document."""
    return decoded(encoded(docs, ranks_path, id_col, text_col), ranks_path).select(
        id_col,
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens of the vocabulary in the folder ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), ranks)
