"""Token-id files: frequency-ranked ids in one to four bytes each.

A file holds one block of documents in ascending id order. Its ids are
replaced by their frequency rank within the block, so the most frequent 256
take one byte, the next 65,280 two, and so on. Lengths are kept apart from the
data: one control byte has those of four ids. Reading looks up each control
byte in a table of 256 rows and gathers all data bytes at once.

Layout, all little-endian: the magic bytes, four unsigned 64-bit counts
(documents, ids, vocabulary, data bytes), document ids (int64), ids per
document (uint32), the id of each rank (uint32), control bytes, data bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lakeshore.llm.storage import new_file, open_input, open_output, shared_folder, stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Ids in a file, unless one document has more; and pieces whose ids a worker remembers.
BLOCK_IDS = 4_000_000
REMEMBERED = 500_000
MAGIC = b"RANKIDS1"
# The stages before the tokenizer's model that PIECE stands for, in texts without FOREIGN characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
STAGES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
FOREIGN = re.compile("[^\t\n\r -~À-ÖØ-öø-ÿ]")
PIECE = re.compile("[a-zß-öø-ÿ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\t\n\r 0-9a-zß-öø-ÿ]+")
# The model reads bytes as printable characters, those of ASCII as themselves.
BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
SHOWN = {c: BYTES.pre_tokenize_str(c)[0][0] for c in map(chr, range(ord("ß"), ord("ÿ") + 1))}
# For each control byte, the bytes of its four ids.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def packed(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file of documents with these ids and numbers of token ids."""
    uses = np.bincount(ids)
    known = np.flatnonzero(uses)
    by_use = np.lexsort((known, -uses[known]))
    rank = np.empty(len(uses), np.uint32)
    rank[known[by_use]] = np.arange(len(known))
    values = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    values[: len(ids)] = rank[ids]
    extra = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    head = np.array([len(doc_ids), len(ids), len(known), len(data)], "<u8")
    parts = (head, doc_ids.astype("<i8"), counts.astype("<u4"), known[by_use].astype("<u4"), control, data)
    return MAGIC + b"".join(part.tobytes() for part in parts)


def unpacked(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of token ids, and all token ids of a file."""
    if file[:8] != MAGIC:
        raise ValueError("not a token-id file")
    docs, ids, vocabulary, size = np.frombuffer(file, "<u8", 4, 8).tolist()
    at = 40
    out = []
    for kind, n in (("<i8", docs), ("<u4", docs), ("<u4", vocabulary), ("u1", -(-ids // 4)), ("u1", size)):
        out.append(np.frombuffer(file, kind, n, at))
        at += out[-1].nbytes
    doc_ids, counts, known, control, data = out
    lengths = LENGTHS[control].ravel()
    starts = np.cumsum(lengths) - lengths
    values = np.zeros(len(lengths), np.int64)
    for k in range(4):
        own = np.flatnonzero(lengths > k) if k else slice(None)
        values[own] |= data[starts[own] + k].astype(np.int64) << (8 * k)
    return doc_ids, counts, known[values[:ids]] if ids else known[:0]


class _PieceIds(dict):
    """Little-endian 32-bit ids by piece of text.

    A piece is what the tokenizer's model gets: a run of letters, a digit, or a
    run of other characters. Texts of ASCII and Latin-1 letters are cut into
    pieces here, so each distinct one passes the model once. Other texts, and
    those for a tokenizer with other stages before its model, are cut at spaces
    only: the tokenizer drops white space, so words can be encoded alone.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.words: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        stages, vocabulary = json.loads(definition), self.tokenizer.get_vocab()
        end = stages["model"].get("end_of_word_suffix")
        letters = pre_tokenizers.ByteLevel.alphabet()
        self.known = bool(end) and STAGES.items() <= stages.items() and all({c, c + end} <= vocabulary.keys() for c in letters)
        self.added = [token["content"] for token in stages["added_tokens"]]
        # Tokens that end a piece.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if end and token.endswith(end)]] = True

    def _cut(self, text: str) -> bool:
        return self.known and not FOREIGN.search(text) and not any(token in text for token in self.added)

    def _learn(self, new: set[str]) -> None:
        text = " ".join(new)
        for letter, shown in SHOWN.items():
            text = text.replace(letter, shown)
        # Encoding as a batch skips the positions of tokens in the text, which take most of the time.
        found = self.model.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(found[0].ids, "<u4")
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        self.update((piece, data[a:b]) for piece, a, b in zip(new, [0, *ends[:-1]], ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) + len(self.words) > REMEMBERED:
            self.clear()
            self.words.clear()
        cut = [self._cut(text) for text in texts]
        parts = [PIECE.findall(text.lower()) if own else text.split(" ") for text, own in zip(texts, cut, strict=True)]
        pieces = chain.from_iterable(p for p, own in zip(parts, cut, strict=True) if own)
        new = set(filterfalse(self.__contains__, pieces))
        if new:
            self._learn(new)
        words = list(set().union(*(p for p, own in zip(parts, cut, strict=True) if not own)).difference(self.words))
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.words.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(words, found, strict=True))
        return [b"".join(map((self if own else self.words).__getitem__, p)) for p, own in zip(parts, cut, strict=True)]


@lru_cache(maxsize=1)
def _piece_ids(definition: str) -> _PieceIds:
    """The pieces that this worker has seen, kept from task to task."""
    return _PieceIds(definition)


def written(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encodes all texts into files in ``folder`` and returns their list.

    One row for each file: ``part`` and ``block``, which put the files in
    order, ``uri``, ``documents`` and ``ids``. Ids of documents are integers.
    Null and empty texts have ``end_id`` only, which closes every document.
    An empty table gives no files.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()
    kind = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("uri", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces = _piece_ids(definition)
        part, block = TaskContext.get().partitionId(), 0
        names: list[int] = []
        waiting: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            uri = new_file(folder, ".ids")
            counts = np.fromiter(map(len, waiting), np.int64, len(waiting)) // 4
            with open_output(uri) as out:
                out.write(packed(np.array(names, np.int64), counts, np.frombuffer(b"".join(waiting), "<u4")))
            row = {"part": part, "block": block, "uri": uri, "documents": len(names), "ids": int(counts.sum())}
            return pa.RecordBatch.from_pylist([row], kind)

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                names += rows.column(0).to_pylist()
                own = [ids + end for ids in pieces.encode([text or "" for text in rows.column(1).to_pylist()])]
                waiting += own
                held += sum(map(len, own)) // 4
                if held >= BLOCK_IDS:
                    yield flush()
                    names, waiting, held, block = [], [], 0, block + 1
        if names:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(run, "part int, block int, uri string, documents long, ids long"), "token-files")


def read(files: DataFrame) -> DataFrame:
    """All documents in ``files``: ``id``, ``start`` (ids of all documents before), ``n_tokens``, ``token_ids``."""
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("uri", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with open_input(uri) as file:
                    doc_ids, counts, ids = unpacked(file.read())
                ends = np.cumsum(counts, dtype=np.int64)
                data, cuts = ids.astype("<u4").tobytes(), [0, *(ends * 4).tolist()]
                own = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(first + ends - counts), pa.array(counts.astype(np.int64)), pa.array(own, pa.binary())],
                    ["id", "start", "n_tokens", "token_ids"],
                )

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "uri").mapInArrow(run, "id long, start long, n_tokens long, token_ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents as read back from their token-id files, with a checksum of their ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = written(docs, tokenizer, shared_folder(spark, "token-ids"))
    return read(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
