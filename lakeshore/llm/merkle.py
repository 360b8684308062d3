"""Merkle manifest of a dataset: one tree per source, and one over the sources.

Leaves are hashes of whole rows, in the order of their ids. Their places are
found without sorting them: ids set bits in a bitmap per source, kept as
64-bit words and merged while they are counted, and a directory holds the
number of leaves before each word. A leaf's place is that number plus the
bits set before its own.

From then on a place is a key. ``SPAN`` neighbouring nodes at a time meet in
one array by their slot and are hashed ``LEVELS`` levels up, until a single
node is left. On the way down the same arrays hand every leaf the hashes
beside its path, its proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored
from lakeshore.operators.ranking import sequence_number

WIDTH = 16  # nodes that are hashed into one
LEVELS = 3
SPAN = WIDTH**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_HEX = 64
# Words are numbered from 1 for the smallest possible id; rows without an id take word 0.
_FIRST_WORD = 2**57 + 1
_WORD_BITS, _STEP_BITS = 59, 15


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def leaf_hash(columns: Sequence[Column]) -> Column:
    """Hash of the values, each with its length in bytes; ``-`` stands for null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(nodes: bytes, first: bool) -> list[bytes]:
    """The hex digests of each level above ``nodes``, theirs included.

    The first span of a tree ends at a single node; others always go ``LEVELS`` up.
    """
    out = [nodes]
    while len(out[-1]) > _HEX if first else len(out) <= LEVELS:
        below = out[-1]
        out.append(b"".join(_digest(below[k : k + WIDTH * _HEX]) for k in range(0, len(below), WIDTH * _HEX)))
    return out


def _beside(levels: list[bytes], place: int) -> list[tuple[bytes, bytes]]:
    """For each level, the hashes before and after the node on the way up from ``place``."""
    out = []
    for below in levels[:-1]:
        start = place // WIDTH * WIDTH * _HEX
        own = place * _HEX
        out.append((below[start:own], below[own + _HEX : start + WIDTH * _HEX]))
        place //= WIDTH
    return out


def _raised(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    first = table["place"][0].as_py() < SPAN
    node = _levels(b"".join(table["hash"].to_pylist()), first)[-1]
    return pa.table(
        {"tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // SPAN], pa.int64()), "hash": pa.array([node], pa.binary())}
    )


def _split(table: pa.Table) -> tuple[pa.Table, list[bytes], dict]:
    """The nodes of a span in order, their levels, and the row that says what lies above."""
    path = table.filter(pc.is_valid(table["path"]))
    nodes = table.filter(pc.is_null(table["path"])).sort_by("place")
    first = nodes["place"][0].as_py() < SPAN
    return nodes, _levels(b"".join(nodes["hash"].to_pylist()), first), path.select(["path", "subroot"]).to_pylist()[0]


def _lowered(table: pa.Table) -> pa.Table:
    """The path of every node in a span: that within the span, then that of the span."""
    nodes, levels, above = _split(table)
    paths = [
        b"".join(b"%s,%s;" % pair for pair in _beside(levels, place)) + above["path"] for place in range(nodes.num_rows)
    ]
    subroots = pa.array([above["subroot"]] * len(paths), pa.binary())
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": pa.array(paths, pa.binary()), "subroot": subroots})


def _proved(table: pa.Table) -> pa.Table:
    """The proof of every leaf in a span, and the root it leads to from the leaf to check."""
    nodes, levels, above = _split(table)
    upper = [tuple(pair.split(b",")) for pair in above["path"].split(b";")[:-1]]
    upper_hashes = b"".join(before + after for before, after in upper)
    proofs, roots = [], []
    for place, node in enumerate(nodes["checked"].to_pylist()):
        own = _beside(levels, place)
        proofs.append(_digest(b"".join(before + after for before, after in own) + upper_hashes))
        for before, after in (*own, *upper):
            node = _digest(before + node + after)
        roots.append(node)
    columns = {"id": nodes["id"], "leaf": nodes["hash"], "subroot": pa.array([above["subroot"]] * len(proofs), pa.binary())}
    return pa.table(columns | {"proof": pa.array(proofs, pa.binary()), "folded": pa.array(roots, pa.binary())})


_NODE = "tree string, place long, hash binary"
_PATH = "tree string, place long, path binary, subroot binary"
_SPAN_NUMBER = f"place div {SPAN} AS span"


def _up(nodes: DataFrame) -> list[DataFrame]:
    """The stored nodes of every round, up to one node for each tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("place")).first()[0] or 0) > 0:
        above = rounds[-1].select("tree", "place", "hash", F.expr(_SPAN_NUMBER)).groupBy("tree", "span").applyInArrow(_raised, _NODE)
        rounds.append(stored(above, "merkle-nodes"))
    return rounds


def _with_paths(nodes: DataFrame, paths: DataFrame, function, schema: str) -> DataFrame:
    """Applies ``function`` to each span of ``nodes`` with the path of the node above it."""
    rows = nodes.select("*", F.expr(_SPAN_NUMBER)).unionByName(paths.withColumnRenamed("place", "span"), allowMissingColumns=True)
    return rows.groupBy("tree", "span").applyInArrow(function, schema)


def _running(counts: DataFrame, bits: int = _WORD_BITS) -> DataFrame:
    """``counts`` (tree, word, n) with ``before``, the sum of ``n`` over the tree's smaller words.

    Sums are taken over at most 2**15 neighbours at a time, then over their totals.
    """
    block = F.shiftright("word", _STEP_BITS)
    order = Window.partitionBy("tree", block).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    own = counts.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    if bits <= _STEP_BITS:
        return own
    totals = counts.groupBy("tree", block.alias("word")).agg(F.sum("n").alias("n"))
    above = _running(totals, bits - _STEP_BITS).select("tree", F.col("word").alias("block"), F.col("before").alias("earlier"))
    joined = own.withColumn("block", block).join(above, ["tree", "block"])
    return joined.withColumn("before", F.col("before") + F.col("earlier")).drop("block", "earlier")


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, hash and others) with ``place``, from 0 within each tree.

    Rows go by id, those without one first. Rows that share an id go by their
    hash; exact copies take neighbouring places.
    """
    word = F.coalesce(F.shiftright("id", 6) + F.lit(_FIRST_WORD), F.lit(0)).cast("long")
    bit = F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    keyed = rows.withColumn("word", word).withColumn("bit", bit)
    words = keyed.groupBy("tree", "word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count(F.lit(1)).alias("n")
    )
    words = stored(words, "merkle-words")
    directory = words.join(_running(words.select("tree", "word", "n")).drop("n"), ["tree", "word"])
    smaller = F.expr("shiftrightunsigned(shiftrightunsigned(-1L, 63 - bit), 1)")
    found = keyed.join(directory, ["tree", "word"]).withColumn(
        "place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))
    )
    found = stored(found.withColumn("shared", F.col("n") != F.bit_count("bits")).drop("bits", "n", "bit"), "merkle-places")
    # Words in which an id occurs more than once are numbered row by row.
    order = [F.col("tree"), F.col("word"), F.col("id").asc_nulls_first(), F.col("hash"), F.rand(0)]
    numbered = sequence_number(found.filter("shared"), order, "number")
    starts = numbered.groupBy("tree", "word").agg(F.min("number").alias("start"))
    numbered = numbered.join(starts, ["tree", "word"]).withColumn("place", F.col("before") + F.col("number") - F.col("start"))
    columns = [*rows.columns, "place"]
    return found.filter("NOT shared").select(*columns).unionByName(numbered.select(*columns))


def manifest(docs: DataFrame, id_col: str, source_col: str, leaf: Column, checked: Column) -> DataFrame:
    """Leaf, roots and proof of every row, and whether the proof holds for ``checked``.

    ``leaf`` is the hash that the trees are built from, ``checked`` the one
    whose proof is folded, for example that of a later copy of the row. Both
    are hex digests in columns of ``docs``; ids are integers or null. A null
    source is a source of its own. Other columns play no part. An empty table
    gives no rows.
    """
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).cast("long").alias("id"),
        F.encode(leaf, "UTF-8").alias("hash"),
        F.encode(checked, "UTF-8").alias("checked"),
    )
    leaves = stored(placed(stored(rows, "merkle-leaves")), "merkle-placed")
    rounds = _up(leaves)
    sources = sequence_number(rounds[-1].select("tree", "hash"), [F.col("tree")], "number")
    sources = stored(sources.select(F.col("tree").alias("source"), F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), "hash"), "merkle-sources")
    top = _up(sources)
    last = top[-1].first()
    root = F.lit(last["hash"].decode() if last else None).cast("string")

    paths = top[-1].select("tree", "place", F.lit(b"").alias("path"), F.lit(None).cast("binary").alias("subroot"))
    for nodes in top[-2::-1]:
        paths = _with_paths(nodes.select("tree", "place", "hash"), paths, _lowered, _PATH)
    subroots = sources.select("place", F.col("source").alias("tree"), F.col("hash").alias("subroot"))
    paths = paths.select("place", "path").join(subroots, "place").select("tree", F.lit(0).cast("long").alias("place"), "path", "subroot")
    for nodes in rounds[-2:0:-1]:
        paths = stored(_with_paths(nodes, paths, _lowered, _PATH), "merkle-paths")
    proofs = _with_paths(leaves, paths, _proved, "id long, leaf binary, subroot binary, proof binary, folded binary")
    return proofs.select(
        F.col("id").alias(id_col),
        *[F.decode(name, "UTF-8").alias(name) for name in ("leaf", "subroot")],
        root.alias("root"),
        F.decode("proof", "UTF-8").alias("proof_sha256"),
        F.decode("folded", "UTF-8").alias("folded_root"),
        (F.decode("folded", "UTF-8") == root).alias("verified"),
    )


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, with every proof tried out.

    About one document in five is checked as a copy that lost its capital
    letters, so its proof fails if it had any.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    damaged = [F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in COLUMNS]
    leaf = leaf_hash([F.col(c) for c in COLUMNS])
    copied = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    return manifest(docs, "doc_id", "source", leaf, F.when(copied, leaf_hash(damaged)).otherwise(leaf))
