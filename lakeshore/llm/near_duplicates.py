"""Near-duplicate documents by b-bit MinHash.

Each text becomes a set of word shingles. Texts with equal sets are one class
from the start, so later work is done once per class. Of every class:

1. 128 minima of hashed shingles give 32 band keys, and their two lowest bits,
   packed into four integers, a signature.
2. Classes that share a band key are candidates. Within a bucket all are
   paired with its smallest id, never with each other.
3. The number of equal bit pairs, corrected for chance matches, estimates the
   similarity; pairs that stay six standard errors below the threshold go.
4. The shingle sets of the rest are compared in full, and links joined into
   components. One link ties a class to its component, so each is compared
   with its closest partner first, then with the class closest to that one,
   and with its other partners only where that may join two components.
5. Where a bucket still holds several components, members outside the largest
   one are compared with the members of the others, so that no link is missed
   because a bucket's first document was unlike both ends. For this, each
   member notes once how its shingles differ from those of the largest
   component's first document. Two such short lists tell exactly how much two
   members share, so no text is read for a pair, and only the names of
   components that belong together leave the comparison.

Two texts at the threshold share no band with a chance below 1 in 10 million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.storage import stored
from lakeshore.llm.words import WordHashes, mix, shingles, texts

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
SIMILARITY = 80  # percent
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_EVEN_BITS = 0x5555555555555555
_SIGNATURE = [f"s{k}" for k in range(HASHES // 32)]


def _minima(sets: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of hashed shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    step = (1 << 18) // HASHES
    for start in range(0, len(sets), step):
        np.minimum(least, (_MULTIPLIERS[:, None] * sets[None, start : start + step]).min(axis=1), out=least)
    return least >> np.uint64(20)


def _low_bits(minima: np.ndarray) -> np.ndarray:
    """The two lowest bits of all minima, 32 pairs to an integer."""
    pairs = (minima & np.uint64(3)).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(pairs, axis=1).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, digests, bands, packed = [], [], [], []
            for text in texts(batch.column(1)):
                own = shingles(hashes.of(text.lower().split()), size)
                counts.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                if not len(own):
                    bands.append([])
                    packed.append(np.zeros(4, np.int64))
                    continue
                minima = _minima(own)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in minima.reshape(BANDS, ROWS).T:
                    keys = mix(keys, column)
                bands.append(keys.view(np.int64))
                packed.append(_low_bits(minima))
            signature = np.array(packed, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())]
                + [pa.array(bands, pa.list_(pa.int64()))]
                + [pa.array(signature[:, k]) for k in range(4)],
                ["id", "n_shingles", "digest", "bands", *_SIGNATURE],
            )

    return run


def _different(a: str, b: str) -> Column:
    """In how many bit pairs the signatures of ``a`` and ``b`` differ."""
    return sum(
        F.bit_count(
            F.expr(f"({a}.{s} ^ {b}.{s}) | shiftrightunsigned({a}.{s} ^ {b}.{s}, 1)").bitwiseAND(F.lit(_EVEN_BITS))
        )
        for s in _SIGNATURE
    )


def _alike(a: str, b: str, similarity: int) -> Column:
    """Whether the signatures of ``a`` and ``b`` allow for the wanted similarity, give or take six standard errors."""
    chance = 0.25  # that two unequal minima agree in two bits
    wanted = chance + (1 - chance) * similarity / 100
    least = wanted - 6 * math.sqrt(wanted * (1 - wanted) / HASHES)
    return F.lit(HASHES) - _different(a, b) >= F.lit(math.floor(least * HASHES))


def _with_texts(pairs: DataFrame, content: DataFrame) -> DataFrame:
    """Pairs of ids followed by both texts; texts are large for their number of rows, so they are never broadcast."""
    u, v = pairs.columns
    own = content.select(F.col("id").alias(u), F.col("text").alias("u_text"))
    other = content.select(F.col("id").alias(v), F.col("text").alias("v_text"))
    return pairs.join(own.hint("merge"), u).join(other.hint("merge"), v).select(u, v, "u_text", "v_text")


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (u, v) whose ends are not in one component yet."""
    for end in ("u", "v"):
        pairs = pairs.join(found.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
    return pairs.filter("u_in IS NULL OR v_in IS NULL OR u_in != v_in").select("u", "v")


def _confirmed(pairs: DataFrame, content: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are similar enough, with the ``share`` they have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        last, kept = None, None
        for batch in batches:
            shares = []
            for u_text, v_text in zip(texts(batch.column(2)), texts(batch.column(3)), strict=True):
                if v_text != last:  # rows of one v mostly follow each other
                    last, kept = v_text, shingles(hashes.of(v_text.lower().split()), size)
                own = shingles(hashes.of(u_text.lower().split()), size)
                common = len(own) + len(kept) - len(np.union1d(own, kept))
                either = len(own) + len(kept) - common
                shares.append(common / either if common and 100 * common >= similarity * either else None)
            yield batch.select([0, 1]).append_column("share", pa.array(shares, pa.float64())).filter(
                pa.array([share is not None for share in shares], pa.bool_())
            )

    kind = content.schema["id"].dataType.simpleString()
    found = _with_texts(pairs, content).mapInArrow(run, f"u {kind}, v {kind}, share double")
    return stored(found, "links")


def _differences(pairs: DataFrame, content: DataFrame, size: int) -> DataFrame:
    """How the shingles of each ``node`` differ from those of the ``centre`` it is paired with.

    Adds ``n`` and ``centre_n``, the sizes of both sets, and the shingles that
    the node has in addition (``added``) and that it lacks (``lacking``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        last, centre = None, None
        for batch in batches:
            found = []
            for text, middle in zip(texts(batch.column(2)), texts(batch.column(3)), strict=True):
                if middle != last:  # rows of one centre mostly follow each other
                    last, centre = middle, shingles(hashes.of(middle.lower().split()), size)
                own = shingles(hashes.of(text.lower().split()), size)
                more, less = (np.setdiff1d(x, y, True).view(np.int64) for x, y in ((own, centre), (centre, own)))
                found.append((len(own), len(centre), more, less))
            columns = list(zip(*found, strict=True)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["node", "centre", "n", "centre_n", "added", "lacking"],
            )

    kind = content.schema["id"].dataType.simpleString()
    schema = f"node {kind}, centre {kind}, n long, centre_n long, added array<long>, lacking array<long>"
    found = _with_texts(pairs, content).mapInArrow(run, schema)
    return stored(found, "differences").dropDuplicates(["node", "centre"])


def _linked(a: str, b: str, similarity: int) -> Column:
    """Whether two nodes are similar enough, from their differences to one centre."""
    both_lack = F.size(F.array_intersect(f"{a}.lacking", f"{b}.lacking"))
    kept = F.col(f"{a}.centre_n") - F.size(f"{a}.lacking") - F.size(f"{b}.lacking") + both_lack
    common = kept + F.size(F.array_intersect(f"{a}.added", f"{b}.added"))
    either = F.col(f"{a}.n") + F.col(f"{b}.n") - common
    return 100 * common >= similarity * either


def classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: int = SIMILARITY
) -> DataFrame:
    """The near-duplicate class of every document.

    One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links of at least ``similarity`` percent) and
    ``kept`` (the row is that one). A text of fewer than ``shingle_words``
    words is one shingle. Null, empty and blank texts have none and are
    linked with nothing. Rows that share an id count as one document. Rows
    without an id are kept unless their words equal those of a row with one.
    Other columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = rows.mapInArrow(
        _signatures(shingle_words),
        f"id {kind}, n_shingles long, digest binary, bands array<long>, s0 long, s1 long, s2 long, s3 long",
    )
    signed = stored(signed, "signatures")
    # One node for each distinct shingle set.
    same = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("node"))
    nodes = signed.join(same, (signed["digest"] == same["digest"]) & (signed["id"] == same["node"])).select(
        "node", "bands", *_SIGNATURE
    )
    nodes = stored(nodes.dropDuplicates(["node"]), "nodes")
    signatures = nodes.select("node", *_SIGNATURE)
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(members.join(buckets, "band"), "buckets")
    # Stored first, so that its size is known when Spark decides whether texts must move to be filtered.
    candidates = stored(shared.select(F.col("node").alias("id")).distinct(), "candidates")
    content = stored(rows.join(candidates, "id", "left_semi"), "candidate-texts")

    first = shared.filter("node != hub").select(F.col("node").alias("u"), F.col("hub").alias("v")).distinct()
    first = (
        first.join(signatures.alias("a"), F.col("u") == F.col("a.node"))
        .join(signatures.alias("b"), F.col("v") == F.col("b.node"))
        .filter(_alike("a", "b", similarity))
        .select("u", "v", _different("a", "b").alias("different"))
    )
    first = stored(first, "pairs")
    closest = stored(first.groupBy("u").agg(F.min_by("v", F.struct("different", "v")).alias("v")), "closest")
    links = _confirmed(closest, content, shingle_words, similarity)
    # Edited copies are closer to what they were copied from than to each other.
    centres = links.groupBy("v").agg(F.max_by("u", F.struct("share", "u")).alias("centre"))
    second = closest.join(centres, "v").filter("u != centre").select("u", F.col("centre").alias("v"))
    others = first.select("u", "v").join(closest, ["u", "v"], "left_anti")
    for pairs in (second, others):
        open_pairs = stored(_apart(pairs, connected_components(links)), "open-pairs")
        links = links.unionByName(_confirmed(open_pairs, content, shingle_words, similarity))
    found = connected_components(links)

    # Buckets of three or more that hold several components.
    placed = (
        shared.filter("n > 2")
        .join(found, "node", "left")
        .select("band", "node", F.coalesce("component", "node").alias("component"))
    )
    parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")
    )
    mixed = placed.join(mixed.filter("parts > 1").withColumnRenamed("largest", "centre"), "band")
    mixed = stored(mixed, "mixed-buckets")
    differences = _differences(mixed.select("node", "centre").distinct(), content, shingle_words)
    mixed = mixed.join(signatures, "node").join(differences, ["node", "centre"])
    outside = mixed.filter("component != centre")
    a, b = outside.alias("a"), mixed.filter("component = centre").alias("b")
    similar = (F.col("a.band") == F.col("b.band")) & _alike("a", "b", similarity) & _linked("a", "b", similarity)
    inwards = a.join(b, similar, "left_semi").select(F.col("component").alias("u"), F.col("centre").alias("v"))
    others = a.join(outside.alias("b"), similar & (F.col("a.component") < F.col("b.component")))
    others = others.select(F.col("a.component").alias("u"), F.col("b.component").alias("v"))
    more = inwards.distinct().unionByName(others.distinct())
    found = connected_components(found.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(more))

    named = same.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        signed.select("id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
        )
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller id."""
    gone = classes(docs, id_col, text_col).filter("NOT kept").select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their near-duplicate class, on shingles of four words."""
    return classes(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)
