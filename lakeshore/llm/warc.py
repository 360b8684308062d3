"""WARC archives with one gzip member for each record.

Crawlers often leave an archive as a single gzip stream, where reaching one
record means inflating all before it. The normaliser inflates such a file
once, writes every record as a member of its own, and puts an index beside
the new file with the offset and length of each. Records can then be read by
seeking.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import new_file, open_input, open_output, shared_folder, stored

CHUNK = 1 << 20
# Tasks that share the records of one payload.
SALTS = 32
_ID = "urn:x-page:"
_FILES = pa.schema([("uri", pa.string()), ("index_uri", pa.string()), ("records", pa.int64())])


def _record(kind: str, page: str, url: str, payload: bytes, original: str | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{_ID}{quote(page, safe='')}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_ID}{quote(original, safe='')}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records from a stream of inflated bytes."""
    held = bytearray()
    wanted = 0  # bytes needed before it is worth looking again
    for chunk in chunks:
        held += chunk
        while len(held) >= wanted and (end := held.find(b"\r\n\r\n")) >= 0:
            size = end + 4 + int(_headers(bytes(held[:end]))["content-length"]) + 4
            if len(held) < size:
                wanted = size
                break
            yield bytes(held[:size])
            del held[:size]
            wanted = 0
    if held:
        raise ValueError(f"{len(held)} bytes after the last whole record")


def _inflated(file) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in chunks."""
    inflater = zlib.decompressobj(31)
    while data := file.read(CHUNK):
        while data:
            yield inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Columns ``page``, ``url``, ``payload`` and ``original`` for all rows of ``pages``.

    ``original`` is the largest id with the same payload of at least
    ``min_bytes`` bytes where that is another row's, else null. Null html is
    an empty payload. Rows without an id point at a row that has one.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    same = rows.filter(F.length("payload") >= min_bytes).groupBy("digest").agg(F.max("page").alias("largest"), F.count(F.lit(1)).alias("n"))
    # A payload may make up much of the crawl, so its rows are joined in several tasks.
    same = same.filter("n > 1").select("digest", "largest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    joined = rows.withColumn("salt", F.pmod(F.hash("page", "url"), F.lit(SALTS))).join(same, ["digest", "salt"], "left")
    return joined.select("page", "url", "payload", F.when(~F.col("largest").eqNullSafe(F.col("page")), F.col("largest")).alias("original"))


def written(rows: DataFrame, folder: str) -> DataFrame:
    """Writes the rows of :func:`with_revisits` as archives, each a single gzip stream; returns their list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, n, out = new_file(folder, ".warc.gz"), 0, None
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        for batch in batches:
            for page, url, payload, original in zip(*batch.columns, strict=True):
                out = out or open_output(uri)
                original = original.as_py()
                record = _record("response" if original is None else "revisit", page.as_py() or "", url.as_py() or "", payload.as_py(), original)
                out.write(packer.compress(record))
                n += 1
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"uri": uri, "records": n}], _FILES)

    text = rows.select(F.col("page").cast("string"), "url", "payload", F.col("original").cast("string"))
    return stored(text.mapInArrow(run, "uri string, index_uri string, records long"), "archives")


def _spread(files: DataFrame) -> DataFrame:
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "uri")


def normalised(files: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives with one gzip member for each record; returns the new files and their indexes.

    An index has a line for each record: offset, length, type and record id,
    separated by spaces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch.column("uri").to_pylist():
                uri = new_file(folder, ".warc.gz")
                offset = n = 0
                with open_input(old) as source, open_output(uri) as out, open_output(uri + ".idx") as index:
                    for record in records(_inflated(source)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        head = _headers(record[: record.index(b"\r\n\r\n")])
                        index.write(f"{offset} {len(member)} {head['warc-type']} {head['warc-record-id']}\n".encode())
                        out.write(member)
                        offset += len(member)
                        n += 1
                yield pa.RecordBatch.from_pylist([{"uri": uri, "index_uri": uri + ".idx", "records": n}], _FILES)

    return stored(_spread(files).mapInArrow(run, "uri string, index_uri string, records long"), "archives")


def read(files: DataFrame) -> DataFrame:
    """All records of normalised archives, each found through the index.

    ``page``, ``payload_bytes`` and ``payload_digest`` (both of the full
    payload, also where a revisit leaves it out), ``record_type``,
    ``refers_to`` and ``payload``.
    """
    fields = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def page(value: str | None) -> str | None:
        return unquote(value.strip("<>").removeprefix(_ID)) or None if value else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, index_uri in zip(batch.column("uri").to_pylist(), batch.column("index_uri").to_pylist(), strict=True):
                with open_input(index_uri) as index, open_input(uri) as file:
                    lines, out, held = index.read().decode().splitlines(), [], 0
                    for i, line in enumerate(lines, 1):
                        offset, length = map(int, line.split(" ", 2)[:2])
                        file.seek(offset)
                        head, _, block = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                        own = _headers(head)
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        size = int(_headers(http)["content-length"])
                        digest = own["warc-payload-digest"].removeprefix("sha1:")
                        revisit = own["warc-type"] == "revisit"
                        refers = page(own.get("warc-refers-to"))
                        out.append((page(own["warc-record-id"]), size, digest, own["warc-type"], refers, None if revisit else payload))
                        held += len(payload)
                        if held >= 8 * CHUNK or i == len(lines):
                            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                            yield pa.RecordBatch.from_arrays(columns, fields)
                            out, held = [], 0

    return _spread(files).mapInArrow(
        run, "page string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    )


def archived(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` written as archives, normalised, and read back: one row per row of ``pages``.

    Rows with equal payloads become revisits of the one with the largest id.
    Repeated rows of that id are responses each. Null url and html are empty.
    """
    kind = pages.schema[id_col].dataType
    files = normalised(written(with_revisits(pages, id_col, url_col, html_col), folder), folder)
    return read(files).select(
        F.col("page").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "payload"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages as read back from normalised WARC archives, without their payloads."""
    return archived(spark.read.parquet(f"{root}/pages.parquet"), shared_folder(spark, "warc")).drop("payload")
