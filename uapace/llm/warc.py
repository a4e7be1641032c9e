"""Web archives (WARC 1.1) written as sorted shards of rolled, compressed files, and read back.

Records are ordered by id, cut into shards of contiguous ids, and each shard is written as one
or more ``.warc.gz`` files, a new one begun when the current file's compressed size passes a
limit. Headers, lengths and digests are made anew from the payload. The same rows give the
same files, byte for byte, however Spark split the input.

A file is written under a temporary name and renamed when complete, and it counts only once the
manifest, a table that Spark commits as a whole, lists it. A task that is lost or run twice thus
leaves nothing behind that readers see. Paths may be in any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE = "1970-01-01T00:00:00Z"  # where no capture time is known, a fixed one keeps files reproducible
ID_SPACE = 0x7561_7061_6365 << 80
MANIFEST = "path string, shard int, records bigint, bytes bigint, sha256 string"
RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint"
)
PIECE = 1 << 20


def record_uri(page_id: int) -> str:
    """A record id that holds the page id: the 64 bits fill a version-8 UUID's free fields."""
    n = page_id & (1 << 64) - 1
    return uuid.UUID(int=ID_SPACE | 8 << 76 | n >> 62 << 64 | 2 << 62 | n & (1 << 62) - 1).urn


def page_of(uri: str) -> int:
    """The page id that :func:`record_uri` put into ``uri``."""
    n = uuid.UUID(uri.strip("<>")).int
    n = (n >> 64 & 3) << 62 | n & (1 << 62) - 1
    return n - (1 << 64) if n >> 63 else n


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as web archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: list[tuple[str, str]], first: str) -> bytes:
    clean = [f"{k}: {' '.join(v.split())}" for k, v in lines]
    return ("\r\n".join([first, *clean]) + "\r\n\r\n").encode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with it."""
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http + (payload if refers_to is None else b"")
    lines = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_uri(page_id)}>"),
        ("WARC-Date", DATE),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        lines.insert(3, ("WARC-Target-URI", url))
    if refers_to is not None:
        lines += [
            ("WARC-Refers-To", f"<{record_uri(refers_to)}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    return _header(lines, "WARC/1.1") + block + b"\r\n\r\n"


class _Roller:
    """Writes the records of one shard at a time to files of limited compressed size."""

    def __init__(self, folder: str, max_bytes: int) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.max_bytes, self.shard, self.number, self.out = max_bytes, -1, 0, None

    def add(self, shard: int, record: bytes) -> Iterator[tuple]:
        if shard != self.shard or self.size >= self.max_bytes:
            yield from self.close()
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records, self.hash = shard, 0, 0, hashlib.sha256()
            self.name = f"part-{shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.hash.update(member)
        self.size += len(member)
        self.records += 1

    def close(self) -> Iterator[tuple]:
        """Give the open file its lasting name and yield its line of the manifest."""
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            yield self.name, self.shard, self.records, self.size, self.hash.hexdigest()
            self.out = None


def _bounds(pages: DataFrame, shard_bytes: int, samples: int = 20_000) -> np.ndarray:
    """First ids of all shards but the first, chosen from a sample that only the ids decide."""
    size = F.sum(F.octet_length("html") + 200)
    rows, total = pages.agg(F.count("*"), size).first()
    shards = -(-(total or 0) // shard_bytes)
    if shards < 2:
        return np.array([], np.int64)
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(max(1, rows // max(samples, 10 * shards)))) == 0
    ids = pages.filter(drawn).select("page_id").toPandas()["page_id"].to_numpy(np.int64)
    return np.unique(np.sort(ids)[np.linspace(0, len(ids), shards + 1)[1:-1].astype(int)]) if len(ids) else ids


def refer_to_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, its payload's ``digest``, and ``refers_to``, the page that holds the payload."""
    keyed = pages.select(
        "page_id", F.unhex(F.sha2("html", 256)).alias("digest"), F.octet_length("html").alias("bytes")
    ).filter((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull())
    holders = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return keyed.join(holders.filter("n > 1"), "digest").filter("page_id <> refers_to").select(
        "page_id", "digest", "refers_to"
    ).distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    shard_bytes: int = 64 << 20,
    max_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives and return their manifest.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id is stored
    in full; the others become revisits of it. ``shard_bytes`` is the uncompressed size aimed
    at for a shard, ``max_bytes`` the compressed size after which a new file begins.

    Null html is an empty payload, a null url is left out, and rows with a null id, which no
    record can be found by, are not written. Rows that repeat an id are written each. An
    empty table gives no files. Other columns are ignored.
    """
    own = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.expr("X''")).alias("html"),
    ).filter("page_id IS NOT NULL")
    bounds = _bounds(own, shard_bytes)
    copies = refer_to_copies(own, least_bytes)

    @F.pandas_udf("int")
    def shard_of(ids):
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"))

    # A page's reference travels as a row of its own, sorted just before the page: no join
    # has to move the payloads a second time.
    rows = own.select("page_id", "url", "html", F.lit(None).cast("bigint").alias("refers_to"))
    notes = copies.select(
        "page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "refers_to"
    )
    shard: Column = shard_of("page_id") if len(bounds) else F.lit(0)
    dealt = (
        rows.unionByName(notes)
        .withColumn("shard", shard)
        .repartitionById(len(bounds) + 1, F.col("shard"))  # one task a shard, in their order
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "url", "html")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, last, notes = _Roller(folder, max_bytes), None, {}
        made = []
        for batch in batches:
            for page_id, url, html, refers_to, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if page_id != last:
                    last, notes = page_id, {}
                if refers_to is not None:
                    notes[html] = refers_to
                    continue
                target = notes.get(hashlib.sha256(html).digest()) if notes else None
                made += roller.add(number, warc_record(page_id, url, html, target))
        made += roller.close()
        names = ["path", "shard", "records", "bytes", "sha256"]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*made, strict=True) if made else [[]] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    spark = pages.sparkSession
    manifest = f"{folder.rstrip('/')}/manifest"
    dealt.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def _members(stream) -> Iterator[bytes]:
    """The records of an archive, one gzip member each, read piece by piece."""
    left = b""
    while True:
        unzip, out = zlib.decompressobj(31), []
        while not unzip.eof:
            left = left or stream.read(PIECE)
            if not left:
                if out:
                    raise ValueError("the archive ends within a record")
                return
            out.append(unzip.decompress(left))
            left = unzip.unused_data
        yield b"".join(out)


def parse_record(record: bytes) -> tuple:
    """Page id, url, payload size, digest, type and referred page; refuses damaged payloads."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    target = fields.get("WARC-Refers-To")
    return page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, kind, target and page_of(target)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse_record(record))
                        if len(rows) == 10_000:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.schema(MANIFEST).parquet(f"{folder.rstrip('/')}/manifest")
    # One task a file, in an order that no file's size decides.
    spread = files.select("path").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, RECORDS)
