"""Writing pages as WARC archives and reading them back.

**Shards.** Pages are sorted by id into shards of about equal size.  The bounds come from the
ids with the smallest hashes, so the same pages always make the same shards, however Spark
deals them out.  Within a shard a file is closed once its compressed size reaches a limit, and
every record is a gzip member of its own.  Equal input thus gives equal files.

**Repeats.** Of pages with the same payload the one with the smallest id is stored whole, and
the others are revisit records that refer to it.

**Commit.** Tasks write under temporary names that no other attempt uses, and say which files
they finished.  These are then renamed, and the manifest that lists them is written last.  Only
files in the manifest are read, so a lost or repeated task leaves no trace in the archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions.lineage import checkpoint_dir, stored
from geodensity.sources.tables import read_table

SHARD_BYTES = 32 << 20
MOST_SHARDS = 10_000
IDS_A_SHARD = 20
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest.parquet"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    return int(number) if (number := record.strip("<>").rpartition(":")[2]) else None


def record(kind: str, headers: dict[str, str], block: bytes, date: str) -> bytes:
    """A record as a gzip member.  Its length and block digest are worked out here."""
    headers = {"WARC-Type": kind, "WARC-Date": date, **headers, "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
               "Content-Length": str(len(block))}
    head = "\r\n".join([VERSION, *(f"{k}: {v}" for k, v in headers.items())])
    return zlib.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", wbits=31)


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A page's response, or its revisit record if page ``first`` has the same payload."""
    own = record_id(page_id)
    headers = {
        "WARC-Record-ID": own,
        "WARC-Target-URI": own[1:-1] if url is None else UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}", "Content-Type": "application/http;msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is None:
        return record("response", headers, block + payload, date)
    return record("revisit", headers | {"WARC-Refers-To": record_id(first), "WARC-Profile": SAME_PAYLOAD}, block, date)


def _write(rows: Iterator[tuple], folder: str, unfinished: str, file_bytes: int, date: str) -> Iterator[tuple]:
    """Writes a partition's pages and yields ``file, temporary, n_records, n_bytes`` for each file."""
    where, _ = place(folder)
    for shard, pages in groupby(rows, itemgetter(0)):
        firsts: dict[tuple, int] = {}
        out, part, n_records = None, 0, 0
        for _, page_id, url, payload, digest, first in pages:
            if payload is None:
                # the marks of an id precede its page
                firsts = {k: v for k, v in firsts.items() if k[0] == page_id} | {(page_id, digest): first}
                continue
            if out is None:
                name = f"pages-{shard:05d}-{part:05d}.warc.gz"
                temporary = f"{name}.{uuid.uuid4().hex}"
                out, n_records = where.open_output_stream(f"{unfinished}/{temporary}", compression=None), 0
                out.write(record("warcinfo", {
                    "WARC-Record-ID": f"<urn:file:{name}>", "WARC-Filename": name, "Content-Type": "application/warc-fields"},
                    b"format: WARC File Format 1.1\r\n", date))
            out.write(page_record(page_id, url, payload, firsts.get((page_id, hashlib.sha1(payload).digest())), date))
            n_records += 1
            if (n_bytes := out.tell()) >= file_bytes:
                out.close()
                yield name, temporary, n_records, n_bytes
                out, part = None, part + 1
        if out is not None:
            out.close()
            yield name, temporary, n_records, n_bytes


def _shard_of(pages: DataFrame, shard_bytes: int) -> tuple[int, np.ndarray]:
    """How many shards the pages need, and the ids at which all but the first begin."""
    total = pages.agg(F.sum(F.octet_length("payload") + 1)).first()[0] or 0
    shards = min(MOST_SHARDS, -(-total // shard_bytes)) or 1
    sample = pages.where("page_id is not null").select("page_id").orderBy(
        F.xxhash64("page_id"), "page_id").limit(shards * IDS_A_SHARD).toPandas()["page_id"].to_numpy(np.int64)
    return shards, np.unique(np.sort(sample)[np.arange(1, shards) * len(sample) // shards]) if len(sample) else sample


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each page into WARC files under ``folder``, which must hold no archives yet.

    ``pages`` needs a BIGINT ``page_id``, ``url`` and ``html``; other columns are ignored.  A null ``html``
    is an empty payload.  A page without ``url`` has its record id as target, and control characters and
    spaces in a url are percent-encoded.  Payloads of at least ``least_bytes`` are stored once, by the page
    with the smallest id; rows that repeat that id are stored whole too, and so are pages without an id.
    ``date`` is every record's date, as pages have none.  An empty table gives an empty manifest.

    ``folder`` is a path or URI that all executors reach and that ``pyarrow.fs`` can open.
    """
    where, root = place(folder)
    if where.get_file_info(f"{root}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds archives")
    unfinished = f"{root}/unfinished-{uuid.uuid4().hex}"
    where.create_dir(unfinished)

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.octet_length("payload") >= least_bytes).select(
        "page_id", F.unhex(F.sha1("payload")).alias("digest"))
    repeated = stored(digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    marks = digests.join(repeated, "digest").where("page_id > first").select("page_id", "digest", "first")
    shards, bounds = _shard_of(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0).astype("int64"), side="right")))

    rows = pages.unionByName(marks, allowMissingColumns=True).withColumn("shard", shard("page_id"))
    rows = rows.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "page_id", F.col("payload").isNotNull(), "url", "payload").select(
        "shard", "page_id", "url", "payload", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for b in batches for row in zip(*((v.as_py() for v in c) for c in b.columns), strict=True))
        for file in _write(each, folder, unfinished, file_bytes, date):
            yield pa.record_batch([[v] for v in file], names=["file", "temporary", "n_records", "n_bytes"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, _ = place(folder)
        for batch in batches:
            for name, temporary in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
                # a repeated task finds its files renamed
                if there.get_file_info(f"{unfinished}/{temporary}").type != fs.FileType.NotFound:
                    there.move(f"{unfinished}/{temporary}", f"{root}/{name}")
            yield batch.select(["file", "n_records", "n_bytes"])

    written = stored(rows.mapInArrow(write, "file string, temporary string, n_records long, n_bytes long"))
    written.mapInArrow(rename, "file string, n_records long, n_bytes long").write.parquet(f"{folder}/{MANIFEST}")
    where.delete_dir(unfinished)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an uncompressed archive."""
    while line := stream.readline():
        if line.strip().decode() != VERSION:
            raise ValueError(f"not a record: {line[:80]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if f"sha1:{base32_sha1(block)}" != headers["warc-block-digest"]:
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        stream.readline(), stream.readline()
        yield headers, block


def page_row(headers: dict[str, str], block: bytes) -> tuple:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of a page's record."""
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = headers["warc-type"] == "response"
    size = len(payload) if whole else int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
    own, target = headers["warc-record-id"], headers["warc-target-uri"]
    return (page_of(own), None if target == own[1:-1] else target, headers["warc-type"],
            None if whole else page_of(headers["warc-refers-to"]), size,
            base32_sha1(payload) if whole else headers["warc-payload-digest"].removeprefix("sha1:"), payload if whole else None)


PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages in the archives that ``folder``'s manifest lists.

    ``page_id, url, record_type`` (response or revisit), ``refers_to`` (of a revisit, the page that has its
    payload), ``payload_bytes, payload_digest`` (both of the full payload) and ``payload``, null for
    revisits.  A damaged record fails the job.
    """
    schema = PAGE if with_payload else PAGE.remove(len(PAGE) - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, root = place(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows, size = [], 0
            with where.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in records(stream):
                    if headers["warc-type"] == "warcinfo":
                        continue
                    rows.append(page_row(headers, block)[:len(schema)])
                    size += len(block) * with_payload + 200
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    files = spark.read.schema("file string, n_records long, n_bytes long").parquet(f"{folder}/{MANIFEST}").select("file")
    kinds = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, kinds + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of the stored pages hold, read back from a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
