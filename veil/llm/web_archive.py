"""Write pages as WARC archives and read any of them back through a two-level index.

Each record is a gzip member of its own, so it can be read alone. The index
sorts captures by URL with the host reversed, which keeps a domain together,
and packs them into compressed blocks. A sparse directory holds each block's
first key. A look-up searches the directory, then one block, then reads only
the record's own range of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.common import read_table, staged, work_dir

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Compressed bytes of archive that one task reads.
FETCH_BYTES = 8 << 20
_CAPTURE = "url_key string, page_id bigint, file string, offset bigint, length bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def url_key(url: str | None) -> str:
    """The URL with its host's parts reversed, so that keys sort by domain."""
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _open(folder: str) -> tuple[FileSystem, str]:
    folder = re.sub("^s3[an]://", "s3://", folder)  # Hadoop's names for S3
    return FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "", 1))


def _urn(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _id_of(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit leaves its payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}", "WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_urn(refers_to)}"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> dict:
    """The fields of one record; a revisit has the digest and length of the payload that it repeats."""
    data = zlib.decompress(member, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        digest, size = fields["WARC-Payload-Digest"].partition(":")[2], int(fields["X-Payload-Length"])
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return {"page_id": _id_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": _id_of(fields["WARC-Refers-To"]) if revisit else None,
            "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) under ``folder`` and return where each one is.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is stored and the others are revisits of it. Null pages are empty.
    A task writes a file of its own name, so a repeated task disturbs nothing, and
    only files of finished tasks are in the result.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    equal = (keyed.filter(F.length("payload") >= min_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    equal.write.parquet(f"{folder}/equal")
    planned = keyed.join(spark.read.parquet(f"{folder}/equal"), "digest", "left").select(
        "page_id", "url", "payload", F.expr("CASE WHEN NOT page_id <=> stored THEN stored END").alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        files.create_dir(f"{root}/warc", recursive=True)
        at = 0
        with files.open_output_stream(f"{root}/warc/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for columns in zip(*batch.columns, strict=True):
                    page_id, url, body, refers_to = (c.as_py() for c in columns)
                    record = make_record(page_id, url, body, refers_to, date)
                    out.write(record)
                    rows.append((url_key(url), page_id, name, at, len(record)))
                    at += len(record)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                            pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                        names=["url_key", "page_id", "file", "offset", "length"])

    planned.mapInArrow(write, _CAPTURE).write.parquet(f"{folder}/captures")
    return spark.read.parquet(f"{folder}/captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = 1000, max_blocks: int = 100_000) -> None:
    """Write the captures, in order of key and page, as compressed blocks under ``folder``/index.

    Blocks get longer where more than ``max_blocks`` would be needed, which bounds the directory.
    """
    lines = max(block_lines, -(-captures.count() // max_blocks))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block(rows: list[tuple]) -> pa.RecordBatch:
            text = "\n".join("\t".join(map(str, row)) for row in rows)
            return pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "first_key": [rows[0][0]], "first_id": pa.array([rows[0][1]], pa.int64()),
                "several": [rows[0][:2] != rows[-1][:2]], "data": [zlib.compress(text.encode())]})

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(held) >= lines:
                yield block(held[:lines])
                held = held[lines:]
        if held:
            yield block(held)

    (captures.select("url_key", F.coalesce("page_id", F.lit(-1)).alias("page_id"), "file", "offset", "length")
     .repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
     .mapInArrow(pack, "block string, first_key string, first_id bigint, several boolean, data binary").write.parquet(f"{folder}/index"))


def read_pages(wanted: DataFrame, folder: str) -> DataFrame:
    """The records of the ``wanted`` pages (``page_id``, ``url``), found through the index under ``folder``.

    A page that is asked for repeatedly is returned once. Tasks share the archives
    by ranges of bytes, as many as the found records need.
    """
    spark = wanted.sparkSession
    blocks = spark.read.parquet(f"{folder}/index")
    # Of blocks with equal first keys, only the last one goes on to other keys.
    directory = sorted(tuple(r) for r in blocks.select("first_key", "first_id", "several", "block").collect())
    firsts, names = [d[:2] for d in directory], [d[3] for d in directory]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [-1 if i is None else i for i in batch.column("page_id").to_pylist()]
            keys = list(map(url_key, batch.column("url").to_pylist()))
            # Equal captures can run over several blocks and begin at the end of the one before.
            at = [(k, row) for row, pair in enumerate(zip(keys, ids, strict=True))
                  for k in range(max(bisect_left(firsts, pair) - 1, 0), max(bisect_right(firsts, pair), 1))]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([names[k] for k, _ in at], pa.string()),
                "url_key": pa.array([keys[row] for _, row in at], pa.string()),
                "page_id": pa.array([ids[row] for _, row in at], pa.int64())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, pairs in zip(batch.column("data"), batch.column("pairs"), strict=True):
                rows = [line.split("\t") for line in zlib.decompress(data.as_py()).decode().split("\n")]
                keys = [(r[0], int(r[1])) for r in rows]
                found = []
                for pair in sorted({(p["url_key"], p["page_id"]) for p in pairs.as_py()}):
                    at = bisect_left(keys, pair)
                    while at < len(keys) and keys[at] == pair:
                        found.append(rows[at])
                        at += 1
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([r[2] for r in found], pa.string()),
                    "offset": pa.array([int(r[3]) for r in found], pa.int64()),
                    "length": pa.array([int(r[4]) for r in found], pa.int64())})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                records = []
                for file, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                    if file != name:
                        name, source = file, files.open_input_file(f"{root}/warc/{file}")
                    records.append(read_record(source.read_at(length, offset)))
                yield pa.RecordBatch.from_pylist(records, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]))

    pairs = (wanted.select("page_id", "url").mapInArrow(route, "block string, url_key string, page_id bigint")
             .groupBy("block").agg(F.collect_set(F.struct("url_key", "page_id")).alias("pairs")))
    places = staged(blocks.select("block", "data").join(pairs, "block").select("data", "pairs")
                    .mapInArrow(search, "file string, offset bigint, length bigint"), "archive-places")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // FETCH_BYTES + 1
    return places.repartition(tasks, "file", F.floor(F.col("offset") / FETCH_BYTES)).sortWithinPartitions("file", "offset").mapInArrow(fetch, _RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages, written to archives, indexed, looked up and read back."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    folder = work_dir(spark, "web-archive")
    build_index(write_archives(pages, folder), folder)
    return read_pages(pages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
