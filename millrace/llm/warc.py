"""Web archives: write pages as WARC records and read archives back in chunks.

Reading gives a table of chunks, one row per ``record_id`` and ``chunk_no``, so
a payload of any length passes through a task a piece at a time. Each row
carries the payload's length and SHA-1 up to and including its own chunk; the
last one has those of the whole payload.

Archives are gzip files with one member per record. Files live in shared storage
that both Spark and ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import materialise, run_dir
from millrace.sources.tables import read_table

RECORD_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                "payload_bytes long, payload_digest string, chunk_no int, data binary, "
                "bytes_so_far long, digest_so_far string, is_last boolean")
CHUNK_ARROW = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("chunk_no", pa.int32()), ("data", pa.binary()), ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string()), ("is_last", pa.bool_())])


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _identifier(value: str | None) -> str:
    return f"<{RECORD_URN}{quote(value or '', safe='')}>"


def _record_head(record_id, uri, length, digest, refers_to, date) -> bytes:
    """The WARC header and the HTTP header of one record; a revisit has no more."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {length}\r\n\r\n").encode()
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {_identifier(record_id)}", f"WARC-Date: {date}"]
    if uri:
        lines.append(f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%-._~')}")
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_identifier(refers_to)}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + (0 if revisit else length)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + http


def write_archives(pages: DataFrame, folder: str, page_id: str, url: str, html: str,
                   min_revisit_bytes: int = 0, level: int = 4) -> DataFrame:
    """Write one record per page and return the files: ``path, n_records``.

    The payload is the UTF-8 text of ``html`` (null: empty). Among pages with
    equal payloads of at least ``min_revisit_bytes`` the smallest ``page_id`` is
    stored; the others become revisit records that point to it. Rows that repeat
    that smallest id are stored too, and so is a page without an id. Each task
    writes a file under a name of its own, so a repeated attempt never touches
    another's file, and only files of finished tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    records = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"),
                           payload.alias("payload"), F.sha1(payload).alias("sha1"))
    copies = materialise(
        records.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("sha1", "first"), "page-copies")
    marked = records.join(copies, "sha1", "left").select(
        F.col("id").cast("string"), "url", "payload", "sha1",
        F.when((F.col("first") != F.col("id"))
               & (F.octet_length("payload") >= min_revisit_bytes),
               F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for record_id, uri, body, sha1, refers_to in zip(*batch.columns):
                    body = body.as_buffer()
                    digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                    member = zlib.compressobj(level, zlib.DEFLATED, 31)
                    out.write(member.compress(_record_head(
                        record_id.as_py(), uri.as_py(), body.size, digest, refers_to.as_py(), date)))
                    if refers_to.as_py() is None:
                        out.write(member.compress(body))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return materialise(marked.mapInArrow(write, "path string, n_records long"), "warc-files")


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.strip().decode()
    return found


def _page(identifier: str | None) -> str | None:
    return unquote(identifier.strip("<>").removeprefix(RECORD_URN)) or None if identifier else None


def _chunks(stream, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """The chunk rows of one archive, holding one chunk at a time."""
    while stream.readline():
        head = _headers(stream)
        start = stream.tell()
        http_status = stream.readline()
        http = _headers(stream) if http_status.strip() else {}
        left = int(head["content-length"]) - (stream.tell() - start)
        fixed = (_page(head.get("warc-record-id")), head["warc-type"],
                 _page(head.get("warc-refers-to")), head.get("warc-target-uri"),
                 int(http.get("content-length", left)),
                 head.get("warc-payload-digest", "").removeprefix("sha1:"))
        digest, seen, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            if not data and left:
                raise EOFError(f"record {fixed[0]} ends {left} bytes early")
            digest.update(data)
            seen, left = seen + len(data), left - len(data)
            yield (*fixed, number, data if with_data else None, seen,
                   base64.b32encode(digest.digest()).decode(), left == 0)
            number += 1
            if not left:
                break
        stream.read(4)


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = 1 << 20,
                  with_data: bool = True) -> DataFrame:
    """The chunk table of the archives listed in ``files.path``; one task reads one file.

    ``payload_bytes`` and ``payload_digest`` are what the record states of the full
    payload; a revisit record states them too and has one empty chunk. An empty
    payload also has one chunk. ``with_data=False`` leaves ``data`` null where only
    lengths and digests are wanted; every byte is still read and digested.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as stream:
                    for row in _chunks(stream, chunk_bytes, with_data):
                        rows.append(row)
                        held += len(row[7] or b"") + 200
                        if held > 4 * chunk_bytes:
                            yield _as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _as_batch(rows)

    return (files.select("path").repartition(max(1, files.count()))
            .mapInArrow(read, CHUNK_SCHEMA))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK_ARROW)], schema=CHUNK_ARROW)


def archived_records(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk. A stored payload whose bytes do not
    match the stated length and digest fails the job."""
    intact = (F.col("record_type") == "revisit") | (
        (F.col("bytes_so_far") == F.col("payload_bytes"))
        & (F.col("digest_so_far") == F.col("payload_digest")))
    return chunks.filter("is_last").select(
        "record_id", "target_uri", "payload_bytes",
        F.when(intact, F.col("payload_digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload of record "), "record_id"))
        ).alias("payload_digest"),
        "record_type", "refers_to", (F.col("chunk_no") + 1).alias("n_chunks"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table, read the archives back and describe each page's record."""
    folder = run_dir(spark, "warc")
    files = write_archives(read_table(spark, data_dir, "pages"), folder, "page_id", "url", "html")
    records = archived_records(read_archives(files, folder))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "n_chunks")
