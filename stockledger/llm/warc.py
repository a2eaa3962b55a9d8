"""Writes web pages as WARC archives and reads them back in parallel.

Every record is a gzip member of its own.  The reader cuts large files into byte
ranges, one per task.  A task looks for the gzip magic number in its range,
checks a candidate by decoding the start of the record's header, and owns all
records that start inside the range, reading past its end for the last one.  So
each record is read exactly once, wherever the cuts fall.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.row_keys import ROW_KEY, with_row_keys
from stockledger.llm.text_blocks import text_blocks
from stockledger.session import ensure_checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 16
_RECORDS = ("page_id long, url string, record_type string, payload_digest string, "
            "payload_bytes long, refers_to long, payload binary, record_id string")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """One compressed record; a revisit (``first_id`` given) leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first_id is not None else http + payload
    head = [f"WARC-Type: {'response' if first_id is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first_id is not None:
        head += [f"WARC-Refers-To: <urn:page:{first_id}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    text = "\r\n".join(["WARC/1.1", *head]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(text) + packer.flush()


def _write_batches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a partition as one file; it gets its final name only when complete."""
    task = TaskContext.get()
    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)
    name = f"{root}/pages-{task.partitionId():06d}.warc.gz"
    attempt, size = f"{name}.{task.taskAttemptId()}", 0
    with system.open_output_stream(attempt, compression=None) as out:
        for batch, texts in text_blocks(batches):
            for page_id, url, first_id, payload in zip(
                    *(batch.column(c).to_pylist() for c in ("page_id", "url", "first_id")), texts):
                size += out.write(_record(page_id, url, payload, first_id))
    system.move(attempt, name)
    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], names=["path", "bytes"])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` to WARC files below ``folder``; returns their paths and sizes.

    Among equal payloads of at least ``min_revisit_bytes``, one page with the smallest
    page_id becomes a response record.  The others revisit it, rows that repeat its
    page_id as well.  Null html is an empty payload.  A page without page_id is always
    a response.
    """
    system, root = _file_system(folder)
    system.create_dir(root, recursive=True)  # an empty table has no task that would
    html = F.coalesce("html", F.lit(""))
    pages = with_row_keys(pages.select("page_id", "url", html.alias("text"), F.sha1(html).alias("_digest")))
    first = F.min(F.when(F.col("page_id").isNotNull() & (F.octet_length("text") >= min_revisit_bytes),
                         F.struct("page_id", ROW_KEY)))
    ensure_checkpoint_dir(pages.sparkSession)
    # Read from storage, so that Spark can split a payload with very many copies in the join.
    firsts = pages.groupBy("_digest").agg(first.alias("_first")).checkpoint()
    revisit = F.when(F.col("page_id").isNotNull() & (F.col(ROW_KEY) != F.col(f"_first.{ROW_KEY}")),
                     F.col("_first.page_id"))
    marked = pages.join(firsts, "_digest").withColumn("first_id", revisit)
    files = marked.select("page_id", "url", "first_id", "text").mapInArrow(
        partial(_write_batches, folder=folder), "path string, bytes long")
    return pages.sparkSession.createDataFrame(files.collect(), files.schema)


def _member(data: bytes, at: int, file: BinaryIO) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at`` and where the member ends in ``data``.

    None if no record starts there.  A member that outlasts ``data`` is read on from the file.
    """
    unpacker, parts = zlib.decompressobj(31), []
    try:
        while not unpacker.eof:
            step = data[at:at + _STEP] if at < len(data) else file.read(_STEP)
            if not step:
                return None
            parts.append(unpacker.decompress(step))
            at += len(step)
            if not b"WARC/1."[:7].startswith(parts[0][:7]) and len(parts) == 1:
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpacker.unused_data)


def records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Uncompressed records whose gzip members start at or after ``start`` and before ``end``."""
    file.seek(start)
    data, at = file.read(end - start + len(MAGIC) - 1), 0
    while 0 <= (at := data.find(MAGIC, at)) < end - start:
        file.seek(start + len(data))
        found = _member(data, at, file)
        if found is None:
            at += 1
        else:
            record, at = found
            yield record


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; lines without a colon are passed over."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _page(record_id: str) -> int | None:
    """The page_id in a record id written by :func:`write_archives`; other ids have none."""
    own = re.fullmatch(r"<urn:page:(-?[0-9]+)>", record_id)
    return int(own[1]) if own else None


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block.removesuffix(b"\r\n\r\n")
    kind, http = fields.get("warc-type", ""), {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(http_head)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":  # the payload is elsewhere
        full = http.get("content-length", "")
        payload, size = None, int(full) if full.isdecimal() else None
    else:
        payload, size = block, len(block)
        digest = digest or base64.b32encode(hashlib.sha1(block).digest()).decode()
    return (_page(fields.get("warc-record-id", "")), fields.get("warc-target-uri"), kind, digest, size,
            _page(fields.get("warc-refers-to", "")), payload, fields.get("warc-record-id"))


def _read_batches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, _ = _file_system(folder)
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    names = [field.split()[0] for field in _RECORDS.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            rows, size = [], 0
            with system.open_input_file(path) as file:
                for record in records_in_range(file, start, end):
                    rows.append(_parse(record))
                    size += len(record)
                    if size > 1 << 22:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 8 << 20) -> DataFrame:
    """All records of the WARC files in ``folder``, read in ranges of ``range_bytes``.

    Any archive with a gzip member per record can be read, whatever kinds of records
    it holds.  Returns ``page_id, url, record_type, payload_digest, payload_bytes,
    refers_to, payload`` and ``record_id``.  The payload is null for revisits, whose
    size and digest are those of the full payload as far as they are stated.  Only
    records of :func:`write_archives` have a page_id.
    """
    system, root = _file_system(folder)
    files = [f for f in system.get_file_info(fs.FileSelector(root)) if f.path.endswith(".warc.gz")]
    sizes = spark.createDataFrame([(f.path, f.size) for f in files], "path string, size long")
    ranges = sizes.select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
        .alias("start"), "size").select("path", "start", F.least(F.col("start") + range_bytes, "size"))
    count = sum(f.size // range_bytes + 1 for f in files) or 1
    return ranges.repartition(count).mapInArrow(partial(_read_batches, folder=folder), _RECORDS)
