"""Writing pages to WARC archives with an index, and reading records by byte range.

Each task writes its pages to gzip archives of its own, one gzip member per record,
and returns the index: archive, offset, length, URL and digest per record. A page
whose payload another page has too is a revisit that refers to it, without the
payload. Readers take any selection of the index, sort it by place and fetch
neighbouring records in one read.

Archives are written through the filesystem that the folder's URI names, so every
executor must reach it. A task that is repeated writes new files; the index only
names files of tasks that finished.

Edge cases: a null payload is empty. Pages with a null URL have no target header.
Control characters in URLs are percent-encoded in headers and kept as they are in the
index. Rows that repeat a ``page_id`` each get a record. Very large payloads are one
record, read alone.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import struct
from hourlake.session import configure, materialize, new_work_dir

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 512 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_DATE = "1970-01-01T00:00:00Z"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'none' if page_id is None else page_id}>"), ("WARC-Date", _DATE),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def _page(urn: str) -> int | None:
    name = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if name == "none" else int(name)


def parse_record(data: bytes) -> tuple:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of one compressed record."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    page = _page(headers["WARC-Record-ID"])
    if kind == "revisit":
        return page, kind, _page(headers["WARC-Refers-To"]), int(headers["X-Payload-Length"]), digest, None
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {page} doesn't match its digest")
    return page, kind, None, len(payload), digest, payload


def write_archives(pages: DataFrame, folder: str | None = None, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the stored index."""
    spark = configure(pages.sparkSession)
    folder = folder or new_work_dir(spark, "warc")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Of pages with equal payloads the one with the largest id holds it.
    shared = materialize(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("refers_to"))

    names = struct(INDEX).names

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = squeeze.compress(_record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py())) + squeeze.flush()
                out.write(data)
                found.append((f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            archive, offsets, lengths = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(archive, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64()), batch.column(3)], names)
        if out is not None:
            out.close()

    return materialize(rows.mapInArrow(write, struct(INDEX)), "warc-index")


def _ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Neighbouring records, sorted by place, that one read fetches together."""
    group: list[tuple[str, int, int]] = []
    for place in places:
        if group and (place[0] != group[0][0] or place[1] - group[-1][1] - group[-1][2] > GAP_BYTES
                      or place[1] + place[2] - group[0][1] > READ_BYTES):
            yield group
            group = []
        group.append(place)
    if group:
        yield group


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records that the rows of ``index`` name, read back from their archives."""
    configure(index.sparkSession)
    schema = struct(RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                store, path = fs.FileSystem.from_uri(group[0][0])
                start, stop = group[0][1], group[-1][1] + group[-1][2]
                with store.open_input_file(path) as archive:
                    data = archive.read_at(stop - start, start)
                records = [parse_record(data[offset - start:offset - start + length]) for _, offset, length in group]
                columns = list(zip(*records))
                if not with_payload:
                    columns[5] = [None] * len(records)
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    # Stretches of an archive are read by different tasks, each in the order of place. The
    # number of tasks follows the bytes to read, not the small index.
    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // (8 * READ_BYTES)
    placed = index.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
    return placed.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read every record back and describe it."""
    return read_records(write_archives(pages), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
