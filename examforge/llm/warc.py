"""WARC archives of web pages: write them with repeated payloads as revisits, and read them back past damage.

The reader checks every record. After a failed check it searches for the next gzip member or version line that starts
a sound record, goes on from there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.sources.sinks import materialize

_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_MOST_HEADER = 1 << 20
_PIECE = 1 << 16
RECORDS = ("path string, start long, end long, damage string, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")
_ARROW = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("damage", pa.string()),
                    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])


def with_revisits(pages: DataFrame, least_bytes: int = 100, most_broadcast: int = 500_000) -> DataFrame:
    """``page_id``, ``url`` and ``html`` with the payload's length and SHA-256, and the page that a repeat refers to.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the smallest id is the response; ``refers_to``
    is null for it and for shorter payloads. A null html is an empty payload. Up to ``most_broadcast`` repeated payloads
    are looked up by digest in every task, which spares moving the pages; more are joined.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html")).withColumns(
        {"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha2(F.col("html").cast("binary"), 256)})
    first = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies")).where("copies > 1"))
    first = materialize(first, "repeated-payloads")
    if first.count() <= most_broadcast:
        first = F.broadcast(first)
    return (pages.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first_page"), F.col("first_page")))
            .drop("first_page", "copies"))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write one record per row of :func:`with_revisits` as uncompressed WARC 1.1 files in a new folder."""
    def field(name: str, value: F.Column) -> F.Column:
        return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))

    def urn(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    repeat = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(repeat, F.lit("")).otherwise(F.concat(http, F.col("html")))
    length = F.when(repeat, F.lit(0)).otherwise(F.octet_length(http) + F.col("payload_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(repeat, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn("page_id")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        field("WARC-Refers-To", urn("refers_to")),
        F.when(repeat, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), field("Content-Length", length.cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r"))
    # The line separator completes the two line ends that close a record.
    (pages.select(record.alias("value")).write.mode("errorifexists")
     .option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(path))


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes | None


def _record(data: bytes, start: int) -> tuple[Record, int]:
    """The uncompressed record at ``start`` and its end; ValueError names the check that it fails."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[start:start + 10]):
        raise ValueError("no version line")
    blank = data.find(b"\r\n\r\n", start, start + _MOST_HEADER)
    if blank < 0:
        raise ValueError("no end of header")
    lines = data[start:blank].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = blank + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[blank + 4:end]
    if headers.get("warc-type") == "revisit":
        return Record(headers, None), end + 4
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("wrong digest")
    return Record(headers, payload), end + 4


def _inflated(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and its end."""
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        piece = data[at:at + _PIECE]
        if not piece:
            raise ValueError("cut gzip member")
        try:
            parts.append(inflate.decompress(piece))
        except zlib.error as error:
            raise ValueError("broken gzip member") from error
        at += len(piece)
    return b"".join(parts), at - len(inflate.unused_data)


def _found(data: bytes, start: int) -> tuple[list[Record | str], int]:
    """What is at ``start``, a record or all that a gzip member holds, and where it ends."""
    if data[start:start + 2] != b"\x1f\x8b":
        record, end = _record(data, start)
        return [record], end
    content, end = _inflated(data, start)
    return [found for *_, found in salvage(content)], end


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """Start, end and content of each sound record of an archive; for a gap, the check that failed at its start.

    Records and gaps within a gzip member have the start and end of that member.
    """
    at, gap, why = 0, None, ""
    while at < len(data):
        try:
            found, end = _found(data, at)
        except ValueError as error:
            if gap is None:
                gap, why = at, str(error)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, why
            gap = None
        for own in found:
            yield at, end, own
        at = end
    if gap is not None:
        yield gap, len(data), why


def _read(keep_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for start, end, found in salvage(content.as_py()):
                    if isinstance(found, str):
                        rows.append({"path": path.as_py(), "start": start, "end": end, "damage": found})
                        continue
                    own, payload = found.headers, found.payload
                    length = own.get("x-payload-length") if payload is None else len(payload)
                    digest = (own.get("warc-payload-digest", "").removeprefix("sha256:") if payload is None
                              else hashlib.sha256(payload).hexdigest())
                    rows.append({"path": path.as_py(), "start": start, "end": end, "record_type": own.get("warc-type"),
                                 "record_id": own.get("warc-record-id"), "target_uri": own.get("warc-target-uri"),
                                 "refers_to": own.get("warc-refers-to"), "payload_bytes": None if length is None else int(length),
                                 "payload_digest": digest or None, "payload": payload if keep_payload else None})
                    size += len(payload or b"") * keep_payload
                    if size > 16 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
    return read


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """All records of the WARC files in a folder, one row each, and one row per gap, with ``damage`` set.

    Files may be plain or hold gzip members of one or more records. ``start`` and ``end`` are byte positions in the file;
    all records of a member have the member's. For a revisit, length and digest are those that its header gives for the full payload. A file is one task's work and is
    held in memory whole, so keep archives below about a gigabyte, as is usual.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(keep_payload), RECORDS)
