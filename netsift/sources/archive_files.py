"""Stored archive files: their URL index, and page bodies by the byte ranges of index lines.

A range is a run of gzip members with one WARC record each.  The files are
joined to the distinct ranges that they cover, and each range is cut out right
there, so that only its own bytes go to the Python code that reads the records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.session import materialize

_RANGE = ["filename", "first", "size"]
_INDEX = "filename string, offset long, length long, url string, timestamp string, status string, mime string"
_INDEX_ARROW = pa.schema([
    (name, pa.int64() if kind == "long" else pa.string()) for name, kind in (field.split() for field in _INDEX.split(", "))
])
# Bytes handed to the decompressor at a time, so that a small record doesn't copy the rest of its file.
_PIECE = 1 << 16


def _headers(block: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """Header fields by lower-case name, and what follows the blank line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _unchunked(data: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        if end + 2 + size > len(data):
            raise ValueError("a chunk breaks off")
        out.append(data[end + 2 : end + 2 + size])
        at = end + 4 + size


def _http_body(block: bytes) -> bytes:
    fields, body = _headers(block)
    codings = [fields.get(name, b"").lower().split(b",") for name in (b"content-encoding", b"transfer-encoding")]
    for coding in reversed([c.strip() for part in codings for c in part]):
        if coding == b"chunked":
            body = _unchunked(body)
        elif coding in (b"gzip", b"x-gzip", b"deflate") and body:
            body = zlib.decompress(body, 47)
    return body


class Record(NamedTuple):
    """A record: where its member begins and ends, its header fields, and its block; no fields if it is damaged."""

    first: int
    end: int
    fields: dict[bytes, bytes] | None
    block: bytes


def records(data: bytes) -> Iterator[Record]:
    """The records of a run of gzip members; the first damaged or incomplete one is the last."""
    first = 0
    while first < len(data):
        member, parts, at = zlib.decompressobj(31), [], first
        try:
            while not member.eof and at < len(data):
                parts.append(member.decompress(data[at : at + _PIECE]))
                at += _PIECE
            end = min(at, len(data)) - len(member.unused_data)
            fields, block = _headers(b"".join(parts))
            size = int(fields.get(b"content-length", b"0"))
            whole = member.eof and 0 <= size <= len(block)
        except (zlib.error, ValueError):
            whole = False
        if not whole:
            yield Record(first, first, None, b"")
            return
        yield Record(first, end, fields, block[:size])
        first = end


def _is_response(record: Record) -> bool:
    return record.fields is not None and record.fields.get(b"warc-type", b"").lower() == b"response"


def response_body(data: bytes) -> bytes | None:
    """Body of the first response record, or None if a record before it is damaged or there is none."""
    response = next(filter(_is_response, records(data)), None)
    try:
        return _http_body(response.block) if response else None
    except (zlib.error, ValueError):
        return None


def _capture(record: Record) -> dict:
    """What an index line says of a response record."""
    http, _ = _headers(record.block)
    status = record.block.partition(b"\r\n")[0].split()[1:2]
    mime = http.get(b"content-type")
    text = lambda b: None if b is None else b.decode("utf-8", "replace")
    try:
        date = datetime.fromisoformat(text(record.fields.get(b"warc-date", b"")))
        date = (date if date.tzinfo else date.replace(tzinfo=timezone.utc)).astimezone(timezone.utc).strftime("%Y%m%d%H%M%S")
    except ValueError:
        date = None
    return {
        "url": text(record.fields.get(b"warc-target-uri")), "timestamp": date, "status": text(status[0]) if status else None,
        "mime": None if mime is None else text(mime).partition(";")[0].strip().lower(),
    }


def archive_index(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(index, broken)``: a line per response record, and ``(filename, position)`` where a file's reading ended early.

    Records are read from a file's first byte up to the first damaged or
    incomplete one.  Each task holds one file at a time and its lines leave in
    small batches.  A record without a readable date has a null timestamp.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, content in zip(*(batch.column(i) for i in range(3))):
                found = (r for r in records(content.as_py() or b"") if r.fields is None or _is_response(r))
                place = lambda r: {"filename": name.as_py(), "offset": start.as_py() + r.first}
                lines = (place(r) | ({"length": r.end - r.first} | _capture(r) if r.fields else {}) for r in found)
                while part := list(islice(lines, 1000)):
                    yield pa.RecordBatch.from_pylist(part, _INDEX_ARROW)

    lines = materialize(files.select("filename", "start", "content").mapInArrow(read, _INDEX), "archive-index")
    # Only the place where reading ended has no length.
    whole = F.col("length").isNotNull()
    return lines.filter(whole), lines.filter(~whole).select("filename", F.col("offset").alias("position"))


def archive_bodies(index: DataFrame, files: DataFrame) -> DataFrame:
    """``(seq, url, timestamp, body, error)`` for every distinct ``seq`` of the index.

    ``error`` is null where there is a body, else ``bad_range``, ``not_stored``
    or ``no_response``.
    """
    number = lambda name: F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.expr(f"try_cast({name} as bigint)"))
    lines = index.dropDuplicates(["seq"]).select(
        "seq", "url", "timestamp", "filename", number("offset").alias("first"), number("length").alias("size")
    )
    usable = F.coalesce(F.col("size") > 0, F.lit(False)) & F.col("first").isNotNull()
    # Subtraction first: a sum with a huge offset or length could overflow.
    skipped = F.col("first") - F.col("start")
    covered = (F.col("first") >= F.col("start")) & (F.col("size") <= F.octet_length("content") - skipped)

    @F.arrow_udf("binary")
    def read(ranges: pa.Array) -> pa.Array:
        return pa.array((response_body(r.as_py()) for r in ranges), pa.binary())

    ranges = lines.filter(usable).select(*_RANGE).distinct().join(files, "filename").filter(covered)
    cut = F.substring("content", (skipped + 1).cast("int"), F.col("size").cast("int"))
    bodies = ranges.select(*_RANGE, cut.alias("bytes")).select(*_RANGE, read("bytes").alias("body"), F.lit(True).alias("stored"))
    error = (
        F.when(~usable, "bad_range").when(F.col("stored").isNull(), "not_stored").when(F.col("body").isNull(), "no_response")
    )
    return lines.join(bodies, _RANGE, "left").select("seq", "url", "timestamp", "body", error.alias("error"))
