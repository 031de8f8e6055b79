"""Web archives (WARC 1.1) written and read by Spark, with long records in segments.

An archive is a gzip file of records. A response holds an HTTP message whose
body is framed in chunks. A block longer than a segment goes on in continuation
records, which name the first record of the chain and their number in it; the
last one gives the length of all. A page with the same payload as another is
written as a revisit, which names the record that has the payload.

Spark's text source moves the bytes, so archives can lie in any store that
Spark reaches. A file is read as a stream of records, one at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.storage import stored

#: Every record begins with this and the rest of the version.
_MAGIC = b"WARC/1."
_END = b"\r\n\r\n"
_CHUNK_BYTES = 16_384
#: Bytes of records or payloads passed to Spark together.
_BATCH_BYTES = 16_000_000
_DATE = "WARC-Date: 2000-01-01T00:00:00Z"


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunks, ended by an empty one."""
    parts = []
    for at in range(0, len(payload), _CHUNK_BYTES):
        chunk = payload[at : at + _CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        digits = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not digits or digits.strip(b"0123456789abcdefABCDEF"):
            return None
        size, at = int(digits, 16), line + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            return None
        parts.append(body[at : at + size])
        at += size + 2


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, block: bytes, *fields: str) -> bytes:
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", _DATE, *fields, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + _END + block


def page_records(record_id: str, url: str, payload: bytes, refers_to: str | None, segment_bytes: int) -> list[bytes]:
    """The records of one page, without the blank lines that end a record."""
    fields = [f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response"]
    if url:
        fields.insert(0, f"WARC-Target-URI: {url}")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to:
        profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record("revisit", record_id, http, *fields, profile, f"WARC-Refers-To: <{refers_to}>")]
    block = http + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record("response", record_id, block, *fields)]
    segments = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    records = [_record("response", record_id, segments[0], *fields, "WARC-Segment-Number: 1")]
    for number, segment in enumerate(segments[1:], 2):
        more = [f"WARC-Segment-Origin-ID: <{record_id}>", f"WARC-Segment-Number: {number}"]
        if number == len(segments):
            more.append(f"WARC-Segment-Total-Length: {len(block)}")
        records.append(_record("continuation", f"{record_id}:{number}", segment, *more))
    return records


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 30, revisit_from: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzip archives in the new folder ``path``.

    Of the rows with one payload of at least ``revisit_from`` bytes, that with
    the largest page_id becomes a response (one of them, if it is repeated) and
    the others revisit it. A null html is an empty payload; line breaks in a url
    become spaces. Record ids hold the page_id: ``urn:page:PAGE_ID:ROW``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    row = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.monotonically_increasing_id())
    rows = stored(
        pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]+", " ").alias("url"), payload.alias("payload"))
        .withColumn("record_id", row)
        .withColumn("same", F.when(F.octet_length("payload") >= revisit_from, F.sha2("payload", 256)).otherwise(F.col("record_id"))),
        "archive-rows",
    )
    largest = F.max(F.struct("page_id", "record_id"))["record_id"].alias("response")
    responses = rows.groupBy("same").agg(largest, F.count("*").alias("n")).where("n > 1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, size = [], 0
            for record_id, url, payload, response in zip(*(c.to_pylist() for c in batch.columns)):
                found = page_records(record_id, url, payload, None if response == record_id else response, segment_bytes)
                records += found
                size += sum(map(len, found))
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    named = rows.join(responses, "same", "left").select("record_id", "url", "payload", "response")
    # Each row of text is a record as it stands, and the line separator the blank lines after it.
    records = named.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


class _Records:
    """Puts the records of a file together from its pieces between two occurrences of the magic word."""

    def __init__(self) -> None:
        self._pieces: list[bytes] = []
        self._size, self._wanted = 0, 0

    def add(self, piece: bytes) -> tuple[dict[str, str], bytes] | None:
        """Take the next piece; returns a record once it is whole. The word inside a block is put back."""
        self._pieces.append(_MAGIC + piece)
        self._size += len(_MAGIC) + len(piece)
        if self._size < self._wanted:
            return None
        data = b"".join(self._pieces)
        head = data.find(_END)
        if head < 0:
            return None
        lines = data[:head].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        self._wanted = head + len(_END) + int(fields.get("content-length", 0))
        if self._size < self._wanted:
            self._pieces = [data]
            return None
        block = data[head + len(_END) : self._wanted]
        self.__init__()
        return fields, block


_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
_RECORD += "origin string, number int, total long, block binary"


def _records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """The records of all archives in ``path`` that belong to a chain of segments, or those that don't."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, records = None, _Records()
        found, size = [], 0
        for batch in batches:
            for piece, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if source != file:
                    # What comes before the first record of a file is empty.
                    file, records = source, _Records()
                    continue
                record = records.add(piece)
                if record is None or ("warc-segment-number" in record[0]) != segmented:
                    continue
                fields, block = record
                record_id, refers_to, origin = (
                    fields.get(f, "").strip("<>") or None for f in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id")
                )
                number, total = (int(fields[f]) if f in fields else None for f in ("warc-segment-number", "warc-segment-total-length"))
                digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                row = (record_id, fields.get("warc-type"), fields.get("warc-target-uri"), refers_to, digest, origin or record_id, number, total, block)
                found.append(row)
                size += len(block)
                if size > _BATCH_BYTES:
                    yield _table(found)
                    found, size = [], 0
        yield _table(found)

    pieces = spark.read.option("lineSep", _MAGIC.decode()).text(path)
    named = pieces.select(F.col("value").cast("binary").alias("piece"), F.xxhash64("_metadata.file_path").alias("file"))
    return named.mapInArrow(parse, _RECORD)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in _RECORD.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all gzip archives in ``path``, segments put together and chunks taken off.

    Continuation records are grouped by the record that they continue and put in
    order of their number. One row per response, revisit or other record:
    record_id, record_type, target_uri, refers_to, payload (null without
    ``payloads``), payload_bytes, payload_digest (SHA-1 in base 32) and whole.
    ``whole`` is false, and the payload null, where a segment is missing, the total length differs
    or the chunks are broken. A revisit has the digest that it states and no
    payload. A segment that occurs twice counts once. A record cut off by the end
    of its file is left out.
    """
    segment = F.struct("number", "block", "total", "record_type", "target_uri", "refers_to", "payload_digest")
    alone = _records(spark, path, False).select(F.col("record_id").alias("origin"), F.array(segment).alias("segments"))
    chains = _records(spark, path, True).groupBy("origin").agg(F.sort_array(F.collect_list(segment)).alias("segments"))
    schema = "record_id string, record_type string, target_uri string, refers_to string, "
    schema += "payload binary, payload_bytes long, payload_digest string, whole boolean"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 4, pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            rows = []
            for record_id, segments in zip(*(c.to_pylist() for c in batch.columns)):
                payload = payload_of(segments)
                first = segments[0]
                revisit = first["record_type"] == "revisit"
                size, digest = (None, first["payload_digest"]) if payload is None or revisit else (len(payload), sha1_base32(payload))
                shown = payload if payloads and not revisit else None
                about = (record_id, first["record_type"], first["target_uri"], first["refers_to"])
                rows.append((*about, shown, size, digest, payload is not None))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return alone.union(chains).mapInArrow(decode, schema)


def payload_of(segments: list[dict]) -> bytes | None:
    """The payload of a record from its segments in order, or None if they are not whole."""
    blocks = {s["number"] or 1: s["block"] for s in segments}
    total = next((s["total"] for s in segments if s["total"] is not None), None)
    block = b"".join(blocks.values())
    if [*blocks] != [*range(1, len(blocks) + 1)] or (segments[0]["number"] and total != len(block)):
        return None
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(_END)
    framed = any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n")[1:])
    return dechunked(body) if framed and segments[0]["record_type"] != "revisit" else body
