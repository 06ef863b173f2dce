"""Web pages as WARC archives: writing with revisits and segments, reading with segment reassembly.

Pages are HTTP responses in chunked transfer framing.  A page whose payload equals an earlier page's is a
revisit record that names it.  Records longer than a limit are split into continuation records; the reader
groups those by the record they began with, orders them by segment number, verifies the total length and
undoes the framing.  Spark's text source splits the archives at the version line that begins each record;
the writer places a chunk boundary inside any such text in a payload.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.session import write_table

VERSION = b"WARC/1.1"
SEGMENT_BYTES = 1 << 14
_CHUNK = 1 << 13
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_DATE = b"2024-01-01T00:00:00Z"
_PAGE = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
         "payload_bytes long, payload binary, complete boolean")
_FIELDS = [part.split()[0] for part in _PAGE.split(", ")]


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, least_revisit: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per page to new archives in folder ``path``.

    Of equal payloads of ``least_revisit`` bytes or more, the page with the smallest id is a response and
    the others revisits of it.  Null pages have an empty payload, null URLs an empty URL.  Rows that
    repeat an id are written each; pages without an id are always responses.
    """
    data = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    digests = write_table(pages.select(F.col(id_col).alias("id"), F.unhex(F.sha1(data)).alias("digest"))
                          .where(F.octet_length(data) >= least_revisit), "digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = write_table(digests.join(first, "digest").where("id != first")
                           .select(F.col("id").alias("revisit"), "first").distinct(), "revisits")
    size = F.octet_length(data) >= least_revisit
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), data.alias("data"),
                         size.alias("counts"))
            .join(revisits, F.col("counts") & (F.col("id") == F.col("revisit")), "left")
            .select(F.col("id").cast("string"), "url", "data", F.col("first").cast("string")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, url, payload, first in zip(*batch.columns):
                made = list(page_records(page.as_py() or "", url.as_py() or "", payload.as_py(), first.as_py(),
                                         segment_bytes))
                yield pa.record_batch([pa.array(made, pa.binary())], ["value"])

    # the text sink copies the bytes of a string as they are
    (rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").text(path))


def page_records(page: str, url: str, payload: bytes, first: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them."""
    digest = b32encode(hashlib.sha1(payload).digest())
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    common = [(b"WARC-Target-URI", url.encode()), (b"WARC-Date", _DATE), (b"WARC-Payload-Digest", b"sha1:" + digest)]
    own = b"<urn:page:%s>" % page.encode()
    if first is not None:
        yield _record([(b"WARC-Type", b"revisit"), (b"WARC-Record-ID", own), *common,
                       (b"WARC-Refers-To", b"<urn:page:%s>" % first.encode()),
                       (b"WARC-Profile", b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")],
                      _HTTP + b"\r\n")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        kind = b"response" if number == 1 else b"continuation"
        name = own if number == 1 else own[:-1] + b":segment:%d>" % number
        fields = [(b"WARC-Type", kind), (b"WARC-Record-ID", name), *common]
        if len(parts) > 1:
            fields.append((b"WARC-Segment-Number", b"%d" % number))
        if number > 1:
            fields.append((b"WARC-Segment-Origin-ID", own))
        if number == len(parts) > 1:
            fields.append((b"WARC-Segment-Total-Length", b"%d" % len(block)))
        yield _record(fields, part)


def _record(fields: list[tuple[bytes, bytes]], block: bytes) -> bytes:
    lines = [VERSION, *(b"%s: %s" % f for f in fields), b"Content-Length: %d" % len(block), b"", block]
    return b"\r\n".join(lines)


def _chunked(payload: bytes) -> bytes:
    cuts = {*range(0, len(payload), _CHUNK), *(m.start() + 5 for m in re.finditer(re.escape(VERSION), payload))}
    cuts = sorted(cuts)
    chunks = [payload[a:b] for a, b in zip(cuts, [*cuts[1:], len(payload)])]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Pages of the archives in folder ``path``: their ids, URL, ``record_type`` (response or revisit), for
    revisits ``refers_to``, and of the payload the base-32 SHA-1, the size and (``payloads``) the bytes.

    Revisits hold no payload, so size and bytes are null.  ``complete`` is false where segments are missing,
    the total length or the digest differs, or the framing is broken; what could be read is returned.
    """
    raw = spark.read.text(path, lineSep=VERSION.decode() + "\r\n").where("value != ''")
    split = F.substring_index("value", "\r\n\r\n", 1).contains("\r\nWARC-Segment-Number:")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_parse(value.as_py()) for value in batch.column(0)]
            yield _pages([_page([record], payloads) for record in found if record[0].get("warc-type") in
                          ("response", "revisit")])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_parse(value.as_py())[0] for value in batch.column(0)]
            yield pa.record_batch([pa.array([f.get("warc-segment-origin-id", f.get("warc-record-id")) for f in found]),
                                   pa.array([f.get("warc-payload-digest") for f in found], pa.string()),
                                   batch.column(0)], ["origin", "digest", "value"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pages([_page(copy, payloads) for group in batch.column(0)
                          for copy in _copies([_parse(value) for value in group.as_py()])])

    value = F.col("value").cast("binary").alias("value")
    segments = (raw.where(split).select(value).mapInArrow(keyed, "origin string, digest string, value binary")
                .groupBy("origin", "digest").agg(F.collect_list("value").alias("values")))
    return (raw.where(~split).select(value).mapInArrow(single, _PAGE)
            .unionByName(segments.select("values").mapInArrow(joined, _PAGE)))


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    return fields, rest[:int(fields.get("content-length", 0))]


def _copies(records: list[tuple[dict[str, str], bytes]]) -> Iterator[list[tuple[dict[str, str], bytes]]]:
    """The segments in order, once for each time that the whole record was written."""
    by_number = defaultdict(list)
    for record in records:
        by_number[int(record[0]["warc-segment-number"])].append(record)
    for copy in range(max(map(len, by_number.values()))):
        yield [same[copy] for _, same in sorted(by_number.items()) if copy < len(same)]


def _page(segments: list[tuple[dict[str, str], bytes]], payloads: bool) -> dict:
    fields, block = segments[0][0], b"".join(part for _, part in segments)
    total = segments[-1][0].get("warc-segment-total-length", "" if len(segments) > 1 else str(len(block)))
    whole = total == str(len(block)) and "warc-segment-origin-id" not in fields
    name = fields.get("warc-segment-origin-id", fields.get("warc-record-id", ""))
    page = {"record_id": _name(name), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": None, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": None, "payload": None, "complete": whole}
    if page["record_type"] == "revisit":
        return page | {"refers_to": _name(fields.get("warc-refers-to", ""))}
    head, _, body = block.partition(b"\r\n\r\n")
    sound = True
    if b"transfer-encoding: chunked" in head.lower():
        body, sound = _unchunked(body)
    digest = b32encode(hashlib.sha1(body).digest()).decode()
    return page | {"record_type": "response", "payload_digest": digest, "payload_bytes": len(body),
                   "payload": body if payloads else None,
                   "complete": whole and sound and page["payload_digest"] in ("", digest)}


def _name(record_id: str) -> str:
    return record_id.strip("<>").removeprefix("urn:page:")


def _unchunked(body: bytes) -> tuple[bytes, bool]:
    """The payload, and whether its last chunk was reached."""
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        if not size:
            return b"".join(chunks), True
        chunks.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(chunks), False


def _pages(rows: list[dict]) -> pa.RecordBatch:
    kinds = dict(zip(_FIELDS, [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.bool_()]))
    return pa.record_batch([pa.array([row[f] for row in rows], kind) for f, kind in kinds.items()], _FIELDS)
