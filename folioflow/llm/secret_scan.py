"""Secret scanning through nested encodings.

A worklist holds the layers of a text still to be read: the text itself, then whatever its URL and
Unicode escapes, base64 tokens and compressed contents unwrap to, until nothing new appears.  Every layer
is scanned with the same patterns, and every character of a layer knows the stretch of the original text
that it came from, so findings always point into the original.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.batches import row_slices

KINDS = ("assign", "access", "hex")
MASK = "[secret]"
LARGEST_LAYER = 1 << 24  # bytes that a compressed token may unpack to at once; more is read in pieces
_PIECE = 1 << 20
_OVERLAP = 1 << 12       # bytes that neighbouring pieces share, so that a secret at their border is read whole

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")  # holds every access, hex and base64 token
_LINES = re.compile(r"(?:\r?\n[A-Za-z0-9+/_-]++)++")  # further lines of a wrapped base64 token
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};")
_VISIBLE = re.compile(rb"[!-~]{12}")  # every secret has such a run, also when it is encoded
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())]))


class Span(NamedTuple):
    """A finding in code points of the original text; ``layer`` counts the encodings around it."""

    start: int
    kind: int
    end: int
    layer: int


@dataclass
class _Layer:
    text: str
    depth: int = 0
    starts: list[int] | None = None  # of each character, in the original text; None: the original itself
    ends: list[int] | None = None
    whole: tuple[int, int] | None = None  # where all characters come from, if they were compressed

    def place(self, start: int, end: int) -> tuple[int, int]:
        if self.whole or self.starts is None:
            return self.whole or (start, end)
        return self.starts[start], self.ends[end - 1]

    def inner(self, text: str, spans: list[tuple[int, int]]) -> _Layer:
        """A layer below this one; ``spans`` places its characters in this one."""
        if self.whole:
            return _Layer(text, self.depth + 1, whole=self.whole)
        placed = [self.place(*s) for s in spans]
        return _Layer(text, self.depth + 1, [p[0] for p in placed], [p[1] for p in placed])

    def key(self) -> tuple:
        """The text and the stretch it comes from: escapes opened in another order lead to an equal layer."""
        digest = blake2b(self.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        return digest, *(self.place(0, len(self.text)) if self.text else ())


def find_secrets(text: str) -> list[Span]:
    """All spans in order of start, kind and end; of several layers that show a span, the outermost counts.

    Each layer is opened once, so texts that unwrap to themselves end, and encodings that can be opened in any
    order cost no more than one order.  Layers are made when their turn comes, never all at once."""
    found, seen, waiting = {}, set(), [iter([_Layer(text)])]
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
            continue
        key = layer.key()
        if key in seen:
            continue
        seen.add(key)
        tokens = [m.span() for m in _LONG.finditer(layer.text)]
        for kind, start, end in _scan(layer.text, tokens):
            start, end = layer.place(start, end)
            found[start, kind, end] = min(found.get((start, kind, end), layer.depth), layer.depth)
        waiting.append(_unwrap(layer, tokens))
    return [Span(*key, found[key]) for key in sorted(found)]


def _scan(text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 12:
            yield 0, *m.span()
    for start, end in tokens:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            for m in pattern.finditer(text, start, end):
                yield kind, *m.span()


def _unwrap(layer: _Layer, tokens: list[tuple[int, int]]) -> Iterator[_Layer]:
    text = layer.text
    if "%" in text and _URL.search(text):
        yield _unescape(layer, _URL, _url_characters)
    if ("\\" in text or "&#" in text) and _UNICODE.search(text):
        yield _unescape(layer, _UNICODE, _unicode_characters)
    for places in _encoded(text, tokens):
        start, end = places[0], places[-1] + 1
        data = _base64(text[start:end] if isinstance(places, range) else "".join([text[i] for i in places]))
        if data is None:
            continue
        for content in _contents(data):
            if not _VISIBLE.search(content):
                continue
            plain = content.decode("utf-8", "surrogateescape")
            if content is not data:
                yield _Layer(plain, layer.depth + 1, whole=layer.place(start, end))
                continue
            ends = list(accumulate(len(c.encode("utf-8", "surrogateescape")) for c in plain))
            yield layer.inner(plain, [(places[a * 4 // 3], places[min(len(places), -(-b * 4 // 3)) - 1] + 1)
                                      for a, b in zip([0, *ends], ends)])


def _encoded(text: str, tokens: list[tuple[int, int]]) -> Iterator[range | list[int]]:
    """Where the characters of each base64 token are: of those in one line, and of those wrapped over lines."""
    joined = 0
    for start, end in tokens:
        yield range(start, end)
        if start >= joined and (more := _LINES.match(text, end)):
            joined = more.end()
            places = [i for i in range(start, joined) if text[i] not in "\r\n="]
            # a single character over is no data: a word below the last line may have been taken for one more
            yield places[:-1] if len(places) % 4 == 1 else places


def _unescape(layer: _Layer, pattern: re.Pattern, decode) -> _Layer:
    """The whole layer with its escapes replaced, so that a finding may reach across them."""
    parts, spans, last = [], [], 0
    for m in pattern.finditer(layer.text):
        parts.append(layer.text[last:m.start()])
        spans += [(i, i + 1) for i in range(last, m.start())]
        for character, start, end in decode(m[0]):
            parts.append(character)
            spans.append((m.start() + start, m.start() + end))
        last = m.end()
    parts.append(layer.text[last:])
    spans += [(i, i + 1) for i in range(last, len(layer.text))]
    return layer.inner("".join(parts), spans)


def _url_characters(escapes: str) -> Iterator[tuple[str, int, int]]:
    data, at = bytes.fromhex(escapes.replace("%", "")), 0
    for character in data.decode("utf-8", "surrogateescape"):
        size = len(character.encode("utf-8", "surrogateescape"))
        yield (character if character.isprintable() or character.isspace() else "�"), 3 * at, 3 * (at + size)
        at += size


def _unicode_characters(escape: str) -> Iterator[tuple[str, int, int]]:
    digits = escape.strip("\\ux&#X;")
    code = int(digits or "0", 10 if escape[0] == "&" and escape[2] not in "xX" else 16)
    yield (chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"), 0, len(escape)


def _base64(token: str) -> bytes | None:
    body = token.rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 == 1:
        return None
    try:
        return binascii.a2b_base64(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None


def _contents(data: bytes) -> Iterator[bytes]:
    """The data, or what they unpack to if they are compressed, however often; large contents come in pieces."""
    work, seen = [data], set()
    while work:
        data = work.pop()
        if data in seen:  # data can unpack to themselves
            continue
        seen.add(data)
        members = _members(data)
        if members is None:
            yield from _pieces(iter([data]))
        elif members:
            work += [b"".join(members), *(m for m in members[1:] if _packed(m))]
        else:
            yield data


def _packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78"  # the latter is also the letter x


def _members(data: bytes) -> list[bytes] | None:
    """What each of the compressed members in a row unpacks to, and the plain rest; empty for plain data, and
    None if it is too much to hold."""
    members, room = [], LARGEST_LAYER
    while _packed(data):
        try:
            unpacker = zlib.decompressobj(wbits=47)  # gzip or zlib, by its header
            opened = unpacker.decompress(data, room)
        except zlib.error:
            break
        room -= len(opened)
        if unpacker.unconsumed_tail or room <= 0:
            return None
        members.append(opened)
        data = unpacker.unused_data
    return [*members, data] if members and data else members


def _pieces(stream: Iterator[bytes]) -> Iterator[bytes]:
    """A stream opened until it is plain, in pieces that overlap."""
    first = next(stream, b"")
    stream = chain([first], stream)
    if _packed(first):
        try:
            opens = zlib.decompressobj(wbits=47).decompress(first, 64)
        except zlib.error:
            opens = b""
        if opens:
            yield from _pieces(_inflated(stream))
            return
    last = b""
    for piece in stream:
        yield last + piece
        last = (last + piece)[-_OVERLAP:]


def _inflated(stream: Iterator[bytes]) -> Iterator[bytes]:
    """What the compressed members of a stream unpack to, and whatever follows them as it is."""
    unpacker = zlib.decompressobj(wbits=47)
    for data in stream:
        while data:
            try:
                opened = unpacker.decompress(data, _PIECE) if unpacker else data
            except zlib.error:
                unpacker, opened = None, data
            if opened:
                yield opened
            if unpacker is None:
                break
            data = unpacker.unconsumed_tail
            if unpacker.eof:
                data = unpacker.unused_data
                unpacker = zlib.decompressobj(wbits=47) if _packed(data) or not data else None


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of kind, start, end (code points, end exclusive) and layer.

    Null and empty texts have an empty array.  Rows and other columns stay as they are.
    """
    return _with_secrets(docs, text_col, redact=False)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping ones share a mask.

    Texts without secrets, null ones included, and other columns stay as they are.
    """
    return _with_secrets(docs, text_col, redact=True, mask=mask).drop("secrets")


def _with_secrets(docs: DataFrame, text_col: str, redact: bool, mask: str = MASK) -> DataFrame:
    docs = docs.drop("secrets")
    at = docs.columns.index(text_col)
    schema = docs.withColumn("secrets", F.array(F.struct(
        F.lit("").alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0).alias("layer")))).schema

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            columns = batch.columns
            found = [find_secrets(text.as_py() or "") for text in columns[at]]
            if redact:
                columns[at] = pa.array([_masked(t.as_py(), s, mask) if s else t.as_py()
                                        for t, s in zip(columns[at], found)], columns[at].type)
            spans = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "layer": s.layer} for s in own]
                     for own in found]
            yield pa.record_batch([*columns, pa.array(spans, _SPAN)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(scanned, schema)


def _masked(text: str, spans: list[Span], mask: str) -> str:
    parts, last = [], 0
    for span in spans:
        if span.start >= last:
            parts += [text[last:span.start], mask]
        last = max(last, span.end)
    return "".join([*parts, text[last:]])
