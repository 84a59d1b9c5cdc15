"""Credentials in texts: patterns, and encodings confirmed by their structure.

Three patterns find assigned passwords and tokens, access key ids and long hex
strings. They say nothing of what a string holds, so random text that looks
like a key is easily missed or over-reported. Longer candidates are therefore
decoded: a private key must parse as nested, exactly filled length fields, and
a signed token must have a JSON header that names its algorithm. Only what
parses is reported, as kind ``key`` or ``signed``. Keys may be wrapped over
lines, with real or escaped line breaks, and written in base64 or hex. A key's
own length fields say where it ends.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "signed", "key")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_SIGNED = re.compile(r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*", re.ASCII)
_ARMORED = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[^-]|-(?!----))*+)-----END [A-Z ]*PRIVATE KEY-----")
_ESCAPED_BREAK = re.compile(r"\\+[nr]")
_HEADER_LINE = re.compile(r"^[ \t]*[A-Za-z][A-Za-z0-9-]*:.*$", re.MULTILINE)
_CIPHER = re.compile(r"^[ \t]*DEK-Info:[ \t]*[A-Z0-9-]+,[ \t]*((?:[0-9A-Fa-f]{2})+)[ \t]*$", re.MULTILINE)
_NOT_BASE64 = re.compile(r"[^A-Za-z0-9+/=_-]+")
# Where a key in base64 or hex may start: the first byte of a sequence, or the newer format's magic.
_BASE64_STARTS = (re.compile(r"M[A-Za-z0-9+/_-]{15,}+"), re.compile(r"b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/_-]*+"))
_HEX_STARTS = (re.compile(r"30[0-9A-Fa-f]{14,}+"), re.compile(r"6[Ff]70656[Ee]737368[0-9A-Fa-f]*+"))
_BASE64_DIGITS = re.compile(r"[A-Za-z0-9+/_-]+")
_HEX_DIGITS = re.compile(r"[0-9A-Fa-f]+")
_BETWEEN_LINES = re.compile(r"""(?:\\+[nr]|[\s"',#>*\\])+""")
_PADDING = re.compile("={0,2}")
_OPENSSH = b"openssh-key-v1\0"
MAX_FIELDS = 16  # of a key; the usual ones have up to ten

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
# Object ids of encryption by password begin with one of these.
_BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _decode64(text: str) -> bytes | None:
    """Base64 in either alphabet, white space and missing padding allowed."""
    body = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def _is_tagged_key(data: bytes) -> bool:
    """A private key in one of the usual nested encodings, encrypted or not."""
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = _fields(outer[0][1])
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags == [SEQUENCE, OCTETS]:
        algorithm = _fields(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and algorithm[0][1].startswith(_BY_PASSWORD)
    if tags[0] != INTEGER or len(inner[0][1]) != 1:
        return False
    if set(tags[:9]) == {INTEGER} and (len(tags) >= 9 or len(tags) == 6):
        return True
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = _fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return len(tags) > 1 and tags[1] == OCTETS and len(inner[1][1]) >= 20


def _is_length_prefixed_key(data: bytes) -> bool:
    """The newer private key format: a magic, then length-prefixed strings to the end."""
    if not data.startswith(_OPENSSH):
        return False
    at, strings = len(_OPENSSH), 0
    while at + 4 <= len(data):
        if strings == 3:  # the number of keys stands between the strings
            at, strings = at + 4, 4
            continue
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        strings += 1
    return at == len(data) and strings >= 6


def _is_key(data: bytes | None) -> bool:
    return data is not None and (_is_tagged_key(data) or _is_length_prefixed_key(data))


def _is_armored_key(body: str) -> bool:
    """Whether the text between the BEGIN and END lines holds a key.

    With a header that names a cipher, the content can't be parsed. It must then
    fill whole cipher blocks, which are as long as the header's start value.
    """
    body = _ESCAPED_BREAK.sub("\n", body)
    data = _decode64(_NOT_BASE64.sub("", _HEADER_LINE.sub("", body)))
    if data and (cipher := _CIPHER.search(body)):
        return len(data) % (len(cipher[1]) // 2) == 0
    return _is_key(data)


class _Digits:
    """The digits of a text from ``at`` on, joined over line breaks.

    Bytes are decoded where they are asked for, so that false length fields, of
    which a text may hold very many, are followed without reading what lies between.
    """

    def __init__(self, text: str, at: int, in_hex: bool):
        digits, parts, size = _HEX_DIGITS if in_hex else _BASE64_DIGITS, [], 0
        self.in_hex, self.lines, self.before = in_hex, [], []
        while line := digits.match(text, at):
            self.lines.append(at)
            self.before.append(size)
            parts.append(line[0])
            size, self.end = size + len(line[0]), line.end()
            if not (gap := _BETWEEN_LINES.match(text, self.end)):
                break
            at = gap.end()
        self.joined = "".join(parts)

    def place(self, position: int) -> int:
        """Where the digit at this position of the text stands among the digits."""
        line = bisect_right(self.lines, position) - 1
        return self.before[line] + position - self.lines[line]

    def position(self, place: int) -> int:
        """The position in the text after the first ``place`` digits."""
        line = bisect_left(self.before, place) - 1
        return self.lines[line] + place - self.before[line]

    def read(self, start: int, first: int, count: int) -> bytes:
        """Up to ``count`` bytes from byte ``first`` of what is written from digit ``start``."""
        if self.in_hex:
            found = self.joined[start + 2 * first:start + 2 * (first + count)]
            return bytes.fromhex(found[:len(found) // 2 * 2])
        skipped, past = first // 3, -(-(first + count) // 3)
        return (_decode64(self.joined[start + 4 * skipped:start + 4 * past]) or b"")[first % 3:first % 3 + count]


def _key_size(read: Callable[[int, int], bytes]) -> int | None:
    """Bytes of the key that starts at byte 0, by its length fields; None if they do not add up."""
    if read(0, len(_OPENSSH)) == _OPENSSH:
        at, strings, counted = len(_OPENSSH), 3, False
        while strings or not counted:
            if len(length := read(at, 4)) < 4:
                return None
            number, at = int.from_bytes(length, "big"), at + 4
            if strings:
                at, strings = at + number, strings - 1
            elif number > MAX_FIELDS:
                return None
            else:  # the number of keys: a public part each, then one private part
                strings, counted = number + 1, True
        return at

    def content(at: int) -> tuple[int, int, int] | None:
        """Tag, start and end of the field at ``at``."""
        head = read(at, 6)
        size = head[1] & 0x7F if len(head) > 1 and head[1] >= 0x80 else 0
        if len(head) < 2 + size or size > 4:
            return None
        start = at + 2 + size
        return head[0], start, start + (int.from_bytes(head[2:2 + size], "big") if size else head[1])

    outer = content(0)
    if not outer or outer[0] != SEQUENCE:
        return None
    at, fields = outer[1], 0
    while at < outer[2]:
        field = content(at)
        if not field or fields == MAX_FIELDS or fields == 0 and field[0] not in (INTEGER, SEQUENCE):
            return None
        at, fields = field[2], fields + 1
    return at if at == outer[2] else None


def _key_end(text: str, digits: _Digits, position: int) -> int | None:
    """Where the key written from ``position`` ends; None if there is none."""
    start = digits.place(position)
    size = _key_size(lambda first, count: digits.read(start, first, count))
    if not size:
        return None
    past = start + (2 * size if digits.in_hex else -(-4 * size // 3))
    if past > len(digits.joined) or not _is_key(digits.read(start, 0, size)):
        return None
    end = digits.position(past)
    if not digits.in_hex:
        end = _PADDING.match(text, end).end()
    return None if (_HEX_DIGITS if digits.in_hex else _BASE64_DIGITS).match(text, end) else end


def _bare_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each key in base64 or hex, with or without lines around it."""
    for starts, digits, in_hex in ((_BASE64_STARTS, _BASE64_DIGITS, False), (_HEX_STARTS, _HEX_DIGITS, True)):
        for pattern in starts:
            end, joined = 0, None
            for m in pattern.finditer(text):
                start = m.start()
                inside = start and digits.match(text, start - 1) and text[max(0, start - 2):start] not in ("\\n", "\\r")
                if start < end or inside:
                    continue
                if joined is None or start >= joined.end:
                    joined = _Digits(text, start, in_hex)
                if found := _key_end(text, joined, start):
                    end = found
                    yield start, end


def _is_signed_token(text: str) -> bool:
    try:
        header, claims = (json.loads(_decode64(part) or b"") for part in text.split(".")[:2])
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each credential, by start and then kind.

    Positions count code points; a null text has no credentials.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("signed", *m.span()) for m in _SIGNED.finditer(text) if _is_signed_token(m[0])]
    armored = [m.span() for m in _ARMORED.finditer(text) if _is_armored_key(m[1])]
    found += [("key", *span) for span in armored]
    found += [("key", *span) for span in _bare_keys(text) if not any(a <= span[0] < b for a, b in armored)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column) -> Column:
    """The credentials of a text column as an array of kind, start and end."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), x)) for x in secrets_in(text)]
                            for text in texts.to_pylist()], kind)

    return spans.asNondeterministic()(text)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with each credential, or run of overlapping ones, replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in secrets_in(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def redacted(text: Column) -> Column:
    """A text column without its credentials; null stays null."""

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([redact(text) for text in texts.to_pylist()], pa.string())

    return clean.asNondeterministic()(text)


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the credentials in each row of ``doc_id, text``.

    One row per input row, repeated rows included. Null and empty texts have
    none: their counts are 0 and their ``spans`` empty.
    """
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(
        "doc_id",
        *map(_count, PATTERN_KINDS),
        F.sha2(_joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))
