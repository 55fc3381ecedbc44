"""Secrets in texts, also inside nested encodings, and their removal.

Every layer of a text is scanned: the text itself, then whatever its URL
escapes, Unicode escapes, base64 runs and compressed data decode to, until
nothing new appears. Each layer remembers which characters of the original text
its own characters come from, so findings are spans of the original. Base64 runs
that decode to partly unreadable data, and those wrapped over several lines, are
layers of their own.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import read_documents

KINDS = ("assign", "access", "hex")

REPLACEMENT = "[secret]"

# Compressed data that expands beyond this many bytes is scanned in pieces, each
# of which repeats the end of the one before.
PIECE_BYTES = 64 << 20
OVERLAP_BYTES = 1 << 20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ASSIGN_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16}")
_LINES = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")


def _matches(text: str) -> list[tuple[int, int, str]]:
    """Spans ``start, end, kind`` of the secrets that stand in a text as they are."""
    found = []
    lower = text.encode("utf-8", "surrogatepass").lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def _url(run: str) -> str:
    return _as_text(bytes.fromhex(run.replace("%", "")))


def _unicode(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass")


def _as_text(data: bytes) -> str:
    """The data as UTF-8; each byte that is none becomes one character."""
    return data.decode("utf-8", "surrogateescape")


def _readable(text: str) -> bool:
    return "".join(text.split()).isprintable()


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Pieces of what gzip or zlib data holds, as far as it can be read."""
    stream, held, fresh, at, step = zlib.decompressobj(zlib.MAX_WBITS | 32), bytearray(), False, 0, 4096
    while at < len(data) and not stream.eof:
        before = stream.copy()
        try:
            more = stream.decompress(data[at:at + step])
        except zlib.error:
            if step == 1:
                break
            # Up to the damaged byte the data is still good.
            stream, step = before, 1
            continue
        at += step
        held += more
        fresh |= bool(more)
        if len(held) > PIECE_BYTES:
            yield bytes(held)
            del held[:-OVERLAP_BYTES]
            fresh = False
    if fresh:
        yield bytes(held)


def _packed(run: str) -> Iterator[str]:
    """Text behind a base64 run, decompressed if it is gzip or zlib data; large data in pieces."""
    digits = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    digits = digits[:len(digits) - (len(digits) % 4 == 1)]
    data = base64.b64decode(digits + "=" * (-len(digits) % 4))
    packed = False
    if data[:2] == b"\x1f\x8b" or (data[0] & 15 == 8 and int.from_bytes(data[:2], "big") % 31 == 0):
        for piece in _unpacked(data):
            packed = True
            yield _as_text(piece)
    if not packed:
        yield _as_text(data)


def _wrapped_runs(text: str) -> Iterator[tuple[int, int]]:
    """Spans of base64 runs over several lines: equally wide ones, then maybe a shorter one."""
    for block in _LINES.finditer(text):
        lines = [m.span() for m in _LINE.finditer(text, *block.span())]
        width = [len(text[i:j].rstrip("=")) for i, j in lines]
        first = 0
        while first < len(lines):
            last = first
            while last + 1 < len(lines) and width[last + 1] == width[first]:
                last += 1
            end = last + (last + 1 < len(lines) and width[last + 1] < width[first])
            if end > first and width[first] >= 16:
                yield lines[first][0], lines[end][1]
            # A shorter line after several wide ones ends their run, unless more of its width follow.
            ended = first < last < end and width[end + 1:end + 2] != [width[end]]
            first = end + 1 if ended else last + 1


# Escapes: their runs, how to read one, and how many characters of the run one
# decoded character takes.
_ESCAPES = (
    (_URL, _url, lambda c: 3 * len(c.encode("utf-8", "surrogateescape"))),
    (_UNICODE, _unicode, lambda c: 12 if c > "\uffff" else 6),
)


def _decode(text: str, starts: np.ndarray, ends: np.ndarray, runs: Iterable[tuple[int, int, str]], width=None):
    """The text with runs ``start, end, plain`` decoded, and its spans in the original; None without runs.

    Without ``width`` each run is one piece.
    """
    parts, first, last, at = [], [], [], 0
    for i, j, plain in runs:
        if width:
            stop = i + np.cumsum([width(c) for c in plain], dtype=np.int64)
            own = starts[np.r_[i, stop[:-1]]], ends[stop - 1]
        else:
            own = np.full(len(plain), starts[i]), np.full(len(plain), ends[j - 1])
        parts += [text[at:i], plain]
        first += [starts[at:i], own[0]]
        last += [ends[at:i], own[1]]
        at = j
    if not parts:
        return None
    return ("".join([*parts, text[at:]]), np.concatenate([*first, starts[at:]]),
            np.concatenate([*last, ends[at:]]))


def _layers(text: str, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray, bool]]:
    """What the encodings in a text decode to, with its spans in the original.

    The last value tells a piece of large data, of which only one should be held at a time.
    """
    for runs, read, width in _ESCAPES:
        decoded = _decode(text, starts, ends, ((*m.span(), read(m[0])) for m in runs.finditer(text)), width)
        if decoded:
            yield *decoded, False
    readable, apart = [], [(i, j, None) for i, j in _wrapped_runs(text)]
    for m in _BASE64.finditer(text):
        pieces = _packed(m[0])
        plain = next(pieces)
        # A character takes up to four bytes, so shorter texts are not followed by more.
        if len(plain) > PIECE_BYTES // 4 and next(pieces, None) is not None:
            apart.append((*m.span(), None))
        else:
            (readable if _readable(plain) else apart).append((*m.span(), plain))
    decoded = _decode(text, starts, ends, readable)
    if decoded:
        yield *decoded, False
    for i, j, whole in apart:
        for number, plain in enumerate(_packed(text[i:j]) if whole is None else [whole]):
            large = number > 0 or len(plain) > PIECE_BYTES // 4
            # Without its NUL characters, UTF-16 reads like plain text.
            for own in {plain, plain.replace("\0", "")}:
                yield own, np.broadcast_to(starts[i], len(own)), np.broadcast_to(ends[j - 1], len(own)), large


def _scan(text: str, starts: np.ndarray, ends: np.ndarray, depth: int, found: dict[tuple[str, int, int], int]) -> None:
    """Add the secrets of a text, and of all that it decodes to, with their shallowest layers."""
    def add(text: str, starts: np.ndarray, ends: np.ndarray, depth: int) -> None:
        for i, j, kind in _matches(text):
            place = kind, int(starts[i]), int(ends[j - 1])
            found[place] = min(found.get(place, depth), depth)

    add(text, starts, ends, depth)
    if not ("%" in text or "\\u" in text or _LONG_RUN.search(text)):
        return
    work, seen = [(text, starts, ends, depth)], {(text, int(starts[0]), int(ends[-1]))}
    while work:
        *layer, depth = work.pop()
        for *decoded, large in _layers(*layer):
            if not decoded[0]:
                continue
            mark = decoded[0], int(decoded[1][0]), int(decoded[2][-1])
            if mark in seen:
                continue
            if large:
                _scan(*decoded, depth + 1, found)
                continue
            seen.add(mark)
            work.append((*decoded, depth + 1))
            add(*decoded, depth + 1)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """Secrets ``kind, start, end, layer`` by start, then kind, then end.

    ``start`` and ``end`` (exclusive) count code points of the original text.
    Layer 0 is the text itself; a secret in a decoded layer covers the encoded
    characters it comes from and is listed once, with its shallowest layer.
    Null and empty texts have none.
    """
    if not text:
        return []
    found: dict[tuple[str, int, int], int] = {}
    spans = np.arange(len(text))
    _scan(text, spans, spans + 1, 0, found)
    return sorted(((*place, depth) for place, depth in found.items()),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None) -> str | None:
    """The text with each secret, overlapping ones together, replaced by a mark."""
    spans = [(i, j) for _, i, j, _ in find_secrets(text)]
    if not spans:
        return text
    parts, at = [], 0
    for i, j in spans:
        if i >= at:
            parts += [text[at:i], REPLACEMENT]
        at = max(at, j)
    return "".join([*parts, text[at:]])


def secrets_column(text: str | Column) -> Column:
    """Secrets of each text as structs ``kind, start, end, layer``; see ``find_secrets``."""
    names = ("kind", "start", "end", "layer")

    @F.pandas_udf("array<struct<kind string, start long, end long, layer int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return find(text)


def redacted_column(text: str | Column) -> Column:
    """Each text without its secrets; texts without any stay as they are."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return clean(text)


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, their places and a digest."""
    found = read_documents(spark, base_dir).select("doc_id", secrets_column("text").alias("spans"))
    plain = F.filter("spans", lambda s: s["layer"] == 0)
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [
        (F.size("plain") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    return found.withColumn("plain", plain).select(
        "doc_id", *counts,
        F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
