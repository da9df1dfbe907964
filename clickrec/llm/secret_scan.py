"""Secrets in texts, also where they are hidden in URL, Unicode, base64 or compressed form.

Every text is scanned as it is. Encoded stretches found in it are decoded into layers, which are scanned
and searched for further encoded stretches in turn, until nothing new appears. What is found in a layer is
reported at the place in the original text that it came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
# Kind, pattern, the group whose length counts, and the least length of a match that is kept.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
# Base64, also wrapped into lines; what common tools write has 64 or 76 characters a line.
PACKED = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
BREAK = re.compile(r"\r?\n")
# How gzip and zlib data starts in base64.
COMPRESSED = re.compile(r"(?=H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r])")
# ASCII text in UTF-16, of either byte order.
WIDE = re.compile(rb"(?:[\x01-\x7f]\0){5}")
# Decompressed content is scanned in pieces of about this many bytes, each starting with the end of the one before.
PIECE, OVERLAP = 64 << 20, 4 << 20
# Base64 characters decoded at a time for decompression; a multiple of four.
STEP = 1 << 16

Span = tuple[int, int]


def scan(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that stand in the text as it is."""
    return [(m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS
            for m in pattern.finditer(text) if len(m[group]) >= least]


def _unescaped(text: str) -> Iterator[tuple[str, Callable[[int, int], Span]]]:
    """The whole text with its URL and Unicode escapes replaced, if it has any."""
    parts, origin, last = [], [], 0
    escapes = list(ESCAPES.finditer(text))
    if not escapes:
        return
    at = 0
    while at < len(escapes):
        first = end = at
        while end + 1 < len(escapes) and escapes[end + 1].start() == escapes[end].end() and text[escapes[end].start()] == "%":
            end += 1
        start, stop = escapes[first].start(), escapes[end].end()
        run = text[start:stop]
        if run[0] == "%":
            plain = b"".join(bytes.fromhex(x[0][1:]) if x[0][0] == "%" else x[0].encode() for x in escapes[first:end + 1])
            decoded = plain.decode("utf-8", "replace")
        else:
            decoded = chr(int(run[2:], 16))
        parts += [text[last:start], decoded]
        origin.append((last, start, False))
        origin.append((start, stop, len(decoded) * 3 != stop - start))
        last, at = stop, end + 1
    parts.append(text[last:])
    origin.append((last, len(text), False))
    edges = [0]
    for part in parts:
        edges.append(edges[-1] + len(part))

    def back(position: int, is_end: bool) -> int:
        k = (bisect_left(edges, position) if is_end else bisect_right(edges, position)) - 1
        k = min(max(k, 0), len(parts) - 1)
        start, stop, whole = origin[k]
        if whole:
            return stop if is_end else start
        step = (stop - start) // max(1, len(parts[k]))
        return start + (position - edges[k]) * step

    yield "".join(parts), lambda a, b: (back(a, False), back(b, True))


def _inflated(run: str, start: int) -> Iterator[bytes]:
    """The content of the gzip or zlib data that starts there in a base64 run, in overlapping pieces.

    Members in a row are read on from one to the next. Data that breaks off gives what it holds up to there.
    """
    unpack, held, fresh = zlib.decompressobj(47), bytearray(), False
    for at in range(start, len(run), STEP):
        data = _decoded(run[at:at + STEP])
        while data:
            try:
                out = unpack.decompress(data, PIECE)
            except zlib.error:
                if fresh:
                    yield bytes(held)
                return
            held += out
            fresh = fresh or bool(out)
            if len(held) >= PIECE:
                yield bytes(held)
                del held[:-OVERLAP]
                fresh = False
            data = unpack.unconsumed_tail
            if unpack.eof:
                data, unpack = unpack.unused_data.lstrip(b"\0"), zlib.decompressobj(47)
    held += (out := unpack.flush())
    if fresh or out:
        yield bytes(held)


def _readings(data: bytes) -> Iterator[tuple[str, bool]]:
    """Texts that the bytes may stand for, and whether each byte is one character.

    Secrets and encodings are ASCII, so reading Latin-1 finds them in UTF-8 and most other encodings too.
    """
    yield data.decode("latin-1"), True
    if WIDE.search(data):
        for start in (0, 1):
            for name in ("utf-16-le", "utf-16-be"):
                yield data[start:].decode(name, "replace"), False


def _decoded(run: str) -> bytes:
    """The bytes of base64 characters; a last one that is too little for a byte is left out."""
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _unpacked(text: str) -> Iterator[tuple[str, Callable[[int, int], Span]]]:
    """What each base64 stretch holds, compressed or not.

    A path or a name may stand right before the encoded part, so decoding starts at each of the first four
    characters, which covers every later start, and for compressed data wherever such data can start.
    """
    for m in PACKED.finditer(text):
        lines = BREAK.split(m[0])
        firsts = list(accumulate(map(len, lines[:-1]), initial=0))  # where each line starts in the joined run
        places = [m.start(), *(end.end() for end in BREAK.finditer(text, *m.span()))]  # and in the text
        whole = "".join(lines)
        run = whole.rstrip("=").replace("-", "+").replace("_", "/")

        def place(a: int, b: int, firsts=firsts, places=places, size=len(whole)) -> Span:
            b = min(b, size)
            first, last = bisect_right(firsts, min(a, size - 1)) - 1, bisect_left(firsts, b) - 1
            return places[first] + a - firsts[first], places[max(last, 0)] + b - firsts[max(last, 0)]

        for start in range(4):
            for layer, single in _readings(_decoded(run[start:])):
                if single:  # three bytes stand in four characters
                    yield layer, lambda a, b, start=start, place=place: place(start + a // 3 * 4, start + -(-b // 3) * 4)
                else:
                    yield layer, lambda a, b, start=start, place=place, size=len(whole): place(start, size)
        for start in (c.start() for c in COMPRESSED.finditer(run)):
            for piece in _inflated(run, start):
                for layer, _ in _readings(piece):
                    yield layer, lambda a, b, start=start, place=place, size=len(whole): place(start, size)


def hidden(text: str) -> set[tuple[int, int, str]]:
    """(start, end, kind) of secrets in the decoded layers of a text, at their place in the text.

    A layer that was met before, at the same place, is not decoded again, so texts that decode to
    themselves come to an end.
    """
    found: set[tuple[int, int, str]] = set()

    def layers(text: str, place: Callable[[int, int], Span]) -> Iterator[tuple[str, Callable[[int, int], Span]]]:
        for decode in (_unescaped, _unpacked):
            for inner, outer in decode(text):
                yield inner, lambda a, b, outer=outer: place(*outer(a, b))

    # Inner layers come first and texts are remembered by their hashes, so few layers are held at once.
    work = [layers(text, lambda a, b: (a, b))]
    seen = {(hash(text), len(text), (0, len(text)))}
    while work:
        inner, place = next(work[-1], (None, None))
        if inner is None:
            work.pop()
            continue
        key = (hash(inner), len(inner), place(0, len(inner)))
        if key not in seen:
            seen.add(key)
            found.update((*place(a, b), kind) for a, b, kind in scan(inner))
            work.append(layers(inner, place))
    return found


def _joined(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            base = scan(text)
            rows.append((*(sum(s[2] == kind for s in base) for kind in KINDS), _joined(base),
                         _joined(hidden(text).union(base))))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                               *(pa.array(c, pa.string()) for c in columns[3:])],
                              ["doc_id", "n_assign", "n_access", "n_hex", "plain", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, plain, spans) for every row of ``docs``.

    ``plain`` lists the secrets that stand in the text as it is, as kind:start:end with commas between, in
    code points and by start; ``spans`` adds those of decoded layers. The counts are of the plain ones. A
    null text has none. Other columns are not read, and nothing is shuffled.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scanned, "doc_id long, n_assign long, n_access long, n_hex long, plain string, spans string")
