"""Removing passages that repeat, within a document or across documents, by counting word windows.

Every window of WINDOW words has a minimiser: the smallest hash of MARK words in a row. Consecutive windows
mostly share it, so they travel together as one string of words, to the bucket of their minimiser. Equal
windows have equal minimisers and meet there, where sorting finds them. Only places come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.session import reliable_checkpoint

WINDOW = 35
MARK = 5
# Text that a task counts at once. Windows repeated inside it travel once, however often they occur.
CHUNK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
# Words of the corpus per bucket.
BUCKET_WORDS = 250_000
# A minimiser of more than one in so many strings is frequent. Frequent ones are chosen last, so that a
# passage that many documents share doesn't gather all of them in its bucket. There are at most twice as many.
FREQUENT = 5000

BYTE = np.random.default_rng(35).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
STEP = 0x9E3779B97F4A7C15
MOVED = "bucket long, doc_id long, text_key long, start long, stop long, words binary, runs binary"
RUN = np.dtype([("doc_id", "<i8"), ("null", "<i8"), ("text_key", "<i8"), ("start", "<i8"), ("known", "<i8")])


def _powers(count: int) -> np.ndarray:
    out = np.full(count, STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over the whole number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_table(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, line number, first and last byte (exclusive) of each word of ``b"\\n".join(lines)``.

    Words in a line are parted by single spaces.
    """
    parts, at, base = [], 0, 0
    while at < len(lines):
        end, size = at, 0
        while end < len(lines) and (end == at or size + len(lines[end]) <= SLICE_BYTES):
            size += len(lines[end]) + 1
            end += 1
        raw = np.frombuffer(b"\n".join(lines[at:end]) + b"\n", np.uint8)
        gap = (raw == 32) | (raw == 10)
        edges = np.flatnonzero(np.diff(np.r_[True, gap].view(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        if len(starts):
            lengths = stops - starts
            first = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(first, lengths)
            values = BYTE[raw[~gap]] * _powers(int(lengths.max()))[place]
            line = np.cumsum(raw == 10)[starts] + at
            parts.append((_mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64)), line, starts + base, stops + base))
        base, at = base + size, end
    if not parts:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _rolled(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` neighbouring values; shorter than ``values`` by width - 1."""
    total, done, block, size, power = None, 0, values, 1, STEP
    count = len(values) - width + 1
    while size <= width:
        if width & size:
            part = block[done:done + count]
            total = part.copy() if total is None else total + part * np.uint64(pow(STEP, done, 1 << 64))
            done += size
        if 2 * size <= width:
            block = block[:len(block) - size] + block[size:] * np.uint64(power)
        size, power = 2 * size, power * power % (1 << 64)
    return _mixed(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:len(values) - size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _windows(hashes: np.ndarray, line: np.ndarray, window: int) -> np.ndarray:
    """First words of the windows that lie within one line."""
    return np.flatnonzero(line[:-window + 1] == line[window - 1:]) if len(line) >= window else np.empty(0, np.int64)


def _minimisers(hashes: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    marks = _rolled(hashes, MARK) >> np.uint64(1)
    if len(frequent):
        found = frequent[np.minimum(np.searchsorted(frequent, marks), len(frequent) - 1)] == marks
        marks |= found.astype(np.uint64) << np.uint64(63)
    return _smallest(marks, window - MARK + 1)


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First rows of runs, and the rows after their ends: in a run the first column counts on, the others stay."""
    new = np.diff(columns[0]) != 1
    for column in columns[1:]:
        new |= column[1:] != column[:-1]
    edges = np.r_[0, np.flatnonzero(new) + 1, len(columns[0])] if len(columns[0]) else np.empty(1, np.int64)
    return edges[:-1], edges[1:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[bytes]]]:
    """doc_id, text_key and text (words joined by single spaces) of about CHUNK_BYTES of documents."""
    ids, keys, lines, size = [], [], [], 0
    for batch in batches:
        for doc_id, key, text in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text")), strict=True):
            ids.append(doc_id.as_py())
            keys.append(key.as_py())
            lines.append(b" ".join((text.as_py() or b"").split()))
            size += len(lines[-1])
            if size >= CHUNK_BYTES:
                yield ids, keys, lines
                ids, keys, lines, size = [], [], [], 0
    if ids:
        yield ids, keys, lines


def _frequencies(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Strings by minimiser, for those that are frequent in a chunk; words and strings in all under null."""
    for _, _, lines in _chunks(batches):
        hashes, line, *_ = word_table(lines)
        starts = _windows(hashes, line, window)
        least = _minimisers(hashes, window, np.empty(0, np.uint64))[starts] if len(starts) else np.empty(0, np.uint64)
        marks, counts = np.unique(least[_runs(starts, least, line[starts])[0]], return_counts=True)
        often = counts * FREQUENT > max(16 * FREQUENT, counts.sum())
        yield pa.record_batch([pa.array([None, *marks[often].astype(np.int64).tolist()], pa.int64()),
                               pa.array([int(counts.sum()), *counts[often].tolist()], pa.int64()),
                               pa.array([len(hashes)] + [0] * int(often.sum()), pa.int64())], ["mark", "strings", "words"])


def _moved(batches: Iterator[pa.RecordBatch], window: int, frequent: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The strings of each chunk by bucket, and the places of windows that repeat inside the chunk."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for ids, keys, lines in _chunks(batches):
        hashes, line, first, last = word_table(lines)
        starts = _windows(hashes, line, window)
        if not len(starts):
            continue
        text, own = b"\n".join(lines), np.searchsorted(line, np.arange(len(lines)))  # own: each line's first word
        codes = _rolled(hashes, window)[starts]
        order = np.argsort(codes)
        heads = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
        sizes = np.diff(np.r_[heads, len(order)])
        repeated = np.zeros(len(starts), bool)
        repeated[order] = np.repeat(sizes > 1, sizes)
        travels = np.sort(np.minimum.reduceat(order, heads))
        rows = []
        # Places known here: every window that occurs twice or more in the chunk.
        here = starts[repeated]
        for a, b in zip(*(edge.tolist() for edge in _runs(here, line[here])), strict=True):
            k = int(line[here[a]])
            rows.append((k % buckets, ids[k], keys[k], int(here[a] - own[k]), int(here[b - 1] - own[k] + window), None, None))
        # One of each distinct window travels, with its neighbours of the same minimiser.
        going = starts[travels]
        least, known = _minimisers(hashes, window, frequent)[going], repeated[travels]
        runs, ends = _runs(going, least, line[going], known)
        number = line[going[runs]]
        table = np.zeros(len(runs), RUN)
        table["doc_id"], table["null"] = [i or 0 for i in map(ids.__getitem__, number)], [ids[k] is None for k in number]
        table["text_key"], table["start"] = np.array(keys)[number], going[runs] - own[number]
        table["known"] = known[runs]
        bucket = (_mixed(least[runs]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        froms, tos = first[going[runs]][order].tolist(), last[going[ends - 1] + window - 1][order].tolist()
        for a, b in zip(*(edge.tolist() for edge in _runs(np.arange(len(order)), bucket[order])), strict=True):
            strings = b"\n".join([text[x:y] for x, y in zip(froms[a:b], tos[a:b], strict=True)])
            rows.append((int(bucket[order[a]]), None, None, None, None, pack(strings), pack(table[order[a:b]].tobytes())))
        types = [*[pa.int64()] * 5, pa.binary(), pa.binary()]
        names = [c.split()[0] for c in MOVED.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _places(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "start", "stop"])


def _met(strings: list[bytes], tables: list[bytes], window: int) -> pa.RecordBatch:
    """Places of a bucket's windows that occur twice or more, without those known before."""
    unpack = zstandard.ZstdDecompressor().decompress
    lines = [line for s in strings for line in unpack(s).split(b"\n")]
    table = np.concatenate([np.frombuffer(unpack(t), RUN) for t in tables])
    hashes, line, *_ = word_table(lines)
    starts = _windows(hashes, line, window)
    own = np.searchsorted(line, np.arange(len(lines)))
    codes, known = _rolled(hashes, window)[starts], table["known"][line[starts]] > 0
    order = np.argsort(codes)
    heads = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
    sizes = np.diff(np.r_[heads, len(order)])
    repeated = np.zeros(len(starts), bool)
    repeated[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(known[order], heads), sizes)
    here = starts[repeated & ~known]
    runs, ends = _runs(here, line[here])
    found = line[here[runs]]
    offset = table["start"][found] - own[found]
    return _places([(None if row["null"] else int(row["doc_id"]), int(row["text_key"]), a, b) for row, a, b in zip(
        table[found], (here[runs] + offset).tolist(), (here[ends - 1] + offset + window).tolist(), strict=True)])


def _counted(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Compare the windows of each bucket; rows come sorted by bucket."""
    current, strings, tables = None, [], []
    for batch in batches:
        known = batch.filter(batch.column("words").is_null())
        if known.num_rows:
            yield known.select(["doc_id", "text_key", "start", "stop"])
        for bucket, words, runs in zip(*(batch.column(c) for c in ("bucket", "words", "runs")), strict=True):
            if not words.is_valid:
                continue
            if bucket.as_py() != current and strings:
                yield _met(strings, tables, window)
                strings, tables = [], []
            current = bucket.as_py()
            strings.append(words.as_py())
            tables.append(runs.as_py())
    if strings:
        yield _met(strings, tables, window)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the words in its places."""
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            words = (text.as_py() or b"").split()
            left, at = [], 0
            for place in sorted((places.as_py() or []), key=lambda p: p["start"]):
                left += words[at:place["start"]]
                at = max(at, place["stop"])
            left += words[at:]
            totals.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept_text"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes if it lies in a window of ``window`` words that also starts anywhere else, in the same row or
    another; windows are those of the input. kept_text is UTF-8, its words joined by single spaces. A null text
    has no words. Rows that share doc_id and text repeat each other and so lose the same words. Other columns
    are not read. Windows are compared by 64-bit hashes within their bucket.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("binary").alias("text"))
    seen = texts.mapInArrow(lambda b: _frequencies(b, window), "mark long, strings long, words long")
    counts = reliable_checkpoint(seen.groupBy("mark").agg(F.sum("strings").alias("strings"), F.sum("words").alias("words")))
    total = counts.where("mark is null").first()
    strings, words = (total["strings"], total["words"]) if total else (0, 0)
    often = counts.where(F.col("mark").isNotNull() & (F.col("strings") * 2 * FREQUENT > strings)).select("mark").collect()
    frequent = np.sort(np.array([r["mark"] for r in often], np.int64).astype(np.uint64))
    buckets = words // BUCKET_WORDS + 16
    moved = texts.mapInArrow(lambda b: _moved(b, window, frequent, buckets), MOVED)
    places = moved.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda b: _counted(b, window), "doc_id long, text_key long, start long, stop long")
    of_row = places.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key")).agg(
        F.collect_list(F.struct("start", "stop")).alias("places"))
    joined = texts.join(of_row, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key")), "left")
    return joined.select("doc_id", "text", "places").mapInArrow(
        _without, "doc_id long, n_words long, n_removed long, kept_text binary")
