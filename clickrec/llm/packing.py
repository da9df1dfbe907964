"""Packing documents into fixed-length token sequences along a space-filling curve.

Each document becomes a point: hashed word vectors projected on a few axes. Documents sorted by their
place on the Hilbert curve through those points have similar neighbours, and neighbours share sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.tokens import definition, memory

LENGTH = 1024
END_ID = 0
AXES = 4
AXIS_BITS = 8
# Rows handed back to Spark at a time.
ROWS = 2000


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whose coordinates have ``bits`` bits."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for k in range(axes):
            set_ = (x[k] >> bit & 1).astype(bool)
            swap = np.where(set_, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[k] ^= swap
    for k in range(1, axes):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for k in range(axes):
            index = index << 1 | (x[k] >> bit & 1)
    return index


def document_point(text: bytes) -> list[int]:
    """AXES coordinates of AXIS_BITS bits: each word adds +1 or -1 on every axis, by bits of its CRC."""
    words = text.split()
    if not words:
        return [1 << (AXIS_BITS - 1)] * AXES
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    sums = np.array([2 * np.count_nonzero(hashes & np.uint32(1 << 7 * k)) - len(words) for k in range(AXES)])
    # The sums spread like the root of the length; tanh deals them over the whole axis.
    return ((np.tanh(sums / np.sqrt(len(words)) / 1.5) + 1) * ((1 << AXIS_BITS) - 1) / 2).astype(int).tolist()


def _with_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        points = np.array([document_point(t.as_py() or b"") for t in texts]).reshape(-1, AXES)
        place = pa.array(hilbert_index(points, AXIS_BITS))
        yield pa.record_batch([batch.column("doc_id"), batch.column("text"), place], ["doc_id", "text", "place"])


def cut_points(start: int, count: int, length: int) -> list[int]:
    """Where a document of ``count`` ids that starts at stream position ``start`` is cut into pieces."""
    return [0, *range(length - start % length, count, length), count]


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _tail_sizes(rest: int) -> list[int]:
    """The last ids of a task as sequences of falling powers of two, which need no padding."""
    return [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the task's documents, laid end to end; a sequence's rows come out once it is full."""
    encode, end = memory(tokenizer).ids, np.array([end_id], "<u4").tobytes()
    first = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []
    waiting: list[tuple] = []  # pieces of the sequence that isn't full yet: doc_id, start, ids, doc_tokens
    position = 0

    def table(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE.types, strict=True)], schema=PIECE)

    def placed(pieces, sequence):
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids) // 4, ids, total, first + sequence, offset))
            offset += len(ids) // 4

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = encode(text.as_py() or "") + end
            cuts = cut_points(position, total := len(ids) // 4, length)
            for a, b in zip(cuts, cuts[1:]):
                waiting.append((doc_id, a, ids[4 * a:4 * b], total))
                position += b - a
                if position % length == 0:
                    placed(waiting, position // length - 1)
                    waiting = []
            if len(rows) >= ROWS:
                yield table(rows)
                rows.clear()
    sequence = position // length
    for size in _tail_sizes(position % length):
        part, room = [], size
        while room:
            doc_id, start, ids, total = waiting.pop(0)
            part.append((doc_id, start, ids[:4 * room], total))
            if len(ids) > 4 * room:
                waiting.insert(0, (doc_id, start + room, ids[4 * room:], total))
            room -= len(part[-1][2]) // 4
        placed(part, sequence)
        sequence += 1
    if rows:
        yield table(rows)


def pack(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``length`` token ids.

    Returns doc_id, start (ids of the document before the piece), length, ids (little-endian unsigned
    32-bit), doc_tokens (with the end id), sequence_id and offset. Each id of each row of ``docs`` lies in
    exactly one piece. A null text is empty and leaves its end id alone; rows that share a doc_id are
    packed one by one; other columns are not read. Only a task's last ids form shorter sequences, of
    lengths that are powers of two.

    Documents are range-sorted by place on the curve, then by doc_id, so many copies at one place still
    spread over tasks. They are tokenized after the sort: one pass, and no ids are shuffled.
    """
    tokenizer = definition(tokenizer_path)
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _with_place, "doc_id long, text string, place long")
    ordered = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", F.xxhash64("text"))
    return ordered.select("doc_id", "text").mapInArrow(
        lambda batches: _packed(batches, tokenizer, length, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
