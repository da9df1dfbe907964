"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: the k-th bits of many fingerprints lie side by side in the
words of one plane, so one exclusive-or compares many pairs at once, and carry-save counters add
up their differing bits. A block is abandoned as soon as all of its pairs are too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrec.llm.components import connected_components
from clickrec.llm.hot_keys import join_hot
from clickrec.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints of one bucket that are compared as one unit; larger buckets are cut into chunks.
CHUNK = 4096
# Pairs whose differing bits are counted in one pass over the planes.
LANES = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    count = max(1, len(tokens) - words + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends[-count:].tolist(), strict=True)),
                         np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, LANES):
        ones += _bits(hashes[at:at + LANES]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        found = np.fromiter((fingerprint(t.as_py() or b"", words) for t in texts), np.uint64, batch.num_rows)
        others = [name for name in batch.schema.names if name != "text"]
        yield pa.record_batch([*map(batch.column, others), pa.array(found.view(np.int64))], [*others, "simhash"])


def _bits(numbers: np.ndarray) -> np.ndarray:
    """One row of 64 bits per number, lowest first."""
    return np.unpackbits(numbers.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _lanes(bits: np.ndarray) -> np.ndarray:
    """The last axis of 0/1 values packed into 64-bit words, one lane per bit."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    spare = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, spare)).view(np.uint64)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes with lane i holding what lane i + by held."""
    skip, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    width = planes.shape[-1] - skip
    out[..., :width] = planes[..., skip:] >> np.uint64(bits)
    if bits:
        out[..., :width - 1] |= planes[..., skip + 1:] << np.uint64(64 - bits)
    return out


def _near_lanes(planes: np.ndarray, by: int, alive: np.ndarray, radius: int) -> np.ndarray:
    """The alive lanes i whose fingerprint differs from that of lane i + by in at most ``radius`` bits.

    Each lane's counter starts so that it overflows with the first bit beyond the radius.
    """
    depth = radius.bit_length()
    start = (1 << depth) - 1 - radius
    counters = [np.full_like(alive, -(start >> k & 1) % (1 << 64)) for k in range(depth)]
    for at in range(0, len(planes), 8):
        for carry in planes[at:at + 8] ^ _shifted(planes[at:at + 8], by):
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            alive = alive & ~carry
        if not alive.any():
            break
    return np.flatnonzero(np.unpackbits(alive.view(np.uint8), bitorder="little"))


def near_links(group: np.ndarray, prints: np.ndarray, radius: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``radius`` bits of each other in the same group.

    Rows come sorted by group. Returns each fingerprint that has a partner, with the first one of its
    cluster: at most one link a row, never all pairs. Groups of like size are compared together.
    """
    n = len(prints)
    root = np.arange(n)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    left = np.repeat(starts + sizes, sizes) - np.arange(n) - 1  # rows that follow in the group
    kinds = np.repeat(np.ceil(np.log2(sizes)).astype(np.int64), sizes)
    for kind in np.unique(kinds[kinds > 0]):
        rows = np.flatnonzero(kinds == kind)
        while len(rows):
            end = min(len(rows), max(LANES, 2 << kind))
            while left[rows[end - 1]]:  # blocks end with a group
                end -= 1
            block, rows = rows[:end], rows[end:]
            planes, follow = _lanes(_bits(prints[block]).T), left[block]
            for by in range(1, int(follow.max()) + 1):
                near = _near_lanes(planes, by, _lanes(follow >= by), radius)
                a, b = block[near], block[near + by]
                apart = root[a] != root[b]
                for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
                    i, j = top(i), top(j)
                    root[max(i, j)] = min(i, j)
                if apart.any():
                    root[block] = root[root[block]]
    while (root != root[root]).any():
        root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each bucket; rows come sorted by bucket, a bucket may span batches."""
    group, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def compare(group, prints):
        a, b = near_links(group, prints, radius)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        group = np.r_[group, batch.column("bucket").to_numpy(zero_copy_only=False)]
        prints = np.r_[prints, batch.column("simhash").to_numpy(zero_copy_only=False).view(np.uint64)]
        whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if whole:
            yield compare(group[:whole], prints[:whole])
            group, prints = group[whole:], prints[whole:]
    if len(group):
        yield compare(group, prints)


def _buckets(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once per bucket in which a partner may lie.

    The 64 bits are cut into radius + 2 blocks. Two fingerprints within the radius agree on at least
    two whole blocks, so they meet in the bucket of those two. Buckets beyond CHUNK fingerprints are
    dealt out as pairs of chunks, each pair a bucket of its own.
    """
    blocks = radius + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << cuts[k + 1]) - (1 << cuts[k])) for k in range(blocks)]
    masks = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keys = prints.select("simhash", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("simhash").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(masks)])).alias("key"))
    large = keys.groupBy("key").count().where(F.col("count") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("simhash", F.lit(1)), F.col("chunks")).cast("int")
    return (keys.join(large, "key", "left").select("simhash", "key", chunks.alias("chunks"))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("simhash", F.when(F.col("chunks") == 1, F.col("key")).otherwise(
                F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket")))


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """The long columns of ``docs`` besides text, simhash, root (one per component) and component_id."""
    others = [c for c in docs.columns if c != "text"]
    slim = docs.mapInArrow(lambda batches: _fingerprints(batches, words), ", ".join(f"{c} long" for c in [*others, "simhash"]))
    slim = reliable_checkpoint(slim.repartition("doc_id", "simhash"))
    prints = slim.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    bucketed = _buckets(prints, radius).repartition("bucket").sortWithinPartitions("bucket")
    links = bucketed.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    rooted = (prints.join(connected_components(links).withColumnRenamed("node", "simhash"), "simhash", "left")
              .withColumn("root", F.coalesce("root", "simhash")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = join_hot(rooted.select("simhash", "root"), first, "root").select("simhash", "root", "component_id")
    return join_hot(slim, classes, "simhash")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; component_id is
    the smallest doc_id reachable over links. A null or empty text has fingerprint zero and is linked
    like any other. Rows that share a doc_id each get a row; a null doc_id counts only where a
    component has no other. Other columns are not read. Only distinct fingerprints are compared, so
    copies cost nothing further.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _grouped(slim, words, radius).select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per component of near copies: the one with the smallest doc_id, nulls last.

    Rows are told apart by doc_id and text; of rows that share both, any one stays.
    """
    key = F.xxhash64("doc_id", "text")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"))
    alike = _grouped(slim, SHINGLE_WORDS, MAX_BITS).groupBy("root", "doc_id", "key").count()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "count"))
    kept = reliable_checkpoint(alike.groupBy("root").agg(first.alias("first")).select("first.key", "first.count"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    single = keyed.join(kept.where("count = 1"), "key", "left_semi").select("row.*")
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return single
    return single.union(keyed.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*"))
