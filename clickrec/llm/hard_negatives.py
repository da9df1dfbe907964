"""Hard negatives for contrastive training: the nearest vectors of another label, but not too near.

Vectors are stored with one-bit codes: after a random rotation, the signs of the vector, then the signs of
what the code before it leaves over. With each code its alignment is stored, the length of the vector along
it. Counting differing bits gives an estimate of an inner product, and by the Cauchy-Schwarz inequality the
parts that the codes leave over bound its error. Only where that interval reaches what is still wanted is
the inner product worked out, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.llm.whitening import is_complete
from clickrec.session import new_output_path, write_and_reload

# Vectors are scored as integers, in steps of one part in so many.
STEPS = 256
CODES = 5
SEED = 42
# Anchors that are compared with all rows at a time: they go to every executor.
BLOCK = 4096
# Rows and anchors whose codes are compared at once, and pairs scored at once.
ROWS, ANCHORS, PAIRS = 1024, 128, 1 << 15
# Share of an estimate that rounding may cost.
SLACK = 1e-5


# ---- codes -----------------------------------------------------------------------------------


def rotation(dimension: int) -> np.ndarray:
    """A random rotation, from ``dimension`` to the next multiple of 64 dimensions."""
    size = -(-dimension // 64) * 64
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0][:dimension]


@dataclass
class Coded:
    """Vectors with their codes; ``rest`` is the length that the codes leave over, ``length`` the whole."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    alignments: np.ndarray
    rest: np.ndarray
    length: np.ndarray

    def __getitem__(self, rows) -> Coded:
        return Coded(*(part[rows] for part in vars(self).values()))

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch | pa.Table) -> Coded:
        """Rows of the stored table, which has the columns of ``STORED``."""
        def matrix(name: str) -> np.ndarray:
            column = batch.column(name)
            column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
            return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

        known = matrix("alignments")
        codes = matrix("codes").view(np.uint64).reshape(batch.num_rows, CODES, -1)
        return cls(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix("vector"), codes,
                   known[:, :CODES].astype(np.float32), known[:, CODES], known[:, CODES + 1])


STORED = "vec_id long, label long, vector array<long>, codes array<long>, alignments array<double>"


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, alignments) of each row; the last two alignments are the lengths left over and in all."""
    rest = vectors @ turn
    length = np.linalg.norm(rest, axis=1)
    codes, alignments = [], []
    for k in range(CODES):
        up = rest >= 0
        # Halving the length along each code halves the most that any dimension has left.
        along = np.abs(rest).max(axis=1) / 2 if k == 0 else along / 2
        rest = rest - np.where(up, along[:, None], -along[:, None])
        codes.append(np.packbits(up, axis=1, bitorder="little").view(np.int64))
        alignments.append(along)
    return np.hstack(codes), np.column_stack([*alignments, np.linalg.norm(rest, axis=1), length])


def _stored(batches: Iterator[pa.RecordBatch], turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    def lists(matrix: np.ndarray) -> pa.Array:
        ends = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel()))

    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        if batch.num_rows:
            parts = map(lists, encode(vectors.astype(np.float64), turn))
            yield pa.record_batch([*batch.columns, *parts], [*batch.schema.names, "codes", "alignments"])


def possible_pairs(anchors: Coded, rows: Coded, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) numbers of all pairs whose inner product may lie between the anchor's low and high."""
    found = [(np.empty(0, np.int64),) * 2]
    bits = rows.codes.shape[2] * 64
    for at in range(0, len(anchors.ids), ANCHORS):
        some = anchors[at:at + ANCHORS]
        estimate = np.zeros((len(some.ids), len(rows.ids)), np.float32)
        for k in range(CODES):
            along = np.zeros_like(estimate)
            for j in range(CODES):
                differing = np.bitwise_count(some.codes[:, None, j] ^ rows.codes[None, :, k]).sum(axis=2, dtype=np.int16)
                along += some.alignments[:, j, None] * (bits - 2 * differing)
            estimate += rows.alignments[:, k] * along
        error = (some.rest[:, None] * rows.length + (some.length + some.rest)[:, None] * rows.rest
                 + SLACK * some.length[:, None] * rows.length)
        near = (estimate + error >= low[at:at + ANCHORS, None]) & (estimate - error <= high[at:at + ANCHORS, None])
        a, r = np.nonzero(near)
        found.append((a + at, r))
    a, r = zip(*found, strict=True)
    return np.concatenate(a), np.concatenate(r)


def inner_products(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The integer inner product of each pair of rows."""
    cuts = range(0, len(pairs[0]), PAIRS)
    return np.concatenate([np.empty(0, np.int64), *(
        np.einsum("ij,ij->i", a[pairs[0][at:at + PAIRS]], b[pairs[1][at:at + PAIRS]]) for at in cuts)])


# ---- search ----------------------------------------------------------------------------------


@dataclass
class Best:
    """The ``size`` best rows found so far for each wish, a range of scores that belongs to an anchor.

    ``low`` and ``high`` have one row an anchor and one column a wish. low rises once a wish is full.
    """

    low: np.ndarray
    high: np.ndarray
    size: int

    def __post_init__(self):
        self.low = self.low.copy()
        self.wish = self.score = self.row = np.empty(0, np.int64)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        pair, which = np.nonzero((score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor]))
        wish = np.r_[self.wish, anchor[pair] * self.low.shape[1] + which]
        score, row = np.r_[self.score, score[pair]], np.r_[self.row, row[pair]]
        order = np.lexsort((row, -score, wish))
        wish = wish[order]
        place = np.arange(len(wish)) - np.searchsorted(wish, wish)
        kept = order[place < self.size]
        self.wish, self.score, self.row = wish[place < self.size], score[kept], row[kept]
        full = place[place < self.size] == self.size - 1
        self.low.ravel()[self.wish[full]] = self.score[full]


def _search(batches: Iterator[pa.RecordBatch], anchors: Coded, best: Best, alike: bool) -> Iterator[pa.RecordBatch]:
    """The task's best rows for each wish, among those that have the anchor's label, or don't."""
    block = 16  # small at first: as long as wishes are open, no pair can be left out
    for batch in batches:
        rows = Coded.from_arrow(batch) if batch.num_rows else None
        for label in np.unique(rows.labels) if rows else ():
            some = rows[rows.labels == label]
            who = np.flatnonzero((anchors.labels == label) == alike)
            at = 0
            while at < len(some.ids) and len(who):
                part = some[at:at + block]
                a, r = possible_pairs(anchors[who], part, best.low[who].min(axis=1), best.high[who].max(axis=1))
                if alike:  # no vector is its own partner
                    other = anchors.ids[who[a]] != part.ids[r]
                    a, r = a[other], r[other]
                best.add(who[a], inner_products(anchors.vectors[who], part.vectors, (a, r)), part.ids[r])
                at, block = at + block, min(2 * block, ROWS)
    yield pa.record_batch([pa.array(best.wish), pa.array(best.score), pa.array(best.row)], ["wish", "score", "vec_id"])


def _ranked(rows: DataFrame, anchors: Coded, low: np.ndarray, high: np.ndarray, size: int, alike: bool) -> DataFrame:
    """(wish, score, vec_id, rank): the best rows of all tasks; equal scores are ranked by vec_id."""
    found = rows.mapInArrow(lambda batches: _search(batches, anchors, Best(low, high, size), alike),
                            "wish long, score long, vec_id long")
    place = F.row_number().over(Window.partitionBy("wish").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
         most: int = 90) -> DataFrame:
    """Hard negatives for every row of ``rows`` (vec_id, embedding, label) that ``is_anchor`` picks.

    An anchor's positives are the ``positives`` rows of its label with the highest inner products. For each
    of them come the ``negatives`` best rows of other labels whose inner product is ``least`` to ``most``
    per cent of the positive's. Equal products are ranked by vec_id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without a label, or whose vector is null, empty or has an entry that is null or not finite, take no
    part. Rows that share a vec_id are taken one by one, but none is the positive of another. Vectors must
    have one length; other columns are not read. Without anchors, positives or negatives the result has no
    rows for them.

    Anchors are compared with all rows in blocks of BLOCK, in two passes over the stored codes: one for
    positives, one for negatives. Only a block's anchors and their positives reach the driver and all executors.
    """
    spark = rows.sparkSession
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")

    def steps(c: Column) -> Column:
        return F.floor(c.cast("double") * STEPS)

    usable = rows.where(F.col("label").isNotNull() & is_complete("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", steps).alias("vector"))
    first = usable.first()
    if first is None:
        return spark.createDataFrame([], schema)
    turn = rotation(len(first["vector"]))
    coded = write_and_reload(usable.mapInArrow(lambda batches: _stored(batches, turn), STORED), spark, "vector-codes")
    chosen = coded.where(is_anchor)
    blocks = write_and_reload(chosen.repartition(-(-chosen.count() // BLOCK) or 1), spark, "anchors").inputFiles()
    target = new_output_path(spark, "hard-negatives")
    for number, file in enumerate(sorted(blocks)):
        table = spark.read.schema(STORED).parquet(file).toArrow()
        if table.num_rows:
            found = _block_negatives(coded, Coded.from_arrow(table), positives, negatives, least, most)
            found.write.parquet(f"{target}/block={number}")
    if not chosen.take(1):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/*")


def _block_negatives(coded: DataFrame, anchors: Coded, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    far = np.iinfo(np.int64).max // 2
    every = np.full((len(anchors.ids), 1), far)
    near = _ranked(coded, anchors, -every, every, positives, alike=True).collect()
    # Wishes without a positive keep an empty range.
    low, high = (np.full((len(anchors.ids), positives), x) for x in (far, -far))
    known = []
    for row in near:
        at = row["wish"], row["rank"] - 1
        low[at], high[at] = -(-least * row["score"] // 100), most * row["score"] // 100
        known.append((row["wish"] * positives + row["rank"] - 1, int(anchors.ids[row["wish"]]), row["vec_id"], row["score"]))
    wishes = coded.sparkSession.createDataFrame(known, "wish long, anchor_id long, positive_id long, positive_score long")
    found = _ranked(coded, anchors, low, high, negatives, alike=False)
    # At most BLOCK times ``positives`` wishes.
    return found.join(F.broadcast(wishes), "wish").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
