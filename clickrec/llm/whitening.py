"""Whitening of embeddings: their principal components, scaled to unit variance.

The covariance is summed by Spark over the distinct vectors. Its eigenvectors are first found in single
precision, then corrected in double precision by Ogita and Aishima's iteration, which only multiplies
matrices. Where eigenvalues lie too close together for it, a small eigenvalue problem per cluster decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.session import write_and_reload

MOST_STEPS = 20


def is_complete(vector: str) -> Column:
    """Whether the vector has entries, all of them finite numbers."""
    finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c.cast("double"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


# ---- eigenvectors ----------------------------------------------------------------------------


def _clusters(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of two or more sorted values that each lie within ``gap`` of the next one."""
    edges = np.flatnonzero(np.r_[True, np.abs(np.diff(values)) > gap, True])
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric matrix, largest first, to double precision.

    Each step measures how far the vectors are from orthonormal (``off``) and from diagonalising the matrix
    (``inner``), and removes both errors to first order, so the number of right digits doubles.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() or 1.0
    unit = matrix / scale
    vectors = np.linalg.eigh(unit.astype(np.float32))[1].astype(np.float64)[:, ::-1]
    for _ in range(MOST_STEPS):
        off = np.eye(size) - vectors.T @ vectors
        inner = vectors.T @ unit @ vectors
        inner = (inner + inner.T) / 2  # rounding must not turn one vector of a pair without the other
        values = np.diag(inner) / (1 - np.diag(off))
        gap = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(unit, 2) * np.linalg.norm(off, 2))
        if gap < 4 * size * np.finfo(float).eps:  # only rounding is left
            break
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= gap
        change = np.where(near, off / 2, (inner + values[None, :] * off) / np.where(near, 1, apart))
        vectors = vectors + vectors @ change
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for part in _clusters(values, gap):
            base = np.linalg.qr(vectors[:, part])[0]
            shifted = unit - values[part].mean() * np.eye(size)
            vectors[:, part] = base @ np.linalg.eigh(base.T @ shifted @ base)[1][:, ::-1]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(0), range(size)] < 0, -1, 1)
    return np.einsum("ij,ik,kj->j", vectors, unit, vectors) * scale, vectors


# ---- distributed sums ------------------------------------------------------------------------


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _scatter(vectors: DataFrame, centred) -> np.ndarray:
    """Sum over all rows of the outer product of ``centred(vector)`` with itself.

    Tasks return one matrix each, as rows, which Spark adds up entry by entry.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = centred(batch.column("vector"))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    entries = vectors.select("vector").mapInArrow(partial, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    rows = entries.groupBy("i", "j").agg(F.sum("x").alias("x")).groupBy("i").agg(
        F.array_sort(F.collect_list(F.struct("j", "x"))).alias("row")).orderBy("i").collect()
    return np.array([[entry["x"] for entry in row["row"]] for row in rows])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``values`` and ``vectors`` (as rows) of the largest components first."""

    count: int
    sums: list
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    # Largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float

    def project(self, column: pa.Array) -> np.ndarray:
        """The whitened form of each vector. Components without variance give NaN."""
        # Whole and fractional part of the mean are taken off one by one, as large means would cost digits.
        whole, rest = np.array([divmod(s, self.count) for s in self.sums]).T
        centred = (_matrix(column, len(self.sums)) - whole.astype(np.float64)) - rest.astype(np.float64) / self.count
        with np.errstate(invalid="ignore", divide="ignore"):
            return centred @ self.vectors.T / np.sqrt(np.where(self.values > 0, self.values, np.nan))


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit a whitening to the distinct vectors of ``vectors.vector``, all of one length, or None without any.

    ``components`` bounds the number of components kept. Repeated vectors count once, so copies don't
    pull the components towards them. Integer vectors are summed exactly.
    """
    distinct = write_and_reload(vectors.select("vector").distinct(), vectors.sparkSession, "distinct-vectors")
    first = distinct.first()
    if first is None:
        return None
    size = len(first["vector"])
    count, *sums = distinct.agg(F.count("*"), *(F.sum(F.col("vector")[k]) for k in range(size))).first()
    plain = Whitening(count, sums, np.ones(size), np.eye(size), 0.0, 0.0)
    covariance = _scatter(distinct, plain.project) / count
    values, axes = refined_eigenvectors(covariance)
    values = np.where(values > values.max() * size * np.finfo(float).eps, values, 0.0)
    kept = Whitening(count, sums, values[:components], axes.T[:components], float(np.trace(covariance)), 0.0)
    varied = Whitening(count, sums, kept.values[kept.values > 0], kept.vectors[kept.values > 0], kept.total_variance, 0.0)
    if not len(varied.values):
        return kept
    error = np.abs(_scatter(distinct, varied.project) / count - np.eye(len(varied.values))).max()
    return Whitening(count, sums, kept.values, kept.vectors, kept.total_variance, float(error))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` (with a column ``vector``) and the column whitened: one number per component.

    A component without variance has null there. Rows are mapped one by one, without a shuffle; copies and
    rows with null in other columns are treated like any other.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.project(batch.column("vector"))
            flat = pa.array(found.ravel(), from_pandas=True)
            ends = pa.array(np.arange(0, len(flat) + 1, found.shape[1]), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, flat)], [*batch.schema.names, "whitened"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(project, f"{fields}, whitened array<double>")
