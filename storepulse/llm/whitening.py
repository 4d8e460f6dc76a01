"""Whitening of embeddings: their principal components, scaled to unit variance and no correlation.

Tasks add up what the covariance needs, so only a matrix of the vectors' length
squared reaches the driver. There, a Cholesky factorisation that always takes the
dimension with most variance left turns the scatter matrix into a triangular factor,
and one-sided Jacobi rotations make the columns of that factor orthogonal. Their
squared norms are the eigenvalues, and the normalised columns the components. The
factor's condition number is the root of the matrix's, so small eigenvalues keep
their digits.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.columns import free_name, with_array, workers_import_library
from storepulse.llm.scratch import stored

#: Steps to which vector entries are rounded down, so that equal vectors are equal and sums exact.
STEPS_PER_UNIT = 256
#: Sweeps over all pairs of columns; the rotations mostly end after 6 to 10.
MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L (one column for each rank) with L L' = ``matrix``, which is symmetric without negative eigenvalues."""
    left, columns = matrix.astype(float).copy(), []
    smallest = np.finfo(float).eps * len(matrix) * max(np.diag(matrix).max(initial=0), 0)
    while len(columns) < len(matrix):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= smallest:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, largest first.

    Pairs are rotated as in a round-robin tournament: in each round every column
    meets one other, so a round is one set of array operations.
    """
    size = factor.shape[1]
    columns = np.hstack([factor, np.zeros((len(factor), size % 2))])
    seats = np.arange(columns.shape[1])
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            correlated = np.abs(xy) > np.finfo(float).eps * np.sqrt(xx * yy)
            worst = max(worst, np.max(np.abs(xy[correlated]) / np.sqrt(xx * yy)[correlated], initial=0))
            slope = (yy - xx) / np.where(correlated, 2 * xy, 1)
            tangent = np.where(correlated, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats[1:] = np.roll(seats[1:], 1)
        if worst < 1e-15 * max(size, 10):
            break
    order = np.argsort(-(columns * columns).sum(0), kind="stable")[:size]
    return columns[:, order]


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` different vectors with the sums ``total`` in each dimension."""

    n: int
    total: tuple[int, ...]
    #: A unit vector in each row, by falling variance; those without variance are left out.
    components: np.ndarray
    variances: np.ndarray
    #: Share of the whole variance that each component holds.
    explained: np.ndarray
    #: The largest entry by which the covariance of the whitened vectors, computed from them, differs from the identity.
    error: float = 0.0

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Centred, projected on the components and scaled, one row for each vector."""
        return (vectors - np.array(self.total, float) / self.n) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1 if len(flat) else 0)


def _summed(vectors: DataFrame, kind: T.DataType, add) -> np.ndarray:
    """The sum over all vectors of a matrix that ``add`` makes of many at once; tasks send one partial sum each."""
    schema = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("entries", T.ArrayType(kind))])

    def run(batches):
        whole = None
        for batch in batches:
            if batch.num_rows:
                part = add(_matrix(batch.column(0)))
                whole = part if whole is None else whole + part
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(whole)), pa.int32()), pa.array(whole.tolist())], schema.names)

    parts = workers_import_library(vectors).mapInArrow(run, schema)
    cells = parts.select("row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("entry"))
    found = {(r["row"], r["column"]): r["entry"] for r in cells.collect()}  # as many as the matrix has cells
    height, width = (max(i) + 1 for i in zip(*found, strict=True))
    return np.array([[found[i, j] for j in range(width)] for i in range(height)])


def whole_steps(rows: DataFrame, vector_col: str, steps_col: str) -> DataFrame:
    """``rows`` with their vectors in whole steps, without those that can't be used.

    Null and empty vectors, and vectors with a null, infinite or undefined entry, are
    left out. So are vectors of another length than most have (than the longest of
    these, if lengths are equally frequent).
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = rows.filter(usable & (F.size(entries) > 0)).withColumn(steps_col, F.transform(entries, lambda c: F.floor(c * STEPS_PER_UNIT).cast("long")))
    size = F.size(steps_col)
    lengths = rows.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).head(1)
    return rows.filter(size == (lengths[0]["size"] if lengths else 0))


def learn_whitening(vectors: DataFrame, *, components: int | None = None) -> Whitening | None:
    """Components of ``vectors``, one column of equally long arrays of whole numbers without repeats; None if there are none."""
    n = vectors.count()
    if not n:
        return None
    total = _summed(vectors, T.LongType(), lambda x: x.sum(0, keepdims=True))[0]
    mean = total / n

    def scatter(x):
        centred = x - mean
        return centred.T @ centred

    scattered = _summed(vectors, T.DoubleType(), scatter) / n
    columns = orthogonal_columns(pivoted_cholesky(scattered))
    variances = (columns * columns).sum(0)
    columns, kept = columns[:, :components], variances[:components]
    model = Whitening(n, tuple(map(int, total)), (columns / np.sqrt(kept)).T, kept, kept / max(np.trace(scattered), np.finfo(float).tiny))
    return replace(model, error=whitening_error(vectors, model)) if len(kept) else model


def whitening_error(vectors: DataFrame, model: Whitening) -> float:
    """``Whitening.error`` for the vectors that ``model`` was learned from."""
    mean = _summed(vectors, T.DoubleType(), lambda x: model.whitened(x).sum(0, keepdims=True))[0] / model.n

    def scatter(x):
        centred = model.whitened(x) - mean
        return centred.T @ centred

    return float(np.abs(_summed(vectors, T.DoubleType(), scatter) / model.n - np.eye(len(mean))).max())


def squared_deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """The exact sum over dimensions of (n * x - total) squared, for each row of ``x``."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(total).max(initial=0))
    kind = np.int64 if largest * largest * x.shape[1] < 2**63 else object  # Python's integers have no bound
    apart = n * x.astype(kind) - total.astype(kind)
    return (apart * apart).sum(1).tolist()


def whiten(rows: DataFrame, *, vector_col: str = "embedding", components: int | None = None, out_col: str = "whitened") -> tuple[DataFrame, Whitening | None]:
    """``rows`` that have a usable vector, with an array of their ``components`` first whitened coordinates (by default all), and the model.

    ``out_col`` holds for each row ``values`` and ``deviation``: how far the vector
    is from the mean, as the exact squared distance times the squared number of
    different vectors. See ``whole_steps`` for vectors that can't be used. Repeated
    vectors count once in the model. Components without variance don't exist, so
    there are none if all vectors are equal.
    """
    steps = free_name(rows, "steps")
    usable = whole_steps(rows, vector_col, steps)
    different = stored(usable.select(steps).distinct())
    model = learn_whitening(different, components=components)
    kind = T.StructType([T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("values", T.ArrayType(T.DoubleType()))])
    if model is None:
        return usable.drop(steps).withColumn(out_col, F.lit(None).cast(kind)), None

    def compute(vectors):
        x = _matrix(vectors)
        away = pa.array(squared_deviations(x, model.n, np.array(model.total, object)), pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([away, pa.array(model.whitened(x).tolist(), pa.list_(pa.float64()))], ["deviation", "values"])

    return with_array(usable, out_col, kind, steps, compute).drop(steps), model
