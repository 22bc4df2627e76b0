"""Embedding whitening by spectral divide-and-conquer.

Whitening turns vectors so that their components are uncorrelated and have
variance one.  The covariance is summed over all vectors where they lie; only
that matrix, as large as a vector's dimension squared, reaches the driver.  Its
eigenvectors are found by division:

* the polar factor of the covariance less a shift has the eigenvalues 1 and -1,
  for those above and below the shift (computed by dynamically weighted Halley
  iterations, which need only QR factorisations);
* half of factor plus identity therefore projects on the upper invariant
  subspace, and the rest of an orthogonal basis spans the lower one;
* each subspace is divided again until it has one dimension, the upper one
  first, so that subspaces below the wanted components are never divided.

The few components are then broadcast, and every vector is whitened in place.

Vectors are read in fixed point, so their sums are exact and results do not
depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000      # fixed point: floor(SCALE * entry) + OFFSET
LARGEST = 2.0 ** 40                # entries beyond this do not fit
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: the same eigenvectors, and each eigenvalue's sign."""
    x, low, n = a / np.linalg.norm(a), EPS / 8, len(a)
    for _ in range(12):
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(n))))[0]
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        if 1 - low < 4 * EPS:
            break
    return x


def _divided(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the upper invariant subspace, and their number.

    None if all eigenvalues are equal to rounding.
    """
    n, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * n * EPS * np.linalg.norm(a):
        return None
    rng = np.random.default_rng(n)
    for step in (0.0, 0.21, -0.21, 0.43, -0.43, 0.09, -0.09):     # another shift if one hits an eigenvalue
        sign = polar_factor(a - (middle + step * spread) * np.eye(n))
        upper = (sign + np.eye(n)) / 2
        rank = int(round(np.trace(upper)))
        if 0 < rank < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            basis = np.linalg.qr(upper @ rng.standard_normal((n, rank)))[0]
            return np.linalg.qr(upper @ basis, mode="complete")[0], rank
    return None


def top_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    found: list[np.ndarray] = []
    waiting = [np.eye(len(a))]                       # the subspace with the greatest eigenvalues last
    while waiting and sum(f.shape[1] for f in found) < wanted:
        space = waiting.pop()
        inner = space.T @ a @ space
        split = _divided((inner + inner.T) / 2) if space.shape[1] > 1 else None
        if split is None:
            found.append(space)
        else:
            basis, rank = split
            waiting += [space @ basis[:, rank:], space @ basis[:, :rank]]
    vectors = np.linalg.qr(np.hstack(found))[0]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


def _fixed(batch: pa.RecordBatch, dimension: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and fixed-point vectors of a batch's usable rows, for each dimension or the given one."""
    column = batch.column("vector")
    lengths = np.diff(column.offsets.to_numpy())
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)      # nulls turn to NaN
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    starts = np.cumsum(np.where(usable, lengths, 0)) - np.where(usable, lengths, 0)
    for size in np.unique(lengths[usable]) if dimension is None else [dimension]:
        rows = np.flatnonzero(usable & (lengths == size))
        if size and len(rows):
            block = entries[starts[rows][:, None] + np.arange(size)]
            good = (np.abs(block) < LARGEST).all(axis=1)
            yield rows[good], np.floor(SCALE * block[good]).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame, partial, schema: str = "dimension int, i int, j int, total double") -> DataFrame:
    """Sums of the matrices that ``partial`` makes of each batch, added up within each task first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, matrix in partial(batch):
                held[size] = held[size] + matrix if size in held else matrix
        for size, matrix in held.items():
            i, j = np.indices(matrix.shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"dimension": np.full(len(i), size, np.int32), "i": i, "j": j,
                                              "total": matrix.ravel()})
    kind = schema.rsplit(" ", 1)[1]
    return vectors.mapInArrow(add, schema).groupBy("dimension", "i", "j").agg(F.sum("total").cast(kind).alias("total"))


def _matrix(sums: DataFrame, out: np.ndarray) -> np.ndarray:
    cells = sums.select("i", "j", "total").toArrow()
    i, j, total = (column.to_numpy() for column in cells.columns)
    out[i, j] = total
    return out


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""
    n: int                     # vectors it was fitted on
    sums: np.ndarray           # their sum in each dimension, in fixed point
    values: np.ndarray         # variance along each component, falling
    components: np.ndarray     # unit vectors, as columns
    explained: np.ndarray      # each component's share of all variance

    def apply(self, fixed: np.ndarray) -> np.ndarray:
        base = self.sums // self.n                                      # whole numbers first: no digits are lost
        centred = (fixed - base) - (self.sums - base * self.n) / self.n
        return centred @ self.components / np.sqrt(self.values)


def _with_id(vectors: DataFrame, vector: str, *keep: str) -> DataFrame:
    return vectors.select(*keep, F.col(vector).cast("array<double>").alias("vector"))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fits the whitening on every usable vector; None if there is none.

    Left out are null and empty vectors, those with a null or non-finite entry
    or one beyond 2**40, and those of another dimension than most (the larger
    one in a tie).  Directions without variance are no components.
    """
    rows = _with_id(vectors, vector)

    def totals(batch):
        for _, fixed in _fixed(batch):
            yield fixed.shape[1], np.concatenate(([len(fixed)], fixed.sum(axis=0)))[None, :]
    sums = stored(_sums(rows, totals, "dimension int, i int, j int, total long"), "whitening-sums")
    dimension = sums.where("j = 0 and total > 0").agg(F.max(F.struct("total", "dimension"))).first()[0]
    if dimension is None:
        return None
    n, size = dimension
    total = _matrix(sums.where(F.col("dimension") == size), np.zeros((1, size + 1), np.int64))[0, 1:]
    base = total // n

    def products(batch):
        for _, fixed in _fixed(batch, size):
            centred = (fixed - base).astype(np.float64)
            yield size, centred.T @ centred
    rest = (total - base * n) / n                       # the mean less its whole part, so nothing cancels below
    covariance = _matrix(_sums(rows, products), np.zeros((size, size))) / n - np.outer(rest, rest)
    trace = np.trace(covariance)
    if trace <= 0:
        return Whitening(n, total, np.zeros(0), np.zeros((size, 0)), np.zeros(0))
    values, directions = top_components(covariance, min(components, size))
    real = values > size * EPS * trace
    return Whitening(n, total, values[real], directions[:, real], values[real] / trace)


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
    size, k = len(model.sums), len(model.values)

    def products(batch):
        for _, fixed in _fixed(batch, size):
            white = model.apply(fixed)
            yield size, white.T @ white
    return float(np.abs(_matrix(_sums(_with_id(vectors, vector), products), np.zeros((k, k))) / model.n - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: ``key, component, deviation, whitened``.

    ``deviation`` is the exact squared distance to the mean, times ``n`` squared
    (null where a long cannot hold it).  Repeated rows are returned one by one.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    kind = vectors.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.values)
        for batch in batches:
            for at, fixed in _fixed(batch, len(model.sums)):
                apart = model.n * fixed - model.sums
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
                deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                again = np.repeat(np.arange(len(at)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at[again])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                     deviation.take(pa.array(again)), pa.array(model.apply(fixed).ravel())],
                    names=[key, "component", "deviation", "whitened"])
    return _with_id(vectors, vector, key).mapInArrow(rows, f"`{key}` {kind}, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table along its first components, with how much each explains and how exact it is.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``.  A table without a usable vector, or without variance,
    gives no rows.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    explained = F.get(F.lit(model.explained.tolist() or [0.0]), F.col("component") - 1)
    error = identity_error(vectors, model) if len(model.values) else 0.0
    return whiten(vectors, model).select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                                         explained.alias("explained"), F.lit(error).alias("identity_error"))
