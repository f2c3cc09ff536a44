"""Whiten embeddings: turn them to their principal components and scale each to variance 1.

The components are eigenvectors of the covariance matrix, which is never built. A Jacobi-Davidson search
keeps a small subspace on the Spark driver, whose size depends on the number of dimensions only. To widen
it, correction equations for all unfinished components are solved roughly by a few MINRES steps side by
side, and every step is one distributed product of the centred vectors with as many directions. Components
are locked once their residual has reached the precision of doubles.

Embeddings are read as whole numbers, so that sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.llm.vectors import finite_vectors
from logrollup.llm.working import settled

#: An embedding's entry c counts as the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Residual, as a part of the largest eigenvalue, at which a component is final.
PRECISION = 256 * np.finfo(float).eps
#: Directions that the subspace holds per component before it shrinks to the best ones.
DIRECTIONS_PER_COMPONENT = 8
CORRECTION_STEPS = 3


def corrections(product: Callable, values: np.ndarray, found: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Directions t, orthogonal to found, with (V - value) t close to -residual, one per column.

    A few steps of MINRES for each column; product applies V to all columns at once.
    """

    def outside(w: np.ndarray) -> np.ndarray:
        return w - found @ (found.T @ w)

    def unit(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = np.linalg.norm(w, axis=0)
        return w / np.where(length > 0, length, 1), length

    new, left = unit(outside(-residuals))
    old = answer = step = step_before = np.zeros_like(new)
    cos = cos_before = np.ones(len(values))
    sin = sin_before = beta = np.zeros(len(values))
    for _ in range(steps):
        image = outside(product(new) - values * new)
        alpha = (new * image).sum(0)
        following, beta_next = unit(image - alpha * new - beta * old)
        # Givens rotations of the next column of the tridiagonal matrix
        diagonal = cos * alpha - cos_before * sin * beta
        above, far_above = sin * alpha + cos_before * cos * beta, sin_before * beta
        pivot = np.hypot(diagonal, beta_next)
        pivot = np.where(pivot > 0, pivot, 1)
        cos_before, sin_before, cos, sin = cos, sin, diagonal / pivot, beta_next / pivot
        step_before, step = step, (new - above * step - far_above * step_before) / pivot
        answer = answer + cos * left * step
        left = -sin * left
        old, new, beta = new, following, beta_next
    return outside(answer)


def leading_eigenvectors(product: Callable, dimension: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The count largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix without negative ones.

    product applies the matrix to the columns of an array. Each eigenvector's largest entry is positive.
    """
    most = min(dimension, DIRECTIONS_PER_COMPONENT * count)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((dimension, min(dimension, 2 * count))))[0]
    images = product(basis)
    while True:
        projected = basis.T @ images
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images[:, :count] - basis[:, :count] * values[:count]
        unfinished = np.flatnonzero(np.linalg.norm(residuals, axis=0) > PRECISION * values[0])
        if not len(unfinished) or basis.shape[1] == dimension:
            vectors = basis[:, :count]
            return values[:count], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(count)])
        if basis.shape[1] + len(unfinished) > most:
            basis, images = basis[:, : 2 * count], images[:, : 2 * count]
        unfinished = unfinished[: dimension - basis.shape[1]]
        wider = corrections(product, values[unfinished], basis[:, :count], residuals[:, unfinished], CORRECTION_STEPS)
        wider = wider / np.linalg.norm(wider, axis=0)
        for _ in range(3):
            wider = np.linalg.qr(wider - basis @ (basis.T @ wider))[0]
        basis, images = np.hstack((basis, wider)), np.hstack((images, product(wider)))


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: as Python integers where 64 bits are too few."""
        if self.n * int(np.abs(x).max(initial=0)) >= 2**62:
            x = x.astype(object)
        return x * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x).astype(float) / self.n


def _squares(deviations: np.ndarray) -> np.ndarray:
    """Exact sum of squares of each row."""
    if int(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] >= 2**63:
        deviations = deviations.astype(object)
    return (deviations * deviations).sum(1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one row, which later passes read without taking it apart."""
    for batch in batches:
        if len(batch):
            x = batch["x"].flatten().to_numpy().tobytes()
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["vec_id"])
            yield pa.RecordBatch.from_arrays([ids, pa.array([x], pa.binary())], ["ids", "x"])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, x in zip(batch["ids"], batch["x"], strict=True):
            yield ids.values, np.frombuffer(x.as_buffer(), np.int64).reshape(len(ids), -1)


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of part(vectors) over all blocks, added up in the tasks first; the sum alone reaches the driver."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            own = part(x)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = blocks.select("ids", "x").mapInArrow(added, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Per vector and principal component: the whitened coordinate, and how well the components fit.

    vectors needs vec_id and embedding (array of numbers); other columns are ignored. Vectors that are null or
    empty or hold null or non-finite entries are left out, as are those of another length than most
    vectors have (of equally frequent lengths the longest counts). Repeated rows count, and are returned, each time.

    Columns: vec_id; component from 1, by falling variance; n, the number of vectors; deviation, the exact sum over dimensions of
    (n * x - sum)^2 as a decimal; whitened; explained, the component's share of the variance; and identity_error,
    the largest entry by which the covariance of the result departs from the identity. Components without
    variance are left out, so equal vectors yield no rows.
    """
    spark = vectors.sparkSession
    given, dimension, n = finite_vectors(vectors)
    names = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], names)
    blocks = given.select("vec_id", F.transform("embedding", lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))
    blocks = settled(blocks.mapInArrow(_packed, "ids array<long>, x binary"))

    centre = Centre(n, _total(blocks, lambda x: x.sum(0), "long"))
    variance = _total(blocks, lambda x: np.square(centre.centred(x)).sum(keepdims=True), "double")[0] / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centre.centred(x)
            return x.T @ (x @ directions)

        return _total(blocks, part, "double").reshape(directions.shape) / n

    if not variance:
        return spark.createDataFrame([], names)
    values, axes = leading_eigenvectors(product, dimension, min(components, dimension))
    real = values > PRECISION * dimension * values[0]
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)

    def squared(x: np.ndarray) -> np.ndarray:
        z = centre.centred(x) @ scaled
        return np.vstack((z.T @ z, z.sum(0)))

    moments = _total(blocks, squared, "double").reshape(-1, len(values)) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for ids, x in _matrices(batches):
            away = centre.deviations(x)
            squares = pa.array(_squares(away).tolist(), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [ids.take(each), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(x) * k, n), squares.take(each)]
            columns += [(centre.centred(x) @ scaled).ravel(), np.tile(values / variance, len(x)), np.full(len(x) * k, error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in names.split(", ")])

    return blocks.mapInArrow(result, names)
