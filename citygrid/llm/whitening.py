"""Whiten embeddings along their principal components, found by spectral divide and conquer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.session import materialize

# Entries are counted in steps of 1/256, so that equal vectors and sums do not depend on rounding.
SCALE = 256
COMPONENTS = 4
EPS = np.finfo(float).eps
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix by QR-based dynamically weighted Halley steps.

    For a symmetric matrix it has the same eigenvectors and the signs of the eigenvalues. ``low``
    bounds the smallest singular value from below and sets the weights; the steps bring any
    condition number that doubles can express to one in about six rounds.
    """
    x, low, size = a / np.linalg.norm(a), EPS / 10, len(a)
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(size)]))[0]
        after = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        low = min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
        settled = np.linalg.norm(after - x) <= np.cbrt(EPS) * np.sqrt(size) and 1 - low < 1e-12
        x = after
        if settled:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if all
    eigenvalues are equal but for rounding."""
    size = len(a)
    middle = np.trace(a) / size
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    if size == 1 or spread <= 4 * EPS * abs(middle) * size:
        return None
    start = np.random.default_rng(size).normal(size=(size, size))
    for step in range(50):
        # The mean lies between the eigenvalues. If it hits one, which has no sign, move a little.
        shift = middle + spread * 0.01 * ((step + 1) // 2) * (-1) ** step
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = np.linalg.qr(projector @ start[:, :above])[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    raise ArithmeticError("no shift separates the eigenvalues")


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each split keeps the subspace of the larger eigenvalues on top; the lower one is only opened
    when components are still missing. Eigenvalues that are zero but for rounding are left out.
    """
    size = len(covariance)
    waiting, found = [np.eye(size)], []
    while waiting and len(found) < count:
        basis = waiting.pop()
        block = basis.T @ covariance @ basis
        parts = _split((block + block.T) / 2)
        if parts:
            waiting += [basis @ parts[1], basis @ parts[0]]
        else:
            found += list(basis.T)
    vectors = np.array(found).reshape(-1, size).T
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > size * EPS * np.trace(covariance)]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    sizes = pc.unique(pc.list_value_length(column))
    if len(sizes) > 1:
        raise ValueError("embeddings must all have the same number of entries")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(fitted: DataFrame, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``product`` over all vectors; each task adds up its own before Spark does."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + product(_matrix(batch["x"]))
        sums = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums, pa.float64())], ["place", "value"])

    rows = fitted.select("x").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project embeddings on their principal components, scaled to unit variance.

    Vectors that are null or hold null or non-finite entries are dropped; the others are counted
    in steps of 1/``SCALE``. The model is fitted on every distinct vector once, so that copies do
    not bend it. Returns per vector and component (numbered from one by falling variance)
    ``vec_id, component``; ``n``, the number of distinct vectors; ``deviation``, the exact sum of
    squares of n times the vector's distance from the mean; ``whitened``, its place on the
    component; ``explained``, the component's share of the variance; and ``identity_error``, how far
    the covariance of the whitened vectors is from the identity. There are fewer components than
    asked for if the vectors vary in fewer directions, and no rows if they do not vary at all.
    Vectors of unequal length are an error, as are sums of entries beyond a long.

    Only sums of the size of the covariance reach Spark's driver, which holds it as one matrix.
    """
    spark = vectors.sparkSession
    counted = vectors.filter(usable(F.col(vector))).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE)).alias("x"))
    fitted = materialize(counted.select("x").distinct())
    sums = [row[1:] for row in sorted(fitted.select(F.posexplode("x").alias("place", "v")).groupBy("place")
                                      .agg(F.count("*"), F.sum("v")).collect())]
    if not sums:
        return spark.createDataFrame([], WHITENED)
    n, total = sums[0][0], np.array([s for _, s in sums], np.int64)
    mean = total / n

    def squares(rows: np.ndarray) -> np.ndarray:
        return (rows - mean).T @ (rows - mean)

    covariance = _total(fitted, squares).reshape(len(mean), -1) / n
    values, directions = leading_components(covariance, components)
    scaled, explained = directions / np.sqrt(values), values / max(np.trace(covariance), EPS)

    def whitened_squares(rows: np.ndarray) -> np.ndarray:
        places = (rows - mean) @ scaled  # already centred
        return places.T @ places

    found = len(values)
    error = float(np.abs(_total(fitted, whitened_squares).reshape(found, found) / n - np.eye(found)).max(initial=0))
    squared = int((total.astype(object) ** 2).sum())

    def deviations(x: np.ndarray) -> list[int]:
        largest = float(np.abs(x).max())
        if largest * max(largest, float(np.abs(total).max())) * x.shape[1] > 2.0**62:
            x = x.astype(object)  # beyond 64 bits Python's integers stay exact
        return [n * n * a - 2 * n * b + squared for a, b in zip((x * x).sum(1).tolist(), (x @ total).tolist())]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not found:
                continue
            x = _matrix(batch["x"])
            size = len(x)
            each = pa.array(np.repeat(np.arange(size), found))
            yield pa.record_batch([
                batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, found + 1), size), pa.int32()),
                pa.array(np.full(size * found, n)), pa.array(deviations(x), pa.decimal128(38, 0)).take(each),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, size)),
                pa.array(np.full(size * found, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return counted.mapInArrow(project, WHITENED)


def run_whiten(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each embedding lie on the four directions in which embeddings vary most?

    A ``deviation`` too large for a long is null.
    """
    return (whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
