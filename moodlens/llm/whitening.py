"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never gathered and never multiplied into a matrix of all
dimensions.  Each step multiplies them by one vector, ``u = Xv``, and the result by
their transpose, ``X'u``, in one pass over the stored rows.  Both sequences of
vectors are kept orthogonal to all earlier ones, which turns X into a small
bidiagonal matrix.  Its singular vectors and values give the principal components
and the deviations along them.

A vector u has an entry per row, so it is held as the coefficients c of ``u = Xc``;
with ``X'u`` at hand, products of two such vectors need no further pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.plans.common import materialize

#: Lengths and deviations below this share of the greatest count as zero.
ZERO = 1e-7


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one a row."""
    return batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)


def _moments(vectors: DataFrame) -> tuple[int, list[int], list[int]]:
    """Number of vectors and, by dimension, exact sums and sums of squares."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch)
                yield pa.RecordBatch.from_pydict({
                    "at": np.arange(x.shape[1]), "n": np.full(x.shape[1], len(x)), "total": x.sum(0), "squares": (x * x).sum(0)
                })

    parts = vectors.mapInArrow(add, "at long, n long, total long, squares long")
    sums = parts.groupBy("at").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("at").collect()
    return (sums[0][1] if sums else 0), [r[2] for r in sums], [r[3] for r in sums]


def _gram(vectors: DataFrame, mean: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``X'(X by)`` for the centred rows X; ``by`` has a column for each vector."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(by)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch) - mean
                total += x.T @ (x @ by)
        yield pa.RecordBatch.from_pydict({"at": np.arange(by.size), "part": total.ravel()})

    parts = vectors.mapInArrow(multiply, "at long, part double")
    sums = parts.groupBy("at").agg(F.sum("part").alias("part")).toPandas().sort_values("at")
    return sums["part"].to_numpy(float).reshape(by.shape)


def _orthogonal(vector: np.ndarray, to: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along the unit vectors ``to``; the second round removes what rounding left."""
    for _ in range(2 if to else 0):
        basis = np.array(to)
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(vectors: DataFrame, mean: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """``B, V`` with ``XV = UB`` for the centred rows X: B is upper bidiagonal, V has orthonormal rows.

    Where the sequence ends early, because it has covered all that its start can
    reach, it goes on from a new vector that is orthogonal to the earlier ones.
    """
    dims, rng = len(mean), np.random.default_rng(7)
    right, left, products = [], [], []  # v, the coefficients c of u, and X'u
    small, greatest = np.zeros((steps, steps)), 0.0
    ahead, beta = np.zeros(dims), 0.0
    for k in range(steps):
        if beta <= ZERO * greatest:
            ahead, beta = _orthogonal(rng.normal(size=dims), right), 0.0
        ahead = _orthogonal(ahead / np.linalg.norm(ahead), right)
        right.append(ahead / np.linalg.norm(ahead))
        own = right[-1] - (beta * left[-1] if beta else 0.0)
        back = _gram(vectors, mean, own[:, None])[:, 0]
        for _ in range(2):
            for c, product in zip(left, products):
                along = c @ back
                own, back = own - along * c, back - along * product
        alpha = np.sqrt(max(own @ back, 0.0))
        small[k, k] = alpha
        if k and beta:
            small[k - 1, k] = beta
        greatest = max(greatest, alpha)
        if alpha <= ZERO * greatest or not alpha:  # no row reaches along this vector
            left.append(np.zeros(dims))
            products.append(np.zeros(dims))
            ahead, beta = np.zeros(dims), 0.0
            continue
        left.append(own / alpha)
        products.append(back / alpha)
        ahead = _orthogonal(products[-1], right)
        beta = float(np.linalg.norm(ahead))
    return small, np.array(right).reshape(-1, dims)


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors with the exact ``sums`` by dimension.

    ``components`` has a unit vector a row, by falling ``variances``; ``trace`` is
    the variance of all dimensions together.  ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    def whiten(self, vector: Column) -> Column:
        """``vector`` as an array of doubles: centred, along each component, in units of its deviation."""
        mean, by = np.array(self.sums, float) / max(self.n, 1), (self.components / np.sqrt(self.variances)[:, None]).T

        @F.pandas_udf("array<double>")
        def project(vectors: pd.Series) -> pd.Series:
            return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ by) if len(vectors) else [], dtype=object)

        return project(vector)


def whole_vectors(rows: DataFrame, vector: str, scale: float) -> DataFrame:
    """``rows`` with ``x``, the components of ``vector`` as ``floor(scale * c)``.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite
    component, or are of another length than most.
    """
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    found = rows.where(sound).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))
    usual = found.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return found.where(F.size("x") == (usual["dims"] if usual else 0))


def fit(vectors: DataFrame, k: int = 4, steps: int | None = None) -> Whitening:
    """Learn the first ``k`` components of the distinct whole-number arrays in the one column of ``vectors``.

    By default there are as many steps, and so passes over the vectors, as
    dimensions, and the components are exact to rounding, equal variances
    included.  Fewer ``steps`` do for wide vectors whose first components stand
    out.  Components without variance are left out: there is none for an empty
    table or for copies of one vector.
    """
    vectors = materialize(vectors.distinct())
    n, sums, squares = _moments(vectors)
    none = np.zeros((0, len(sums)))
    spread = sum(n * q - s * s for s, q in zip(sums, squares))
    if not spread:
        return Whitening(n, sums, none, np.zeros(0), 0.0, 0.0)
    mean = np.array(sums, float) / n
    small, right = bidiagonalise(vectors, mean, min(steps or len(sums), len(sums)))
    _, values, across = np.linalg.svd(small)
    count = min(k, int((values > ZERO * values[0]).sum()))
    components, variances = across[:count] @ right, values[:count] ** 2 / n
    by = (components / np.sqrt(variances)[:, None]).T
    covariance = by.T @ _gram(vectors, mean, by) / n
    return Whitening(n, sums, components, variances, spread / n / n, float(np.abs(covariance - np.eye(count)).max()))
