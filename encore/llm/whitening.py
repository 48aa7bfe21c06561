"""Whitens embeddings: leading principal components by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are coded as whole numbers, so duplicates fold and sums are exact. With
X the centred distinct vectors as rows, each Lanczos step makes one pass over
them: every task computes its part of the product Xv, makes it orthogonal to the
step before, and returns its share of the product of X transposed with it. The
driver keeps only vectors as long as an embedding, orthogonalises both sides
fully and decomposes the small bidiagonal matrix.

The long left vectors are never stored. Each is X times a short coefficient
vector, so tasks compute their entries anew and a lost executor loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import settled
from encore.session import run_dir
from encore.sources.tables import read_table

LEVELS = 256
COMPONENTS = 4
PRECISION = np.finfo(float).eps
# Deviations below this share of the largest cannot be told from rounding.
NO_VARIATION = 1e-8


@dataclass
class Whitening:
    """The fitted model: ``n`` distinct vectors with ``sums`` per dimension, and the leading components."""

    n: int
    sums: np.ndarray
    # One unit vector per row, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def code_vectors(vectors: DataFrame, levels: int = LEVELS) -> DataFrame:
    """vec_id and ``x``, the entries as whole numbers of 1/``levels``, for vectors whose entries are all finite."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    coded = F.transform("embedding", lambda c: F.floor(c.cast("double") * levels))
    return vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", coded.alias("x"))


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``part``, which maps some rows to an array of fixed length."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(as_matrix(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"at": np.arange(len(total)), "value": total})

    sums = rows.select("x").mapInArrow(parts, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    # As many rows as the array is long.
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


def _orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        q = np.array(basis)
        v = v - q.T @ (q @ v)
    return v


def leading_directions(
    rows: DataFrame, mean: np.ndarray, wanted: int, rng: np.random.Generator, apart_from: list[np.ndarray], scale: float = 0.0
):
    """(singular values, right vectors) of the centred rows, largest first, and whether these are all there are.

    Only directions orthogonal to ``apart_from`` are searched, which must be
    right singular vectors themselves. ``scale`` is the largest value known.
    """
    room = len(mean) - len(apart_from)
    v = _orthogonal(rng.normal(size=len(mean)), apart_from)
    right = [v / np.linalg.norm(v)]
    # Per left vector u: coefficients c with u = Xc, and the product of X transposed with u.
    left, products = np.zeros((0, len(mean))), np.zeros((0, len(mean)))
    alpha, beta = [], []
    while True:
        v, before = right[-1], beta[-1] if beta else 0.0
        towards = v - before * left[-1] if len(left) else v

        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ towards
            return np.concatenate([[u @ u], left @ (x.T @ u), x.T @ u])

        found = summed(rows, part)
        size, overlap, back = found[0], found[1 : 1 + len(left)], found[1 + len(left) :]
        size = np.sqrt(max(0.0, size - overlap @ overlap))
        scale = max(scale, size)
        exhausted = size <= NO_VARIATION * scale
        if not exhausted:
            left = np.vstack([left, (towards - overlap @ left) / size])
            products = np.vstack([products, (back - overlap @ products) / size])
            alpha.append(size)
            rest = _orthogonal(products[-1] - size * v, apart_from + right)
            beta.append(np.linalg.norm(rest))
        if not alpha:
            return np.zeros(0), np.zeros((0, len(mean))), True
        # When the rows do not reach v, the last beta is still part of the matrix.
        small = np.zeros((len(alpha), len(right)))
        np.fill_diagonal(small, alpha)
        np.fill_diagonal(small[:, 1:], beta)
        turned, values, mixed = np.linalg.svd(small)
        top = slice(0, min(wanted, len(values)))
        ended = exhausted or len(right) == room or beta[-1] <= NO_VARIATION * scale
        # What is left of each triple; far below rounding, so that close values come apart too.
        settled_down = len(alpha) >= wanted and (beta[-1] * np.abs(turned[-1, top]) <= 1e-3 * PRECISION * scale).all()
        if ended or settled_down:
            return values[top], mixed[top] @ np.array(right), len(right) == room
        right.append(rest / beta[-1])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading ``components`` of the distinct ``x`` in ``vectors(x array<long>)``, each counted once.

    Fewer are found where the vectors span fewer dimensions; None without any
    vector. All vectors must have the same length.
    """
    rows = settled(vectors.select("x").distinct(), run_dir(vectors.sparkSession, "whitening"), "distinct").persist()
    try:
        sums = summed(rows, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
        if not len(sums):
            return None
        n, sums = int(sums[0]), sums[1:]
        mean = sums / n
        total = summed(rows, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()
        rng = np.random.default_rng(12)
        values, directions, complete = leading_directions(rows, mean, components, rng, [])
        # One start finds equal values only once, so the rest is searched until it holds nothing larger.
        while not complete and len(values):
            more, others, complete = leading_directions(rows, mean, components, rng, list(directions), values[0])
            if not len(more) or (len(values) >= components and more[0] <= values[components - 1]):
                break
            order = np.argsort(-np.concatenate([values, more]), kind="stable")[: max(components, len(values))]
            values, directions = np.concatenate([values, more])[order], np.vstack([directions, others])[order]
        kept = values[:components] > NO_VARIATION * max(values, default=0.0)
        values, directions = values[:components][kept], directions[:components][kept]
        model = Whitening(n, sums, directions, values**2 / n, values**2 / total if total else values)

        def moments(x: np.ndarray) -> np.ndarray:
            w = model.project(x)
            return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

        if len(values):
            found = summed(rows, moments) / n
            centre, square = found[: len(values)], found[len(values) :].reshape(len(values), -1)
            model.identity_error = float(np.abs(square - np.outer(centre, centre) - np.eye(len(values))).max())
        return model
    finally:
        rows.unpersist()


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums over dimensions of ``(n * x - sums) ** 2``; None beyond 64 bits."""
    largest = n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0))
    if largest**2 * x.shape[1] < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [d if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS, levels: int = LEVELS) -> DataFrame:
    """One row per vector of ``vectors(vec_id, embedding)`` and component: its whitened coordinate.

    A vector is left out if it is null, empty or holds a null or non-finite
    entry; the others must have one length. ``n`` is the number of distinct
    vectors, ``deviation`` the exact squared distance from their mean times
    ``n`` squared (null beyond 64 bits), ``explained`` the component's share of
    the variance, and ``identity_error`` how far the whitened covariance is from
    the identity. Vectors that do not vary have no component and give no row.
    """
    coded = code_vectors(vectors, levels)
    model = fit_whitening(coded, components)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * k, model.n),
                    "deviation": pa.array(deviations(x, model.n, model.sums), pa.int64()).take(
                        pa.array(np.repeat(np.arange(len(x)), k))
                    ),
                    "whitened": model.project(x).ravel(),
                    "explained": np.tile(model.explained, len(x)),
                    "identity_error": np.full(len(x) * k, model.identity_error),
                }
            )

    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    return coded.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of the embeddings table along the leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
