"""Whiten embeddings: uncorrelated components of equal variance, strongest first.

Spark sums up the covariance of all vectors. That matrix has one row for each dimension, however many vectors
there are, and is taken apart at once: a pivoted Cholesky factor, whose columns are then turned against each
other until they are orthogonal. Their squared lengths are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plandelta.session import materialise

STEPS, OFFSET = 64, 1_000_000  # an entry c becomes the whole number floor(64 c) + 1,000,000
LARGEST = float(1 << 50)  # entries of this size count as not finite
BIG_TOTAL = "decimal(38,0)"


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A lower trapezoidal factor L and an order of rows with ``matrix[order][:, order] = L L'``.

    The largest remaining diagonal entry comes next; L has a column for each that is above rounding errors.
    """
    size = len(matrix)
    left, factor, order = matrix.diagonal().copy(), np.zeros((size, size)), []
    least = size * np.finfo(float).eps * left.max(initial=0)
    while len(order) < size:
        at = int(np.argmax(np.where(np.isin(np.arange(size), order), -1, left)))
        if left[at] <= least or at in order:
            break
        k = len(order)
        column = (matrix[:, at] - factor[:, :k] @ factor[at, :k]) / np.sqrt(left[at])
        column[order] = 0
        factor[:, k], left = column, left - column ** 2
        order.append(at)
    rows = np.array(order + [i for i in range(size) if i not in order], int)
    return factor[rows][:, :len(order)], rows


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi)."""
    w, n = factor.copy(), factor.shape[1]
    ring = [*range(n), *([-1] if n % 2 else [])]
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(ring) - 1):
            pairs = [(a, b) for a, b in zip(ring[:len(ring) // 2], reversed(ring)) if min(a, b) >= 0]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            p, q = np.array(pairs, int).reshape(-1, 2).T
            x, y = w[:, p], w[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            angle = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(float).tiny))
            largest = max(largest, angle.max(initial=0))
            turn = angle > 1e-16
            half = (yy - xx) / np.where(turn, 2 * xy, 1)
            t = np.where(turn, np.where(half >= 0, 1, -1) / (np.abs(half) + np.sqrt(1 + half * half)), 0)
            c = 1 / np.sqrt(1 + t * t)
            w[:, p], w[:, q] = c * (x - t * y), c * (y + t * x)
        if largest < 1e-15:
            break
    return w


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding errors, falling, and their unit vectors as columns."""
    factor, order = pivoted_cholesky(matrix)
    turned = orthogonal_columns(factor)
    lengths = np.sqrt((turned ** 2).sum(0))
    by_size = np.argsort(-lengths, kind="stable")
    vectors = np.empty_like(turned)
    vectors[order] = turned / lengths
    return lengths[by_size] ** 2, vectors[:, by_size]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def scatter(vectors: DataFrame, column: str, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Sum over all rows of the products of their entries, less the centre ``whole + rest``, as a square matrix."""
    size = len(whole)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column(0), size) - whole - rest
            total += x.T @ x
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i * size + j), pa.array(total[i, j])], ["at", "total"])

    out = np.zeros((size, size))
    for at, total in vectors.select(column).mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total")).collect():
        out[at // size, at % size] = out[at % size, at // size] = total
    return out


def _is_number(c: Column) -> Column:
    return F.coalesce(F.abs(c) < LARGEST, F.lit(False))


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """Up to ``components`` rows for each vector: ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Entries are rounded down to 64ths first. ``deviation`` is n^2 times the squared distance from the mean, exact
    (null if a long can't hold it). ``identity_error`` says how far the covariance of the result is from the identity.
    Vectors that are null or empty, hold a null, a number that is not finite or one of 2^50 and more, and those of
    another length than most are left out. Components without variance are too: equal vectors, or a single one, give no
    rows. Repeated rows count each.
    """
    known = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    known = known.where((F.size("v") > 0) & F.forall("v", _is_number))
    steps = F.transform("v", lambda c: (F.floor(c * STEPS) + OFFSET).cast("long"))
    known = known.select("id", steps.alias("x"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            for size in np.unique(lengths).tolist():
                x = _matrix(batch.column(0).filter(pa.array(lengths == size)), size)
                n, total = sums.get(size, (0, np.zeros(size, object)))
                # halves of a number, so that no sum overflows
                sums[size] = n + len(x), total + (x >> 31).sum(0).astype(object) * (1 << 31) + (x & (1 << 31) - 1).sum(0)
        for size, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([size] * size), pa.array(range(size)), pa.array([n] * size),
                                              pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], ["size", "at", "n", "total"])

    sums = (known.select("x").mapInArrow(totals, f"size long, at long, n long, total {BIG_TOTAL}").groupBy("size", "at")
            .agg(F.sum("n").alias("n"), F.sum("total").cast(BIG_TOTAL).alias("total")))
    best = sums.where("at = 0").orderBy(F.desc("n"), F.desc("size")).limit(1)
    rows = sorted(sums.join(F.broadcast(best.select("size")), "size").collect(), key=lambda r: r.at)
    size, n = len(rows), rows[0].n if rows else 1
    whole = np.array([int(r.total) // n for r in rows], np.int64)
    over = [int(r.total) % n for r in rows]
    rest = np.array([o / n for o in over])
    known = known.where(F.size("x") == size)
    covariance = scatter(known, "x", whole, rest) / n
    values, vectors = eigen(covariance)
    values, vectors = values[:components], vectors[:, :components]
    scale, squares = vectors / np.sqrt(values), sum(o * o for o in over)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size) - whole
            exact = x if np.abs(x).max(initial=0) < 1 << 24 else x.astype(object)
            remainders = np.array(over, np.int64 if n < 1 << 24 and exact is x else object)
            parts = zip((exact * exact).sum(1).tolist(), (exact * remainders).sum(1).tolist())
            deviation = [n * n * a - 2 * n * b + squares for a, b in parts]
            white = (x - rest) @ scale
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], ["id", "deviation", "w"])

    id_type = known.schema["id"].dataType.simpleString()
    white = materialise(known.mapInArrow(project, f"id {id_type}, deviation long, w array<double>"), "whitened")
    error = 0.0
    if len(values):
        means = np.array(white.agg(*[F.avg(F.col("w")[i]) for i in range(len(values))]).first(), float)
        error = float(np.abs(scatter(white, "w", means, np.zeros(len(means))) / n - np.eye(len(means))).max())
    shares = F.array(*[F.lit(float(v / covariance.trace())) for v in values]) if len(values) else F.array().cast("array<double>")
    long = white.select("id", "deviation", F.posexplode("w").alias("at", "whitened"))
    return long.select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings_job(spark, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
