"""Whitening of embeddings by spectrum slicing.

Spark sums the covariance of the distinct vectors; only that matrix, whose size depends on the dimensions alone, reaches
the driver. There its leading eigenvalues are found one by one. A shifted covariance factorised as L D L^T has as many
positive entries in D as there are eigenvalues above the shift. Such counts slice the spectrum until an interval holds
one eigenvalue. Rayleigh quotient iteration then converges to it cubically, and two more counts certify its number. The
counts use the covariance in tridiagonal form, where the factorisation is stable without pivoting and costs one pass.

Entries are put on a grid of ``1 / scale`` first. All sums over rows are sums of whole numbers then and do not depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstrail.llm.common import staged

_LARGEST = 2.0**31


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal form of a symmetric matrix, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
            below = a[k + 1 :, k] - 2 * v * (v @ a[k + 1 :, k])
            a[k + 1 :, k] = a[k, k + 1 :] = below
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive entries of D in the L D L^T form of the shifted matrix."""
    diagonal, beside = form
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0)) + np.finfo(float).tiny
    squares, above, d = [0.0, *(beside**2).tolist()], 0, 1.0
    for x, square in zip(diagonal.tolist(), squares):
        d = x - shift - square / d
        if abs(d) < tiny:
            d = -tiny
        above += d > 0
    return above


def _refine(matrix: np.ndarray, shift: float, earlier: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector near ``shift``, orthogonal to the rows of ``earlier``."""
    x = np.random.default_rng(seed).standard_normal(len(matrix))
    size, eye = np.abs(matrix).max(), np.eye(len(matrix))
    value = shift
    for step in range(50):
        x -= earlier.T @ (earlier @ x)
        x /= np.linalg.norm(x)
        if step > 1:  # the first steps keep the shift, so that the vector turns to the eigenvalue next to it
            value = x @ matrix @ x
            if np.abs(matrix @ x - value * x).max() <= 8 * np.finfo(float).eps * size * len(matrix) ** 0.5:
                break
        try:
            x = np.linalg.solve(matrix - value * eye, x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (value + np.finfo(float).eps * size) * eye, x)
    return value, x


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as rows; fewer where the rank is lower.

    An eigenvalue that occurs several times has that many orthogonal eigenvectors.
    """
    form = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max() if len(matrix) else 0.0
    noise = reach * np.finfo(float).eps * max(16, len(matrix))
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    for number in range(1, min(wanted, count_above(form, noise) if reach else 0) + 1):
        low, high = noise, reach * (1 + 1e-12)  # count_above(low) >= number > count_above(high)
        while high - low > noise and (count_above(form, low), count_above(form, high)) != (number, number - 1):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(form, middle) >= number else (low, middle)
        for _ in range(60):
            near = vectors[values - high < 1e-3 * reach] if len(values) else vectors
            value, vector = _refine(matrix, (low + high) / 2, near, number)
            if low - noise <= value <= high + noise:
                break
            middle = (low + high) / 2  # it went to a neighbour: start closer
            low, high = (middle, high) if count_above(form, middle) >= number else (low, middle)
        else:
            raise ArithmeticError(f"eigenvalue {number} was not found between {low} and {high}")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moments(vectors: DataFrame, n: int, centre: np.ndarray, turn: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the column ``x`` less ``centre``, turned by the matrix ``turn`` if there is one."""
    def run(batches):
        total = 0.0
        for batch in batches:
            x = _matrix(batch.column(0)) - centre
            x = x if turn is None else x @ turn
            total = total + np.vstack([x.sum(axis=0), x.T @ x])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    sums = vectors.select("x").mapInArrow(run, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col"))
    flat = np.array([total for _, total in sorted(sums.collect())]) / n
    table = flat.reshape(-1, len(centre) if turn is None else turn.shape[1])
    return table[0], table[1:] - np.outer(table[0], table[0])


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows of (vec_id, component, n, deviation, whitened, explained, identity_error), one per vector and component.

    Entries become whole numbers x = floor(scale * entry) + offset. The fit uses each distinct x once: n vectors with sums
    S per dimension. deviation is the sum of (n * x - S)^2 over the dimensions, null where it exceeds 64 bits; whitened is
    x less its mean, projected on the component and divided by the root of its eigenvalue; explained is the eigenvalue's
    share of all variance. identity_error is measured on the whitened vectors: how far their covariance is from the
    identity. Components are numbered from 1 by falling variance; those without any are left out, so equal vectors, a
    single one or an empty table give an empty result.

    Vectors that are null, empty, not finite or of an unusual length take no part. Scaled entries beyond 2^31 count as
    2^31. Repeated rows are each returned; other columns are ignored.
    """
    spark = vectors.sparkSession
    out = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
           "identity_error double")
    entries = F.col(vector_column).cast("array<double>")
    whole = F.transform("entries", lambda c: (
        F.floor(F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), c * scale))) + offset).cast("bigint"))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), entries.alias("entries")).filter(
        (F.size("entries") > 0) & F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    ).select("vec_id", whole.alias("x"))
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    usual = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], out)
    width, n = usual
    fit, rows = fit.filter(F.size("x") == width), rows.filter(F.size("x") == width)
    sums = np.array([s for _, s in sorted(
        fit.mapInArrow(_column_sums, "sums array<bigint>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect())])

    centre = np.round(sums / n)  # near enough to the mean to lose nothing, and whole
    _, covariance = _moments(fit, n, centre)
    values, axes = leading_eigenpairs(covariance, components)
    if not len(values):
        return spark.createDataFrame([], out)
    turn = axes.T / np.sqrt(values)
    error = float(np.abs(_moments(fit, n, sums / n, turn)[1] - np.eye(len(values))).max())
    explained = values / covariance.trace()

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            if not len(x):
                continue
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.repeat((apart**2).sum(axis=1), len(values)), mask=np.repeat(~fits, len(values)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), len(values)), pa.int64(), from_pandas=True),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * len(values), n)), deviation, pa.array(((x - sums / n) @ turn).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * len(values), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, out)


def _column_sums(batches):
    total = sum(_matrix(batch.column(0)).sum(axis=0) for batch in batches if len(batch))
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])
