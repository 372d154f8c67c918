"""Whitening: decorrelated vector components of variance one.

Spark sums the covariance in whole numbers. Its eigenvectors come from contour
integrals: solving the shifted covariance along a circle in the complex plane
projects onto the eigenvalues inside it. Sturm counts say how many eigenvalues
each interval holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.top_k import as_matrix, whole_components
from kpiwatch.session import cut_lineage

AT_ONCE = 8
POINTS = 8
NEGLIGIBLE = 1e-10
EXACT = float(1 << 62)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = mirror @ mirror
        if size:
            a[i + 1:] -= np.outer(mirror, 2 / size * (mirror @ a[i + 1:]))
            a[:, i + 1:] -= np.outer(2 / size * (a[:, i + 1:] @ mirror), mirror)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each point: the positive pivots after shifting by it."""
    diagonal, squares = form
    pivot = diagonal[0] - points
    found = (pivot > 0).astype(int)
    for entry, square in zip(diagonal[1:], squares):
        pivot = entry - points - square / np.where(pivot == 0, np.finfo(float).tiny ** 0.5, pivot)
        found += pivot > 0
    return found


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds and their unit eigenvectors."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=0).max()
    good = 16 * np.finfo(float).eps * scale * size ** 0.5
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    circle = radius * np.exp(0.5j * np.pi * (1 - nodes))
    rng = np.random.default_rng(0)
    width = count + max(AT_ONCE, count // 2)
    while True:
        width = min(size, width)
        basis, last = rng.standard_normal((size, width)), np.inf
        for _ in range(40):
            basis = sum(weight * np.real(point * np.linalg.solve(
                (centre + point) * np.eye(size) - matrix, basis)) for point, weight in zip(circle, weights))
            basis = np.linalg.qr(basis)[0]
            values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turn
            inside = (values > low) & (values <= high)
            error = np.abs(matrix @ basis - basis * values)[:, inside].max(initial=0)
            # Stop when rounding is all that is left.
            if inside.sum() == count and (error <= good or error <= 1e3 * good and error >= last):
                return values[inside], basis[:, inside]
            last = error
        if width == size:
            raise ArithmeticError(f"no convergence between {low} and {high}")
        width *= 2


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest eigenvalues, falling, and their unit eigenvectors, leaving out negligible ones."""
    size, top = len(matrix), np.abs(matrix).sum(axis=0).max(initial=0)
    if not top:
        return np.zeros(0), np.zeros((size, 0))
    form = tridiagonal(matrix)
    waiting, found, vectors = [(NEGLIGIBLE * top, top * (1 + 1e-9))], 0, []
    while waiting and found < most:
        low, high = waiting.pop()
        count = int(-np.diff(count_above(form, np.array([low, high])))[0])
        if not count:
            continue
        if count > AT_ONCE:
            # Cut near the middle, where no eigenvalue is close by.
            cuts = low + (high - low) * np.array([.5, .45, .55, .4, .6, .35, .65, .3, .7])
            near = 1e-9 * top
            free = count_above(form, cuts - near) == count_above(form, cuts + near)
            if free.any() and high - low > 100 * near:
                cut = cuts[free][0]
                waiting += [(low, cut), (cut, high)]
                continue
        vectors.append(eigenpairs_between(matrix, low, high, count)[1])
        found += count
    if not vectors:
        return np.zeros(0), np.zeros((size, 0))
    # One more projection makes vectors of neighbouring intervals orthogonal.
    basis = np.linalg.qr(np.hstack(vectors))[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:most], (basis @ turn)[:, ::-1][:, :most]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors (cell -1) and the sum of every component."""
    total, rows = 0, 0
    for batch in batches:
        matrix = as_matrix(pa.chunked_array([batch.column("vector")]))
        total, rows = total + matrix.sum(axis=0), rows + len(matrix)
    if rows:
        yield _cells(np.concatenate(([rows], total)), -1)


def _cells(values: np.ndarray, first: int = 0) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(first, first + len(values))), pa.array(values)],
                                      ["cell", "value"])


def _products(centre: np.ndarray, turn: np.ndarray | None = None, shift: np.ndarray | float = 0.0):
    """Sums of the products of all components, taken after subtracting ``centre``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = (as_matrix(pa.chunked_array([batch.column("vector")])) - centre).astype(float)
            rows = rows if turn is None else (rows - shift) @ turn
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield _cells(total.ravel())

    return multiply


def _total(vectors: DataFrame, function, kind: str) -> np.ndarray:
    """The cells of all tasks added up; their number depends on the vectors' length alone."""
    cells = (vectors.mapInArrow(function, f"cell long, value {kind}").groupBy("cell")
             .agg(F.sum("value").alias("value")).toArrow().sort_by("cell"))
    return cells.column("value").to_numpy()


def _deviation(rows: np.ndarray, count: int, rest: np.ndarray) -> pa.Array:
    """Sum over the components of ``(count * row - rest) ** 2``, exact at any size."""
    kind = pa.decimal128(38, 0)
    largest = count * float(np.abs(rows).max(initial=0)) + float(np.abs(rest).max(initial=0))
    if largest ** 2 * max(1, rows.shape[1]) < EXACT:
        return pa.array(((count * rows - rest) ** 2).sum(axis=1)).cast(kind)
    exact = ((count * rows.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(int(x)) for x in exact], kind)


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
           vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row and component.

    Vector components count as ``floor(scale * x)``. The covariance is that of the
    ``n`` distinct vectors, so repeated rows do not weigh more. Components are its
    eigenvectors by falling eigenvalue, from 1. ``whitened`` is the row's distance from the
    mean along one, divided by that eigenvalue's root. ``deviation`` is the squared distance from
    the mean times ``n * n``, exact. ``explained`` is the eigenvalue's share of the
    whole variance. ``identity_error`` measures how far the covariance of the results
    is from the identity.

    Rows with a null vector, or a null or non-finite component, are left out; a shorter
    vector counts as one that ends in zeros. Components without variance are left out, so equal
    vectors, a single one or an empty table give no rows. Null and repeated ids are kept
    as they are, and other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"),
                          whole_components(F.col(vector_col), scale).alias("vector")
                          ).where("vector IS NOT NULL")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", _padded(F.col("vector"), width))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"{id_col} {kind}, component int, n long, deviation decimal(38, 0), whitened double, "
              "explained double, identity_error double")
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    distinct = cut_lineage(rows.select("vector").distinct(), "distinct-vectors")
    count, *total = _total(distinct, _sums, "long").tolist()
    # Whole numbers near the mean keep every product exact.
    centre = np.array([x // count for x in total])
    rest = np.array([x % count for x in total])
    covariance = _total(distinct, _products(centre), "double").reshape(width, width) / count
    covariance -= np.outer(rest / count, rest / count)
    values, axes = leading_eigenpairs(covariance, components)
    turn, found = axes / np.sqrt(values), len(values)
    explained = values / np.trace(covariance) if found else values
    error = 0.0
    if found:
        spread = _total(distinct, _products(centre, turn, rest / count), "double").reshape(found, found)
        error = float(np.abs(spread / count - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(pa.chunked_array([batch.column("vector")])) - centre
            row = pa.array(np.repeat(np.arange(len(matrix)), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(matrix))),
                 pa.array(np.full(len(row), count)), _deviation(matrix, count, rest).take(row),
                 pa.array(((matrix - rest / count) @ turn).ravel()),
                 pa.array(np.tile(explained, len(matrix))), pa.array(np.full(len(row), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def _padded(vector: Column, width: int) -> Column:
    return F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
