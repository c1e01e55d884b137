"""Whitening embeddings with principal components found by contour integration.

Tasks reduce the distinct vectors to their covariance matrix, whose size depends on the
vectors' length alone. Its largest eigenvalues are cut into intervals with few eigenvalues
each. Integrating the shifted inverse along a circle through an interval's ends projects
random vectors onto the components inside (the FEAST method), and a Rayleigh-Ritz step takes
them apart. The signs of a shifted matrix's pivots tell how many eigenvalues lie above the
shift, so no component is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.tables import keep

#: Entries become whole numbers: so many steps to a unit, counted from an offset.
STEPS, OFFSET = 64, 1_000_000
#: Larger entries can't be summed as whole numbers and count as not finite.
_LARGEST = 2.0**40
#: Points of the half circle, and eigenvalues that one interval should hold at most.
_NODES, _PER_INTERVAL = 8, 8
_PIVOT = (1 + math.sqrt(17)) / 8


def eigenvalues_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``.

    They are as many as the positive pivots of the shifted matrix. Where a single pivot is too
    small a block of two is taken, which has one positive and one negative eigenvalue.
    """
    a = matrix - value * np.eye(len(matrix))
    above, k, n = 0, 0, len(a)

    def swap(i, j):
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while k < n:
        below = np.abs(a[k + 1 :, k])
        largest = below.max(initial=0.0)
        width = 1
        if abs(a[k, k]) < _PIVOT * largest:
            r = k + 1 + int(below.argmax())
            others = np.abs(np.delete(a[r, k:], r - k)).max()
            if abs(a[k, k]) * others < _PIVOT * largest**2:
                if abs(a[r, r]) >= _PIVOT * others:
                    swap(k, r)
                else:
                    swap(k + 1, r)
                    width = 2
        above += 1 if width == 2 else int(a[k, k] > 0)
        end = k + width
        if largest:
            a[end:, end:] -= a[end:, k:end] @ np.linalg.solve(a[k:end, k:end], a[k:end, end:])
        k = end
    return above


def _intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Ends and eigenvalue counts of intervals that hold the largest eigenvalues."""
    top = float(np.trace(matrix)) * 1.001
    floor = top * 1e-15
    waiting, found = [(floor, top, eigenvalues_above(matrix, floor), 0)], []
    while waiting and sum(n for *_, n in found) < wanted:
        low, high, above_low, above_high = waiting.pop()
        if above_low - above_high <= _PER_INTERVAL or high - low <= 1e-9 * high:
            if above_low > above_high:
                found.append((low, high, above_low - above_high))
            continue
        # Eigenvalues differ by orders of magnitude, so the middle is that of the logarithms.
        middle = math.sqrt(low * high)
        between = eigenvalues_above(matrix, middle)
        waiting += [(low, middle, above_low, between), (middle, high, between, above_high)]
    return found


def _rayleigh_ritz(matrix: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate eigenvalues and eigenvectors within the span of ``space``."""
    basis, _ = np.linalg.qr(space)
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turns


def _components_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    n, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(_NODES)
    arcs = radius * np.exp(1j * math.pi / 2 * (1 + points))
    size, exact = 2 * count + 8, 1e-14 * n * np.abs(matrix).max()
    random = np.random.default_rng(0)
    while True:
        size = min(size, n)
        space = random.standard_normal((n, size))
        for _ in range(20):
            filtered = sum(w * (arc * np.linalg.solve((centre + arc) * np.eye(n) - matrix, space)).real for arc, w in zip(arcs, weights))
            values, space = _rayleigh_ritz(matrix, filtered)
            inside = np.argsort(np.abs(values - centre))[:count]
            found = space[:, inside]
            error = np.abs(matrix @ found - found * values[inside]).max()
            if error <= exact and np.abs(values[inside] - centre).max() <= radius * (1 + 1e-9) + exact:
                return found
        if size == n:
            return found
        size *= 2


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    intervals = _intervals(matrix, wanted) if len(matrix) and np.trace(matrix) > 0 else []
    if not intervals:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Close eigenvalues may lie on both sides of an interval's end; a common step parts them.
    values, vectors = _rayleigh_ritz(matrix, np.hstack([_components_between(matrix, *i) for i in intervals]))
    order = np.argsort(-values)[:wanted]
    order = order[values[order] > 1e-14 * len(matrix) * np.trace(matrix)]
    return values[order], vectors[:, order]


def _whole_numbers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and their entries as whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy() == length)
    entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), length)
    usable = (np.abs(entries) < _LARGEST).all(axis=1)
    return rows[usable], np.floor(entries[usable] * STEPS).astype(np.int64) + OFFSET


def _distinct_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """``x``: the bytes of each distinct vector of whole numbers."""

    def convert(batches):
        for batch in batches:
            _, x = _whole_numbers(batch.column("vector"), length)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], names=["x"])

    return vectors.select("vector").mapInArrow(convert, "x binary").distinct()


def _sum_matrices(fit: DataFrame, length: int, reduce, kind: T.DataType) -> np.ndarray:
    """The sum over all tasks of the matrix that ``reduce`` makes of a block of vectors.

    Matrices are added row by row in several tasks, and only the sum reaches the driver.
    """
    schema = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("entries", T.ArrayType(kind))])

    def batch_of(rows, matrix):
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(list(matrix))], schema=pa.schema(
            [("row", pa.int32()), ("entries", pa.list_(pa.int64() if kind == T.LongType() else pa.float64()))]))

    def partial(batches):
        total = None
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(-1, length)
            if len(x):
                total = reduce(x) if total is None else total + reduce(x)
        if total is not None:
            yield batch_of(np.arange(len(total)), total)

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch.column("row").to_pylist(), batch.column("entries")):
                entries = entries.values.to_numpy()
                sums[row] = sums[row] + entries if row in sums else entries
        if sums:
            yield batch_of(list(sums), sums.values())

    rows = fit.mapInArrow(partial, schema).repartition("row").mapInArrow(add, schema).toArrow().sort_by("row")
    return np.array(rows.column("entries").to_pylist())


@dataclass(frozen=True)
class Whitening:
    """Components of a table's distinct vectors, by falling share of the variance."""

    length: int
    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    #: Largest entry by which the whitened vectors' covariance differs from the identity.
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Find the main components of the distinct ``vector`` values; None without usable ones.

    Vectors of the most common length count (the longer of equally common ones).
    """
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    length = common["length"]
    fit = keep(_distinct_vectors(vectors, length), "distinct-vectors")

    def totals(x):
        return np.vstack([x.sum(axis=0), np.full(length, len(x))])

    found = _sum_matrices(fit, length, totals, T.LongType())
    if not len(found):
        return None
    sums, n = found[0], int(found[1][0])
    mean = sums / n

    def products(x):
        return (x - mean).T @ (x - mean)

    covariance = _sum_matrices(fit, length, products, T.DoubleType()) / n
    values, axes = largest_components(covariance, components)
    whitening = Whitening(length, n, sums, float(np.trace(covariance)), values, axes, 0.0)
    if not len(values):
        return whitening

    def spread(x):
        white = whitening.apply(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    moments = _sum_matrices(fit, length, spread, T.DoubleType()) / n
    error = np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max()
    return Whitening(length, n, sums, whitening.trace, values, axes, float(error))


def whiten(embeddings: DataFrame, components: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per row and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``,
    ``explained``, ``identity_error``.

    Vectors are fitted and projected as whole numbers of 1/64, each distinct one counting once
    in the fit; ``n`` is their number. ``whitened`` has variance 1 over them in every
    component, ``explained`` is the component's share of the variance, and ``deviation`` the
    exact sum of (n*x - S)**2 over the vector, with S the sums over the fit. Components are
    numbered by falling variance; there are fewer than asked for where the vectors are shorter
    or span less. Rows whose vector is null, has a null or non-finite entry or another length
    than most are dropped. Repeated rows each give theirs. Other columns are ignored. Equal or
    no vectors have no component and give no rows.
    """
    read = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    fitted = fit_whitening(read, components)
    schema = T.StructType([read.schema["vec_id"], T.StructField("deviation", T.LongType()), T.StructField("white", T.ArrayType(T.DoubleType()))])
    count = len(fitted.values) if fitted else 0

    def project(batches):
        for batch in batches:
            rows, x = _whole_numbers(batch.column("vector"), fitted.length)
            deviation = ((fitted.n * x - fitted.sums) ** 2).sum(axis=1)
            white = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * count, pa.int32()), pa.array(fitted.apply(x).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), pa.array(deviation), white], names=schema.names)

    if not count:
        projected = read.limit(0).select("vec_id", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("white"))
        shares, n, error = [0.0], 0, 0.0
    else:
        projected = read.mapInArrow(project, schema)
        shares, n, error = (fitted.values / fitted.trace).tolist(), fitted.n, fitted.identity_error
    return (
        projected.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.element_at(F.array(*map(F.lit, shares)), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
