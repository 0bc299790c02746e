"""Whitened embeddings: principal components of unit variance, from spectra that are updated vector by vector.

Each task keeps the eigenvalues and eigenvectors of the scatter matrix of its vectors. A new vector is a rank-one
change about the mean so far: the new eigenvalues are the roots of a secular equation. Spectra of tasks are joined the
same way, one eigenvector after another and then the difference of the means. As many small updates add up rounding
errors, a last pass over all vectors measures the covariance in the basis found and takes its eigenvectors
(Rayleigh-Ritz), which makes the components exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from featureloom.llm.components import saved

SCALE, OFFSET = 64, 1_000_000
NEGLIGIBLE = 1e-13
HALVINGS = 40
JOINED = 8  # how many spectra one task joins to one

PART = "slot long, n long, sums array<long>, scatter array<double>, basis array<double>"


@dataclass
class Spectrum:
    """Count and mean of some vectors, and their scatter matrix about it: ``basis * values @ basis.T``."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray


def rank_one(values: np.ndarray, basis: np.ndarray, change: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``basis * values @ basis.T + weight * outer(change, change)``.

    ``weight`` is positive. Directions that the change hardly meets keep their eigenpairs (deflation); of equal
    eigenvalues, all but one are turned out of its way first. The others' eigenvalues are the roots of the secular
    equation, one between each two neighbours, found by halving. The eigenvectors belong to the change for which these
    roots are exact, so they stay orthogonal.
    """
    z = basis.T @ change
    total = weight * float(z @ z)
    size = max(abs(values[-1]), total)
    if not total > NEGLIGIBLE * size:
        return values, basis
    same = np.diff(values) <= NEGLIGIBLE * size
    if same.any():
        basis = basis.copy()
        edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).astype(np.int8)))
        for first, last in edges.reshape(-1, 2):
            part = z[first : last + 1]
            length = np.linalg.norm(part)
            mirror = part.copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            if length:
                block = basis[:, first : last + 1]
                basis[:, first : last + 1] = block - np.outer(block @ mirror, 2 * mirror / (mirror @ mirror))
                z[last] = -np.copysign(length, part[-1])
                z[first:last] = 0
    met = np.abs(z) > NEGLIGIBLE * np.linalg.norm(z)
    old, pull = values[met], weight * z[met] ** 2
    apart = old[None, :] - old[:, None]
    low, high = np.zeros(len(old)), np.append(np.diff(old), pull.sum())
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = 1 + (pull / (apart - middle[:, None])).sum(1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    moved = high  # how far each eigenvalue moves up
    distance = moved[:, None] - apart  # new eigenvalue i less old eigenvalue j
    between = -apart
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.abs((distance / between).prod(0))), z[met])
    turn = exact[:, None] / -distance.T
    turn /= np.linalg.norm(turn, axis=0)
    values, basis = values.copy(), basis.copy()
    values[met] = old + moved
    basis[:, met] = basis[:, met] @ turn
    order = np.argsort(values)
    return values[order], basis[:, order]


def with_vector(spectrum: Spectrum, vector: np.ndarray) -> Spectrum:
    """The spectrum once a vector is added."""
    change, n = vector - spectrum.mean, spectrum.n + 1
    values, basis = spectrum.values, spectrum.basis
    if spectrum.n:
        values, basis = rank_one(values, basis, change, spectrum.n / n)
    return Spectrum(n, spectrum.mean + change / n, values, basis)


def joined(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both: ``b`` is added to ``a`` by successive rank-one updates."""
    values, basis, n = a.values, a.basis, a.n + b.n
    for value, vector in zip(b.values, b.basis.T, strict=True):
        if value > 0:
            values, basis = rank_one(values, basis, vector, value)
    change = b.mean - a.mean
    if change.any():
        values, basis = rank_one(values, basis, change, a.n * b.n / n)
    return Spectrum(n, a.mean + change * (b.n / n), values, basis)


def _gathered(parts: DataFrame, join: Callable[[list[dict]], dict]) -> dict:
    """Joins the tasks' rows :data:`JOINED` at a time, on the cluster, until one is left."""
    schema = parts.schema

    def some(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.Table.from_pylist([join(rows) | {"slot": rows[0]["slot"] // JOINED}], table.schema)

    parts = saved(parts)
    while parts.count() > 1:
        parts = saved(parts.groupBy(F.floor(F.col("slot") / JOINED).alias("of")).applyInArrow(some, schema))
    return parts.first().asDict()


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def _slot() -> int:
    return TaskContext.get().partitionId()


def spectrum_of(vectors: DataFrame, size: int) -> tuple[Spectrum, np.ndarray]:
    """The spectrum of the integer vectors in column ``x``, all of one size, and their exact sums."""

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size)), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch.column("x"))
            sums += x.sum(0)
            for vector in x:
                found = with_vector(found, vector)
        if found.n:
            yield pa.RecordBatch.from_pylist([_row(found, sums) | {"slot": _slot()}], arrow)

    def _row(found: Spectrum, sums: np.ndarray) -> dict:
        return {"n": found.n, "sums": sums.tolist(), "scatter": found.values.tolist(), "basis": found.basis.ravel().tolist()}

    def read(row: dict) -> Spectrum:
        values, basis = np.array(row["scatter"]), np.array(row["basis"]).reshape(size, size)
        return Spectrum(row["n"], np.array(row["sums"]) / row["n"], values, basis)

    def join(rows: list[dict]) -> dict:
        return _row(reduce(joined, map(read, rows)), np.sum([row["sums"] for row in rows], 0))

    arrow = to_arrow_schema(vectors.sparkSession.createDataFrame([], PART).schema)
    whole = _gathered(vectors.mapInArrow(spectra, PART), join)
    return read(whole), np.array(whole["sums"])


def covariance_in(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the integer vectors ``x`` along the columns of ``basis``, each vector centred first."""
    size = basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = centred(_matrix(batch.column("x")), n, sums) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"slot": pa.array([_slot()], pa.int64()), "products": pa.array([total.ravel()], pa.list_(pa.float64()))})

    def join(rows: list[dict]) -> dict:
        return {"products": np.sum([row["products"] for row in rows], 0).tolist()}

    whole = _gathered(vectors.mapInArrow(products, "slot long, products array<double>"), join)
    return np.array(whole["products"]).reshape(size, size) / n


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``: the whole part of the means is taken off exactly."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


@dataclass(frozen=True)
class Whitening:
    """Fitted components: the columns of ``components``, with falling ``variances``, both about ``sums / n``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def clean(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the scaled integer vector, of the rows with a usable ``embedding``.

    Rows with a null vector or one with null or non-finite entries are left out, empty vectors too.
    """
    entries = F.col("embedding")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return rows.where(entries.isNotNull() & (F.size(entries) > 0) & finite).select("vec_id", x.alias("x"))


def fit(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Fits up to ``most`` components to the distinct vectors ``x`` of one size; None without vectors.

    Components along which the vectors do not vary have no whitened form and are left out.
    """
    vectors = saved(vectors.select("x").distinct())
    first = vectors.first()
    if first is None:
        return None
    found, sums = spectrum_of(vectors, len(first.x))
    inner = covariance_in(vectors, found.n, sums, found.basis)
    variances, turn = np.linalg.eigh((inner + inner.T) / 2)
    order = [i for i in np.argsort(-variances)[:most] if variances[i] > NEGLIGIBLE * variances[-1]]
    components, variances = found.basis @ turn[:, order], variances[order]
    components /= np.linalg.norm(components, axis=0)
    error = 0.0
    if order:
        error = float(np.abs(covariance_in(vectors, found.n, sums, components / np.sqrt(variances)) - np.eye(len(order))).max())
    return Whitening(found.n, sums, components, variances, float(np.trace(inner)), error)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one value for each component) and ``deviation`` of each row.

    ``deviation`` is the exact sum of the squares of ``n * x - sums``, as ``decimal(38,0)``.
    """
    to_white = fitted.components / np.sqrt(fitted.variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            white = centred(x, fitted.n, fitted.sums) @ to_white
            offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            far = fitted.n * x - fitted.sums
            if len(x) and float(np.abs(far).max()) ** 2 * x.shape[1] >= 2**62:
                far = far.astype(object)  # squares beyond 64 bits
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.ListArray.from_arrays(offsets, white.ravel()),
                    pa.array((far**2).sum(1).tolist(), pa.decimal128(38, 0)),
                ],
                ["vec_id", "whitened", "deviation"],
            )

    return vectors.mapInArrow(projected, "vec_id long, whitened array<double>, deviation decimal(38,0)")


def whitened_embeddings(rows: DataFrame, most: int = 16) -> tuple[DataFrame, Whitening | None]:
    """Fits the components to all embeddings and whitens each row; columns but ``vec_id`` and ``embedding`` do not matter.

    Rows without a usable vector are left out (see :func:`clean`). Repeated rows are whitened each, but count once in
    the fit. Vectors have to share one space: of several sizes, the most frequent is taken (the larger on a tie) and
    rows of another are left out. No usable row gives no rows.
    """
    vectors = clean(rows)
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.select("vec_id", F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation")), None
    vectors = vectors.where(F.size("x") == sizes["size"])
    fitted = fit(vectors, most)
    return whiten(vectors, fitted), fitted
