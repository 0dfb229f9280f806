"""Whitening of embeddings on the leading eigenvectors of their covariance.

Spark adds up the covariance over all vectors.  Its leading eigenvectors come
from FEAST contour integration: solves with the complex shifted matrix, at
quadrature points on a circle around an interval, project a random basis onto
the eigenvectors in that interval, and Rayleigh-Ritz extracts them.  Inertia
counts choose the interval and verify that none in it is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainbook.operators.ranking import checkpoint_reliably

SCALE, SHIFT = 1024, 100_000
QUADRATURE_POINTS = 8
# Sums travel in rows of so many entries.
WIDTH = 64


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    rest, beside = matrix.copy(), []
    diagonal = [rest[0, 0]]
    while len(rest) > 1:
        column, rest = rest[1:, 0], rest[1:, 1:].copy()
        beside.append(-np.copysign(np.linalg.norm(column), column[0]))
        mirror = column.copy()
        mirror[0] -= beside[-1]
        if mirror.any():
            mirror /= np.linalg.norm(mirror)
            moved = rest @ mirror
            moved -= (mirror @ moved) * mirror
            rest -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        diagonal.append(rest[0, 0])
    return np.array(diagonal), np.array(beside)


def count_above(reduced: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``.

    Elimination keeps the signs of the shifted matrix's eigenvalues (Sylvester's
    law of inertia), so the positive pivots are counted.
    """
    diagonal, beside = reduced
    positive, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - shift - square / pivot or np.finfo(float).tiny
        positive += pivot > 0
    return positive


def eigenpairs_in(
    matrix: np.ndarray, wanted: int, low: float, high: float, rounds: int = 60
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` eigenvalues that a symmetric matrix has in ``(low, high]``, falling, and their unit vectors as columns."""
    size, norm = len(matrix), float(np.linalg.norm(matrix))
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * wanted + 8)))
    for _ in range(rounds):
        # The circle's lower half mirrors the upper one, so the real part stands for both.
        projected = sum(
            (w / 2 * radius * turn * np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, basis)).real
            for w, turn in zip(weights, turns)
        )
        span, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(span.T @ matrix @ span)
        basis = span @ mix
        inside = (values > low) & (values <= high)
        errors = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if inside.sum() == wanted and np.all(errors <= 1e-14 * norm * size**0.5):
            return values[inside][::-1], basis[:, inside][:, ::-1]
    raise RuntimeError(f"found {inside.sum()} of {wanted} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that are zero within rounding don't count.
    """
    norm, reduced = float(np.linalg.norm(matrix)), tridiagonal(matrix)
    low, high = len(matrix) * np.finfo(float).eps * norm, 1.01 * norm
    if not norm or not count_above(reduced, low):
        return np.empty(0), np.empty((len(matrix), 0))
    # Narrow down to the gap below the last one wanted; equal eigenvalues stay together.
    top = high
    while count_above(reduced, low) > count and top - low > 1e-9 * norm:
        # An odd fraction: a cut should not fall on a round eigenvalue.
        cut = low + 0.4871 * (top - low)
        low, top = (cut, top) if count_above(reduced, cut) >= count else (low, cut)
    values, vectors = [], []
    while high > low:
        # The next interval reaches down from just above the largest eigenvalue left, by a factor of ten at most.
        left = count_above(reduced, high)
        while count_above(reduced, cut := low + 0.5129 * (high - low)) == left and high - low > 1e-12 * norm:
            high = cut
        bottom = max(low, high / 10)
        found, axes = eigenpairs_in(matrix, count_above(reduced, bottom) - left, bottom, high)
        values.append(found)
        vectors.append(axes)
        high = bottom
    return np.concatenate(values)[:count], np.hstack(vectors)[:, :count]


@dataclass(frozen=True)
class Whitening:
    """Fitted means and components; ``sums`` are of whole numbers, ``vectors`` has a component per column."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``rows * x - sums``, exact."""
        return self.rows * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors, a component per column."""
        return self.deviations(x) / self.rows @ self.vectors / np.sqrt(self.values)


def whole_numbers(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, x)`` for each length of vector in ``column``, or for ``size`` alone.

    Each entry ``c`` becomes ``floor(1024 * c) + 100000``.  Vectors that are null,
    empty or hold an entry that is null or not finite are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        finite = np.isfinite(entries).all(axis=1)
        yield rows[finite], np.floor(SCALE * entries[finite]).astype(np.int64) + SHIFT


def _added_up(vectors: DataFrame, partial: Callable[[Iterator[pa.Array]], dict[int, np.ndarray]], kind: str) -> DataFrame:
    """Sums over all tasks of the arrays that ``partial`` gives by row number, in parts of ``WIDTH`` entries."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            {"row": int(row), "part": at // WIDTH, "sums": np.pad(values[at : at + WIDTH], (0, max(0, at + WIDTH - len(values))))}
            for row, values in partial(batch.column(0) for batch in batches).items()
            for at in range(0, len(values), WIDTH)
        ]
        kinds = pa.schema([("row", pa.int64()), ("part", pa.int64()), ("sums", pa.list_(pa.int64() if kind == "long" else pa.float64()))])
        yield pa.RecordBatch.from_pylist(rows, kinds)

    partials = vectors.mapInArrow(parts, f"row long, part long, sums array<{kind}>")
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)])
    return partials.groupBy("row", "part").agg(sums.alias("sums"))


def _matrix(sums: DataFrame, size: int) -> np.ndarray:
    """The square matrix whose rows are added up in ``sums``; its size depends on the vectors' length alone."""
    out = np.zeros((size, -(-size // WIDTH) * WIDTH))
    for row in sums.collect():
        out[row["row"], row["part"] * WIDTH : (row["part"] + 1) * WIDTH] = row["sums"]
    return out[:, :size]


def _products(vectors: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all vectors of the outer products of ``centred``, which has ``width`` columns."""

    def partial(columns: Iterator[pa.Array]) -> dict[int, np.ndarray]:
        total = np.zeros((width, width))
        for column in columns:
            for _, x in whole_numbers(column, size):
                c = centred(x)
                total += c.T @ c
        return dict(enumerate(total))

    return _matrix(_added_up(vectors, partial, "double"), width)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Means, eigenvalues and components over all vectors of the commonest length (the longer one on a tie).

    ``None`` if no vector is left.  Only sums reach the driver: one vector, and one
    square matrix as wide as a vector is long.
    """
    column = vectors.select(vector)

    def totals(columns: Iterator[pa.Array]) -> dict[int, np.ndarray]:
        by_length: dict[int, np.ndarray] = {}
        for entries in columns:
            for _, x in whole_numbers(entries):
                by_length[x.shape[1]] = by_length.get(x.shape[1], 0) + np.append(len(x), x.sum(axis=0))
        return by_length

    sums = checkpoint_reliably(_added_up(column, totals, "long"))
    commonest = sums.where("part = 0 and sums[0] > 0").orderBy(F.desc(F.col("sums")[0]), F.desc("row")).first()
    if commonest is None:
        return None
    size = commonest["row"]
    total = np.concatenate([r["sums"] for r in sums.where(F.col("row") == size).orderBy("part").collect()]).astype(np.int64)
    rows, means = int(total[0]), total[1 : size + 1]
    covariance = _products(column, size, lambda x: (rows * x - means) / rows, size) / rows
    values, axes = leading_eigenpairs(covariance, min(components, size))
    return Whitening(rows, means, values, axes, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Largest entry by which the covariance of all whitened vectors differs from the identity."""
    width = len(model.values)
    covariance = _products(vectors.select(vector), len(model.sums), model.project, width) / model.rows
    return float(np.abs(covariance - np.eye(width)).max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and the ``whitened`` coordinates of every vector that the model can take.

    ``deviation`` is the sum of squares of ``rows * x - sums``, exact, and null where
    a long can't hold it.  Vectors that are null, of another length, or hold an
    entry that is null or not finite are left out; repeated rows all stay.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in whole_numbers(batch.column(1), len(model.sums)):
                apart = model.deviations(x)
                # Whole numbers wrap around, so a sum that fits is exact whatever its parts were.
                exact = (apart * apart).sum(axis=1)
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(exact, pa.int64(), mask=~fits),
                        pa.array(list(model.project(x)), pa.list_(pa.float64())),
                    ],
                    names=["key", "deviation", "whitened"],
                )

    given = vectors.select(F.col(key).alias("key"), vector)
    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(apply, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key)
