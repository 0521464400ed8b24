"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors it has
read and brings them up to date by rank-one updates: the new eigenvalues are the roots
of a secular equation, from which directions that do not change are left out beforehand
(deflation). Tasks' spectra are combined by the same updates. At last all vectors are
projected on the eigenvectors found, and the small eigenproblem of the projections'
scatter (Rayleigh-Ritz) removes what rounding has left over.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
FAN_IN = 16
BLOCK = 4096
LARGEST = float(1 << 40)
PART = "length int, n long, sums binary, matrix binary"
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Floor(scale * c) + offset for every component; null if a component is null, not finite or as large as LARGEST."""
    wide = vector.cast("array<double>")
    sound = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) < LARGEST))
    return F.when(sound, F.transform(wide, lambda c: F.floor(c * scale) + F.lit(offset).cast("long")))


def _concentrate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> None:
    """Turns the eigenvectors of each repeated eigenvalue so that only one of them has a part in the update (in place)."""
    edges = np.flatnonzero(np.concatenate([[True], np.diff(values) > tolerance, [True]]))
    for a, b in zip(edges[:-1], edges[1:]):
        size = np.linalg.norm(z[a:b])
        if b - a > 1 and size > 0:
            mirror = z[a:b].copy()
            mirror[0] += np.copysign(size, mirror[0])
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[a], z[a + 1:b] = -np.copysign(size, z[a]), 0


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences poles[i] - root[j] for the roots of 1 + sum(weights / (poles - root)) = 0, one above each pole.

    Each root is sought as a distance from the nearer of the poles around it, which keeps
    the differences exact to the last digits even for close poles. A step replaces the sum by
    one term for each of these two poles, with the same value and slopes; where that leads
    outside the bounds known so far, it halves them.
    """
    n = len(poles)
    last = np.arange(n) == n - 1
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (upper - poles) / 2
    at = 1 + weights @ (1 / (poles[:, None] - poles[None, :] - middle[None, :]))
    left = (at >= 0) | last
    gaps = poles[:, None] - np.where(left, poles, upper)[None, :]
    low = np.where(left, 0.0, -middle)
    high = np.where(left, np.where(at >= 0, middle, upper - poles), 0.0)
    below = np.tri(n, dtype=bool).T
    one, two = np.diag(gaps), np.append(np.diag(gaps, -1), 0.0)
    root = (low + high) / 2
    for _ in range(110):
        with np.errstate(all="ignore"):
            terms = 1 / (gaps - root)
            value = 1 + weights @ terms
            slopes = weights[:, None] * terms * terms
            before = (slopes * below).sum(0)
            after = slopes.sum(0) - before
            a, b = one - root, two - root
            rest = value - a * before - b * after
            linear = (a + b) * value - a * b * (before + after)
            square = np.sqrt(np.maximum(linear * linear - 4 * a * b * value * rest, 0))
            step = np.where(linear <= 0, (linear - square) / (2 * rest), 2 * a * b * value / (linear + square))
            step = np.where(last, a + a * a * before / (value - a * before), step)
            low, high = np.where(value >= 0, low, root), np.where(value >= 0, root, high)
            moved = root + step
            moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        exact = np.abs(value) <= 8 * EPS * (1 + weights @ np.abs(terms))
        root = np.where(exact, root, moved)
        if (exact | (high - low <= 2 * EPS * np.abs(root))).all():
            break
    return gaps - root


def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of vectors * diag(values) * vectors' + x * x'."""
    z = vectors.T @ x
    scale = max(abs(values[0]), abs(values[-1]), z @ z)
    if scale == 0:
        return values, vectors
    vectors = vectors.copy()
    _concentrate(values, vectors, z, 8 * EPS * scale)
    moved = np.flatnonzero(np.abs(z) * np.sqrt(scale) > 8 * EPS * scale)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    apart = _secular_roots(poles, z[moved] ** 2)
    roots = poles - np.diag(apart)
    # The weights that have exactly these roots give eigenvectors at right angles, however close the roots are.
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(apart / between, axis=1)))
    turned = np.copysign(exact, z[moved])[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[moved], vectors[:, moved] = roots, vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sums of some vectors, and the eigenvalues and eigenvectors of their scatter around their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, np.int64), np.zeros(length), np.eye(length))

    def _add(self, n: int, sums: np.ndarray, scatter: np.ndarray) -> None:
        """Takes in `n` vectors with these sums; the rows of `scatter` have the same scatter as they have."""
        if self.n:
            apart = sums / n - self.sums / self.n
            scatter = np.concatenate([scatter, apart[None, :] * np.sqrt(self.n * n / (self.n + n))])
        for x in scatter:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, x)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        """Takes in the rows of `x`. Many rows are first condensed to as many as they have components."""
        sums = x.sum(0)
        centred = x - sums / len(x)
        self._add(len(x), sums, np.linalg.qr(centred, "r") if len(x) > x.shape[1] else centred)

    def combine(self, other: Spectrum) -> None:
        self._add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def row(self, length: int) -> tuple:
        return length, self.n, self.sums.tobytes(), np.vstack([self.values, self.vectors]).tobytes()

    @classmethod
    def of(cls, length: int, n: int, sums: bytes, matrix: bytes) -> Spectrum:
        both = np.frombuffer(matrix).reshape(length + 1, length)
        return cls(n, np.frombuffer(sums, np.int64), both[0], both[1:])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Vectors of one length each, as rows of a matrix of whole numbers, with their records."""
    for whole in batches:
        for at in range(0, len(whole), BLOCK):
            some = whole.slice(at, BLOCK)
            lengths = pa.compute.list_value_length(some["x"])
            for length in lengths.unique().to_pylist():
                part = some.filter(pa.compute.equal(lengths, length))
                yield length, part["x"].flatten().to_numpy().reshape(-1, length), part


def _parts(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                     ["length", "n", "sums", "matrix"]) if rows else pa.RecordBatch.from_arrays(
        [pa.array([], t) for t in types], ["length", "n", "sums", "matrix"])


def _combined(parts: DataFrame, tasks: int, merge: Callable[[dict, tuple], None], row: Callable) -> dict[int, tuple]:
    """Merges the tasks' partial results, FAN_IN in a task, until one for each length of vectors is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                merge(held, r)
        yield from _parts([row(length, x) for length, x in held.items()])

    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(run, PART)
    return {r.length: (r.n, bytes(r.sums), bytes(r.matrix)) for r in parts.collect()}


def _spectra(vectors: DataFrame, tasks: int) -> dict[int, Spectrum]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Spectrum] = {}
        for length, x, _ in _matrices(batches):
            held.setdefault(length, Spectrum.empty(length)).add(x)
        yield from _parts([s.row(length) for length, s in held.items()])

    def merge(held: dict, r: tuple) -> None:
        if r[0] in held:
            held[r[0]].combine(Spectrum.of(*r))
        else:
            held[r[0]] = Spectrum.of(*r)

    found = _combined(vectors.select("x").mapInArrow(run, PART), tasks, merge, lambda length, s: s.row(length))
    return {length: Spectrum.of(length, *r) for length, r in found.items()}


def _scatters(vectors: DataFrame, tasks: int, project: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors: the sum of y * y' over all vectors, y being the vector's projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for length, x, _ in _matrices(batches):
            y = project(length, x)
            held[length] = held.get(length, 0) + y.T @ y
        yield from _parts([(length, 0, b"", m.tobytes()) for length, m in held.items()])

    def merge(held: dict, r: tuple) -> None:
        held[r[0]] = held.get(r[0], 0) + np.frombuffer(r[3])

    found = _combined(vectors.select("x").mapInArrow(run, PART), tasks, merge, lambda length, m: (length, 0, b"", m.tobytes()))
    sums = {length: np.frombuffer(r[2]) for length, r in found.items()}
    return {length: m.reshape((math.isqrt(len(m)),) * 2) for length, m in sums.items()}


@dataclass
class Whitening:
    """What whitening needs to know about the vectors of one length."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # unit eigenvectors as columns, by falling eigenvalue
    values: np.ndarray      # their eigenvalues
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """Mean and leading eigenvectors of the covariance of all vectors (x array<long>), for each length of vectors."""
    tasks = vectors.rdd.getNumPartitions()
    models = {}
    for length, s in _spectra(vectors, tasks).items():
        basis = np.linalg.qr(s.vectors[:, ::-1])[0]
        models[length] = Whitening(s.n, s.sums, basis, np.ones(length), 0.0)
    found = _scatters(vectors, tasks, lambda length, x: models[length].apply(x)) if models else {}
    for length, scatter in found.items():
        m = models[length]
        values, turned = np.linalg.eigh(scatter / m.n)
        m.trace = float(np.trace(scatter)) / m.n
        lead = [i for i in range(length - 1, -1, -1) if values[i] > 64 * length * EPS * m.trace][:components]
        m.values, m.components = values[lead], m.components @ turned[:, lead]
    return models


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """Whitens vectors of whole numbers (vec_id, x array<long>) by the leading components of their covariance.

    Returns one row per vector and component: vec_id, component (from 1, by falling
    variance), n (vectors the covariance is over), deviation (sum over the dimensions of
    (n * x - sums)^2, exact; null beyond the range of long), whitened (the centred vector
    along the component, in standard deviations), explained (the component's share of the
    variance) and identity_error (largest absolute entry of the covariance of all
    `whitened` minus the identity).

    Rows with a null or empty x are left out. Vectors of different lengths are whitened
    among those of their own length. Repeated rows count and are returned as often as they
    occur. Components along which the vectors do not vary are left out, so equal vectors
    give no rows, and neither does an empty table. The dimensions' sums must fit a long.
    Other columns are not read.
    """
    vectors = rows.select(F.col("vec_id").cast("long"), "x").where(F.size("x") > 0)
    models = fit_whitening(vectors, components)
    squares = _scatters(vectors, vectors.rdd.getNumPartitions(), lambda length, x: models[length].apply(x)) if models else {}
    errors = {length: float(np.abs(s / models[length].n - np.eye(len(s))).max(initial=0)) for length, s in squares.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, x, part in _matrices(batches):
            m = models[length]
            k = len(m.values)
            moved = m.n * x - m.sums
            fits = (moved.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pa.array((moved * moved).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(x) * k, m.n)), deviation.take(each), pa.array(m.apply(x).ravel()),
                 pa.array(np.tile(m.values / m.trace if m.trace else m.values, len(x))),
                 pa.array(np.full(len(x) * k, errors[length]))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, RESULT)
