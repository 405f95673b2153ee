"""Whitening of embeddings by an incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of what it has read. A
vector changes them by one centred rank-one update: the new eigenvalues solve a
secular equation, and eigenpairs that the vector doesn't touch are set aside
first (deflation). Partitions are joined by adding one's eigenvectors to the
other in the same way. A last distributed pass projects all vectors on the
result and corrects it (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import materialize

EPS = np.finfo(float).eps
#: Results of partitions are merged in this many tasks, then in one.
MERGE_GROUPS = 256


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one right of each pole,
    and ``poles[i] - root[j]``, which is exact even where a root nearly meets a pole."""
    count = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + upper) / 2
    right = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(0) < 0
    last = np.arange(count) == count - 1
    origin = np.where(right & ~last, upper, poles)
    gaps = poles[:, None] - origin
    start, end, x = poles - origin, upper - origin, middle - origin
    low, high = np.where(right, x, start), np.where(right, end, x)
    left_poles = np.tri(count, dtype=bool).T
    for _ in range(100):
        away = gaps - x
        terms = weights[:, None] / away
        slopes = terms / away
        value, slope = 1 + terms.sum(0), slopes.sum(0)
        left_slope = np.where(left_poles, slopes, 0).sum(0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The root of a curve with both neighbouring poles that has this value and slope.
        to_start, to_end = start - x, end - x
        rest = value - to_start * left_slope - to_end * (slope - left_slope)
        linear = (to_start + to_end) * value - to_start * to_end * slope
        constant = to_start * to_end * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(linear * linear - 4 * constant * rest, 0))
            step = np.where(linear <= 0, (linear - root) / (2 * rest), 2 * constant / (linear + root))
            step = np.where(last, to_start + to_start * to_start * slope / (value - to_start * slope), step)
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(new - x) <= 8 * EPS * np.abs(x)) | (np.abs(value) <= 8 * EPS * (1 + np.abs(terms).sum(0)))
        if done.all():
            break
        x = np.where(done, x, new)
    return origin + x, gaps - x


def add_rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``vector``
    times its transpose to the matrix that has the given ones."""
    part = basis.T @ vector
    norm = float(np.sqrt(part @ part))
    small = 8 * EPS * max(float(values[-1]), norm * norm)
    if norm == 0:
        return values, basis
    # Deflation: turn equal eigenvalues' vectors so that only one of them meets the vector.
    edges = np.flatnonzero(np.diff(values) > small) + 1
    if len(edges) < len(values) - 1:
        basis = basis.copy()
        for first, end in zip([0, *edges], [*edges, len(values)]):
            size = float(np.sqrt(part[first:end] @ part[first:end]))
            if end - first > 1 and size > 0:
                mirror = part[first:end].copy()
                sign = 1.0 if mirror[-1] >= 0 else -1.0
                mirror[-1] += sign * size
                own = basis[:, first:end]
                basis[:, first:end] = own - np.outer(own @ mirror, 2 * mirror / (mirror @ mirror))
                part[first:end] = 0
                part[end - 1] = -sign * size
    live = np.abs(part) * norm > small
    if not live.any():
        return values, basis
    poles, z = values[live], part[live]
    roots, gaps = _secular_roots(poles, z * z)
    # The vector for which these roots are exact keeps the eigenvectors orthogonal.
    count = len(poles)
    apart = np.ones((count, count))
    apart[:, :-1] = np.where(np.arange(count)[:, None] > np.arange(count - 1), poles[:-1], poles[1:]) - poles[:, None]
    exact = np.copysign(np.sqrt(np.abs(np.prod(-gaps / apart, axis=1))), z)
    turned = exact[:, None] / gaps
    turned /= np.sqrt((turned * turned).sum(0))
    values = np.concatenate([values[~live], roots])
    order = np.argsort(values, kind="stable")
    return values[order], np.concatenate([basis[:, ~live], basis[:, live] @ turned], axis=1)[:, order]


class Spectrum:
    """Count, exact sums, and the eigenpairs of the scatter around the mean."""

    def __init__(self, size: int) -> None:
        self.count, self.sums = 0, np.zeros(size, np.int64)
        self.values, self.basis = np.zeros(size), np.eye(size)

    def _centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole and broken part, so that large values lose no digits."""
        return self.sums // self.count, self.sums % self.count / self.count

    def add(self, vector: np.ndarray) -> None:
        if self.count:
            whole, rest = self._centre()
            step = ((vector - whole) - rest) * np.sqrt(self.count / (self.count + 1))
            self.values, self.basis = add_rank_one(self.values, self.basis, step)
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> Spectrum:
        if not self.count or not other.count:
            return self if self.count else other
        (whole, rest), (other_whole, other_rest) = self._centre(), other._centre()
        step = (other_whole - whole) + (other_rest - rest)
        steps = [step * np.sqrt(self.count * (other.count / (self.count + other.count)))]
        steps += [np.sqrt(v) * other.basis[:, i] for i, v in enumerate(other.values) if v > 0]
        for step in steps:
            self.values, self.basis = add_rank_one(self.values, self.basis, step)
        self.count += other.count
        self.sums = self.sums + other.sums
        return self


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summarise(batches: Iterator[pa.RecordBatch], start: Callable, step: Callable) -> Iterator[pa.RecordBatch]:
    """One row for a partition: ``step`` applied to its batches in turn."""
    state = start()
    for batch in batches:
        if len(batch):
            state = step(state, _matrix(batch.column(0)))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(state)], pa.binary())], names=["state"])


def _merge(table: pa.Table, merge: Callable) -> pa.Table:
    merged = reduce(merge, map(pickle.loads, table.column("state").to_pylist()))
    return pa.table({"state": pa.array([pickle.dumps(merged)], pa.binary())})


def _over_partitions(vectors: DataFrame, start: Callable, step: Callable, merge: Callable):
    """Summarise every partition and merge the small results in two levels."""
    states = vectors.mapInArrow(partial(_summarise, start=start, step=step), "state binary")
    for groups in (MERGE_GROUPS, 1):
        dealt = states.withColumn("part", F.spark_partition_id() % groups)
        states = dealt.groupBy("part").applyInArrow(lambda table: _merge(table, merge), "state binary")
    row = states.first()
    return start() if row is None else pickle.loads(row.state)


def _add_all(spectrum: Spectrum, vectors: np.ndarray) -> Spectrum:
    for vector in vectors:
        spectrum.add(vector)
    return spectrum


class Whitener:
    """The mean, eigenvalues and eigenvectors (largest first) of integer vectors."""

    def __init__(self, spectrum: Spectrum) -> None:
        self.count = spectrum.count
        self.whole, self.rest = spectrum.sums // self.count, spectrum.sums % self.count
        self.basis, self.values = spectrum.basis[:, ::-1], spectrum.values[::-1] / self.count
        self.identity_error = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.count

    def products(self, total: np.ndarray, vectors: np.ndarray, components: int | None = None) -> np.ndarray:
        """Add the products of all pairs of coordinates in the basis."""
        projected = self.centred(vectors) @ self.basis[:, :components]
        return total + projected.T @ projected

    def refine(self, products: np.ndarray) -> None:
        """Turn the basis so that the coordinates don't correlate."""
        values, turn = np.linalg.eigh(products / self.count)
        self.values, self.basis = values[::-1], np.linalg.qr(self.basis @ turn[:, ::-1])[0]

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared length of count * vector - sums, exact; None beyond a long."""
        apart = vectors - self.whole
        if len(apart) and float(np.abs(apart).max() + 1) * self.count * np.sqrt(apart.shape[1]) >= 2**31.5:
            exact = [sum((self.count * int(a) - int(r)) ** 2 for a, r in zip(row, self.rest)) for row in apart]
            return [value if value < 2**63 else None for value in exact]
        return ((self.count * apart - self.rest) ** 2).sum(1).tolist()


def _rows(batches: Iterator[pa.RecordBatch], model: Whitener, components: int) -> Iterator[pa.RecordBatch]:
    scale = np.sqrt(model.values[:components])
    share = model.values[:components] / model.values.sum() if components else scale
    for batch in batches:
        if not len(batch) or not components:
            continue
        vectors = _matrix(batch.column(1))
        whitened = model.centred(vectors) @ model.basis[:, :components] / scale
        rows = np.repeat(np.arange(len(batch)), components)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(batch))),
            pa.array(np.full(len(rows), model.count)), pa.array(model.deviations(vectors), pa.int64()).take(pa.array(rows)),
            pa.array(whitened.ravel()), pa.array(np.tile(share, len(batch))), pa.array(np.full(len(rows), model.identity_error))],
            names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def grid_vectors(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and x, the components as integers: floor(scale * c) + offset.

    Left out: vectors that are NULL or empty or hold a component that is NULL, not
    finite or beyond a long, and vectors of another length than most have."""
    wrong = "exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) > 1e16D)"
    usable = embeddings.select("vec_id", "embedding").where(f"size(embedding) > 0 AND NOT {wrong}")
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size("embedding") == (usual["size"] if usual else 0)).selectExpr(
        "vec_id", f"transform(embedding, c -> floor({scale} * CAST(c AS DOUBLE)) + {offset}L) AS x")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of integer vectors (vec_id, x) of one length.

    The model is fitted on each distinct vector once. A row for every vector and
    component, largest variance first: n (distinct vectors), deviation (squared
    length of n * x - sums, NULL where it exceeds a long), whitened, explained
    (share of all variance) and identity_error (how far the whitened covariance
    is from the identity at most). Directions without variance have no component,
    so a table without two different vectors gives no rows."""
    fit = materialize(vectors.select("x").distinct(), "vectors")
    first = fit.first()
    size = len(first.x) if first else 0
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    spectrum = _over_partitions(fit, partial(Spectrum, size), _add_all, Spectrum.merge)
    if spectrum.count < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    model = Whitener(spectrum)
    model.refine(_over_partitions(fit, partial(np.zeros, (size, size)), model.products, np.add))
    components = min(components, int((model.values > size * EPS * model.values[0]).sum()))
    products = _over_partitions(fit, partial(np.zeros, (components, components)), partial(model.products, components=components), np.add)
    scale = np.sqrt(model.values[:components])
    model.identity_error = float(np.abs(products / model.count / np.outer(scale, scale) - np.eye(components)).max())
    return vectors.select("vec_id", "x").mapInArrow(partial(_rows, model=model, components=components), schema)
