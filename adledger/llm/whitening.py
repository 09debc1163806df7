"""Embeddings turned to uncorrelated components of variance one.

The spectrum of the covariance grows with the rows: each row is a rank-one
update of an eigendecomposition, solved through its secular equation. Tasks do
so for their own rows, and their spectra are combined by further rank-one
updates. One pass over all rows in the basis found (Rayleigh-Ritz) then gives
the eigenvectors to double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import settled

# Relative size below which a number counts as rounding.
_TINY = 1e-14


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(squares / (poles - x))``, one above each of the rising ``poles``.

    A root is returned as the index of its nearest pole and the distance from
    it, which keeps all digits however close it lies.
    """
    count = len(poles)
    reach = squares.sum()
    upper = np.append(poles[1:], poles[-1] + reach)
    middle = (poles + upper) / 2
    at_middle = 1 + (squares / (poles - middle[:, None])).sum(axis=1)
    # The function rises from one pole to the next: a negative value at the middle puts the root above it.
    near = np.arange(count) + ((at_middle < 0) & (np.arange(count) < count - 1))
    away = poles - poles[near][:, None]
    low, high = poles - poles[near], upper - poles[near]
    half = middle - poles[near]
    low, high = np.where(at_middle < 0, half, low), np.where(at_middle < 0, high, half)
    x = (low + high) / 2
    below = np.tri(count)
    rounding = 4 * count * np.finfo(float).eps
    next_pole = upper - poles[near]
    for _ in range(100):  # five or six turns are usual
        inverse = 1 / (away - x[:, None])
        value = 1 + inverse @ squares
        small = np.abs(value) <= rounding * (1 + np.abs(inverse) @ squares)
        if small.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value >= 0, x, high)
        # Two poles fitted to value and slope ("middle way") leave a quadratic equation for the step.
        left, right = poles - poles[near] - x, next_pole - x
        inverse *= inverse
        slope = inverse @ squares
        left_slope = (inverse * below) @ squares
        right_slope = slope - left_slope
        c = value - left * left_slope - right * right_slope
        a = (left + right) * value - left * right * slope
        b = left * right * value
        root = np.sqrt(np.maximum(0, a * a - 4 * b * c))
        moved = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        x = np.where(small, x, moved)
    return near, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigendecomposition of ``vectors * values * vectors.T + added * added.T``; values rise.

    Deflation: equal eigenvalues are turned so that only one of them changes, and
    directions that ``added`` doesn't touch stay as they are.
    """
    z = added @ vectors
    scale = max(values[-1], z @ z)
    if scale == 0 or not np.isfinite(scale):
        return values, vectors
    fresh = np.concatenate([[True], np.diff(values) > _TINY * scale])
    if not fresh.all():
        vectors = vectors.copy()
        starts = np.flatnonzero(fresh)
        for start, end in zip(starts, np.append(starts[1:], len(values)), strict=True):
            part = z[start:end].copy()
            length = np.linalg.norm(part)
            if end - start > 1 and length > 0:
                # A reflection puts the whole of ``part`` on the last of the equal directions.
                mirror = part.copy()
                mirror[-1] += np.copysign(length, part[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
                z[start:end] = 0
                z[end - 1] = -np.copysign(length, part[-1])
    active = np.flatnonzero(z * z > (_TINY * _TINY) * scale)
    if not len(active):
        return values, vectors
    poles, squares = values[active], z[active] ** 2
    near, away = secular_roots(poles, squares)
    # gaps[i, j]: pole i minus root j, from exact differences of poles.
    gaps = (poles[:, None] - poles[near]) - away
    # The vector whose update has exactly these roots makes the eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    ratio = -gaps / between
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1)))
    turned = np.copysign(exact, z[active])[:, None] / gaps
    turned /= np.linalg.norm(turned, axis=0)
    values, changed = values.copy(), vectors[:, active] @ turned
    vectors = vectors.copy()
    values[active], vectors[:, active] = poles[near] + away, changed
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sum of some rows of whole numbers, and the eigendecomposition of their scatter about the mean."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(width: int) -> Spectrum:
        return Spectrum(0, np.zeros(width, object), np.zeros(width), np.eye(width))

    def add(self, rows: np.ndarray) -> None:
        """Update by each of ``rows``."""
        mean = (self.sums / max(1, self.count)).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            for row in rows.astype(float):
                self.count += 1
                from_mean = row - mean
                mean += from_mean / self.count
                if self.count > 1:
                    added = from_mean * np.sqrt((self.count - 1) / self.count)
                    self.values, self.vectors = rank_one_update(self.values, self.vectors, added)
        self.sums = self.sums + rows.sum(axis=0).astype(object)

    def merged(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of rows."""
        if not self.count or not other.count:
            return self if self.count else other
        values, vectors = self.values, self.vectors
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            values, vectors = rank_one_update(values, vectors, np.sqrt(max(0.0, value)) * vector)
        apart = (self.sums / self.count - other.sums / other.count).astype(float)
        count = self.count + other.count
        values, vectors = rank_one_update(values, vectors, apart * np.sqrt(self.count / count * other.count))
        return Spectrum(count, self.sums + other.sums, values, vectors)


@dataclass(frozen=True)
class Whitening:
    """Means and, by falling variance, the directions that have any."""

    count: int
    sums: list[int]
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray, components: int) -> np.ndarray:
        kept = slice(0, components)
        return (rows - self.mean) @ self.directions[:, kept] / np.sqrt(self.variances[kept])


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield np.stack(batch["vector"])


def _gathered(rows: DataFrame, state_of: Callable, merge: Callable):
    """One state for all ``rows``: tasks make one each, which are merged in a tree of tasks."""
    def states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = state_of(_matrices(batches))
        if state is not None:
            yield pd.DataFrame({"state": [pickle.dumps(state)]})

    states_of_tasks = rows.select("vector").mapInPandas(states, "state binary").rdd.map(lambda row: pickle.loads(row["state"]))
    return states_of_tasks.treeReduce(merge, depth=3)


def _scatter_in(directions: np.ndarray, mean: np.ndarray) -> Callable:
    def scatter(matrices: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((directions.shape[1],) * 2)
        for rows in matrices:
            turned = (rows - mean) @ directions
            total += turned.T @ turned
        return total

    return scatter


def fit_whitening(rows: DataFrame) -> Whitening | None:
    """The whitening of ``vector``, whole numbers in lists of one length; None if there is no row.

    ``rows`` is read several times.
    """
    first = rows.first()
    if first is None:
        return None
    width = len(first["vector"])

    def spectrum(matrices: Iterator[np.ndarray]) -> Spectrum:
        state = Spectrum.empty(width)
        for part in matrices:
            state.add(part)
        return state

    found = _gathered(rows, spectrum, Spectrum.merged)
    mean = np.array([s / found.count for s in found.sums], float)
    directions = found.vectors
    # The first pass leaves the rounding of all updates behind, the second its own.
    for _ in range(2):
        directions = np.linalg.qr(directions)[0]
        variances, turn = np.linalg.eigh(_gathered(rows, _scatter_in(directions, mean), np.add) / found.count)
        directions = directions @ turn
    order = np.argsort(-variances)
    solid = order[variances[order] > 1e-12 * max(variances[order[0]], 1e-300)] if width else order
    return Whitening(found.count, list(found.sums), mean, variances[solid], directions[:, solid], float(variances.sum()))


def identity_error(rows: DataFrame, whitening: Whitening, components: int) -> float:
    """The largest entry by which the covariance of the whitened ``rows`` is off the identity."""
    scaled = whitening.directions[:, :components] / np.sqrt(whitening.variances[:components])
    covariance = _gathered(rows, _scatter_in(scaled, whitening.mean), np.add) / whitening.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each row its ``components`` strongest whitened components.

    ``vectors`` holds lists of whole numbers. The mean and the covariance are
    those of the different vectors. Returns the id column, ``component`` from 1,
    ``n`` different vectors, ``deviation`` (the sum over dimensions of
    ``(n * x - S) ** 2``, exact, null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and one
    ``identity_error``.

    Null vectors take no part; nor do vectors of another length than most have,
    ties to the longer. Fewer components come back if fewer have any variance, none
    if all vectors are equal. Repeated ids and rows all stay; other columns are ignored.
    """
    spark = vectors.sparkSession
    kinds = f"`{id_column}` long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = settled(vectors.filter(F.col(vector_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector")), "whitening_input")
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.filter(F.size("vector") == (usual["width"] if usual else 0))
    different = settled(rows.select("vector").distinct(), "whitening_rows")
    model = fit_whitening(different)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], kinds)
    components = min(components, len(model.variances))
    error = identity_error(different, model, components)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        sums = np.array(model.sums, object)
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["vector"])
            largest = model.count * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
            if largest**2 * x.shape[1] < 2**63:
                deviation = ((model.count * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2**63 else None for d in ((model.count * x.astype(object) - sums) ** 2).sum(axis=1)]
            whitened = model.apply(x, components)
            yield pd.DataFrame({
                id_column: np.repeat(batch["id"].to_numpy(), components), "component": np.tile(np.arange(1, components + 1), len(x)),
                "n": model.count, "deviation": pd.array(np.repeat(np.array(deviation, object), components), "Int64"),
                "whitened": whitened.ravel(), "explained": np.tile(model.variances[:components] / model.total_variance, len(x)),
                "identity_error": error,
            })

    return rows.mapInPandas(project, kinds)
