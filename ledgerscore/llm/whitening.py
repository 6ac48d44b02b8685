"""Whitening of embedding vectors by their leading principal components.

The covariance is summed in Spark tasks; only that matrix, whose size depends on the number of
dimensions alone, reaches the driver. There each leading eigenvalue is isolated by spectrum slicing:
an LDL' factorisation of the shifted covariance has as many negative pivots as there are eigenvalues
below the shift. Rayleigh quotient iteration then converges on the eigenpair, and two more counts
around the result certify that it has the number it is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/1024, from an offset that keeps them positive.
STEPS = 1024
OFFSET = 100_000
#: Eigenvalues below this share of the largest are rounding noise and give no component.
NOISE = 1e-12
#: A diagonal pivot must have this share of the largest other entry (Bunch and Parlett).
PIVOT_SHARE = 0.64


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below `shift`: the negative pivots of LDL'."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        i = int(sizes.diagonal().argmax())
        best = sizes[i, i]
        np.fill_diagonal(sizes, 0)
        r, s = divmod(int(sizes.argmax()), len(rest))
        if best == sizes[r, s] == 0:
            break
        # A two-row pivot has one negative and one positive eigenvalue.
        pivot = [i] if best >= PIVOT_SHARE * sizes[r, s] else [r, s]
        negative += int(rest[i, i] < 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return negative


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue nearest to `shift`, orthogonal to `found`."""
    n, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    vector, value = np.random.default_rng(n).standard_normal(n), shift
    for step in range(60):
        for nudge in (0, 4e-16, -4e-15):
            try:
                vector = np.linalg.solve(matrix - (value + nudge * scale) * np.eye(n), vector)
                break
            except np.linalg.LinAlgError:
                continue
        vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        residual = np.linalg.norm(matrix @ vector - (vector @ matrix @ vector) * vector)
        # The first steps keep the shift, so that the start vector turns to the isolated eigenvalue.
        if step >= 3:
            if residual <= 1e-15 * scale * n or step > 12 and residual <= 1e-13 * scale * n:
                break
            value = float(vector @ matrix @ vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to `k` largest eigenvalues, falling, and their unit vectors as columns.

    Equal eigenvalues get orthogonal vectors. Eigenvalues that are zero but for rounding are left out.
    """
    n = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if n else 0.0
    values, vectors = [], np.zeros((n, 0))
    for number in range(1, min(k, n) + 1):
        low, high = 0.0, 1.01 * scale
        if scale == 0 or n - count_below(matrix, NOISE * scale) < number:
            break
        # `above` eigenvalues are at least `low`, fewer than `number` are at least `high`.
        above, beyond, tolerance = n, 0, 1e-13 * scale
        while True:
            middle = (low + high) / 2
            if above - beyond == 1 or high - low <= tolerance:
                value, vector = _refine(matrix, middle, vectors)
                # The counts on both sides certify the number, also within a cluster.
                if (n - count_below(matrix, value + tolerance) < number <= n - count_below(matrix, value - tolerance)) or high - low <= tolerance:
                    break
            at_least = n - count_below(matrix, middle)
            if at_least >= number:
                low, above = middle, at_least
            else:
                high, beyond = middle, at_least
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


@dataclass
class Whitening:
    """What whitening needs: the count and sums of the fitted vectors and their leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        return self.n * steps - self.sums

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.deviations(steps) / self.n @ self.components / np.sqrt(self.values)


def steps_of(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as whole steps."""
    return np.floor(STEPS * np.stack(vectors.to_numpy()).astype(np.float64)).astype(np.int64) + OFFSET


def usable(vector: str) -> F.Column:
    """Whether a vector has entries, and only finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _total(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a flat array that `part` gives for a block of vectors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part(steps_of(batch[vector])) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pd.DataFrame({"sums": [total]})

    sums = rows.select(vector).mapInPandas(partial, "sums array<double>")
    cells = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([c.total for c in cells])


def fit_whitening(rows: DataFrame, vector: str, k: int) -> Whitening | None:
    """Fit up to `k` components on usable vectors of one length; None without any."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + steps_of(batch[vector]).sum(axis=0)
        if n:
            yield pd.DataFrame({"sums": [np.append(total, n)]})

    sums = rows.select(vector).mapInPandas(partial, "sums array<long>")
    cells = [r.total for r in sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    if not cells:
        return None
    n, totals = cells[-1], np.array(cells[:-1])

    def products(steps: np.ndarray) -> np.ndarray:
        centred = (n * steps - totals) / n
        return (centred.T @ centred).ravel()

    covariance = _total(rows, vector, products).reshape(len(totals), len(totals)) / n
    values, components = leading_eigenpairs((covariance + covariance.T) / 2, k)
    return Whitening(n, totals, values, components, float(np.trace(covariance)))


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity."""
    k = len(model.values)

    def products(steps: np.ndarray) -> np.ndarray:
        white = model.whitened(steps)
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    total = _total(rows, vector, products) / model.n
    mean = total[k * k:]
    return float(np.abs(total[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 8) -> DataFrame:
    """One row for each usable vector and component: `key`, component, n, deviation, whitened,
    explained and identity_error.

    `deviation` is the exact sum of (n * entry - sum of entries)^2 over the dimensions, with entries
    in steps. Vectors that are null or empty or hold null, infinite or undefined entries are left out,
    and so are those of another length than most vectors (of equally frequent lengths, the largest
    counts). Repeated rows count and return as often as they occur. Vectors that are all equal have
    no component and return no row. Other columns are ignored, whatever their names.
    """
    schema = embeddings.select(F.col(key).alias("key")).schema.simpleString()[len("struct<"):-1]
    rows = embeddings.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (lengths.length if lengths else 0))
    model = fit_whitening(rows, "vector", k)
    error = identity_error(rows, "vector", model) if model and len(model.values) else 0.0

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and model and len(model.values):
                steps = steps_of(batch["vector"])
                away = model.deviations(steps)
                if len(away[0]) * float(np.abs(away).max()) ** 2 > 2**62:
                    away = away.astype(object)
                yield pd.DataFrame({"key": batch["key"], "deviation": [Decimal(int(d)) for d in (away * away).sum(axis=1)],
                                    "whitened": list(model.whitened(steps))})

    found = rows.mapInPandas(apply, f"{schema}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values]) if model and len(model.values) else F.array(F.lit(0.0))
    return found.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
