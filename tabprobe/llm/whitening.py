"""Whitening of embeddings by incremental eigendecomposition.

Every partition keeps the mean and the eigendecomposition of its rows' scatter and
brings it up to date by rank-one updates. The partitions' spectra are combined by
further rank-one updates, and one more pass over all rows refines the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.session import materialize

EPS = np.finfo(float).eps
#: Halvings and Newton-like steps for the roots of a secular equation; far fewer are needed.
MAX_STEPS = 80
#: Partial spectra are first combined in so many groups.
GROUPS = 32
LARGEST = 2.0**40


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z^2 / (d - x)) for rising distinct ``d`` and non-zero ``z``.

    One root lies right of each d. Returns the nearest pole of each root and the
    distance from it, which keeps small differences exact.
    """
    n = len(d)
    z2 = z * z
    width = np.append(np.diff(d), z2.sum())
    middle = d + width / 2
    at_middle = 1 + (z2 / (d - middle[:, None])).sum(axis=1)
    pole = np.arange(n) + ((at_middle < 0) & (np.arange(n) < n - 1))
    gap = d - d[pole][:, None]
    low = np.where(pole == np.arange(n), 0.0, -width / 2)
    high = np.where(pole == np.arange(n), np.where(np.arange(n) < n - 1, width / 2, width), 0.0)
    x = (low + high) / 2
    own = z2[pole]
    for _ in range(MAX_STEPS):
        apart = gap - x[:, None]
        terms = z2 / apart
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The pole's own term is kept; the others are taken as a line at x.
        slope = (terms / apart).sum(axis=1) - own / (x * x)
        rest = value + own / x
        # rest + slope * (y - x) - own / y = 0
        b = rest - slope * x
        root = np.sqrt(np.maximum(b * b + 4 * slope * own, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            y = np.where(x > 0, 2 * own / (b + root), 2 * own / (b - root))
        inside = np.isfinite(y) & (y > low) & (y < high)
        y = np.where(inside, y, (low + high) / 2)
        done = np.abs(y - x) <= 4 * EPS * np.abs(y)
        x = y
        if done.all():
            break
    return pole, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``vectors @ diag(values) @ vectors.T + v v^T``.

    Directions that v does not touch, and all but one of those with equal
    eigenvalues, are deflated: they stay as they are.
    """
    z = vectors.T @ v
    norm = z @ z
    if norm == 0:
        return values, vectors
    tolerance = 8 * EPS * max(np.abs(values).max(), norm)
    values, vectors = values.copy(), vectors.copy()
    touched = np.flatnonzero(np.abs(z) * np.sqrt(norm) > tolerance)
    for a, b in zip(touched, touched[1:]):
        if values[b] - values[a] <= tolerance:
            r = np.hypot(z[a], z[b])
            c, s = z[b] / r, z[a] / r
            vectors[:, [a, b]] = vectors[:, [a, b]] @ np.array([[c, s], [-s, c]])
            z[a], z[b] = 0.0, r
    touched = touched[np.abs(z[touched]) * np.sqrt(norm) > tolerance]
    if len(touched):
        d = values[touched]
        pole, x = secular_roots(d, z[touched])
        apart = (d - d[pole][:, None]) - x[:, None]
        # The z whose exact roots these are: its eigenvectors are orthogonal to working precision.
        i = np.arange(len(d))
        ratios = -apart.T
        gaps = d - d[:, None]
        gaps[i, i] = 1.0
        exact = np.sqrt(np.abs(np.prod(ratios / gaps, axis=1)))
        rotation = np.copysign(exact, z[touched]) / apart
        rotation /= np.linalg.norm(rotation, axis=1)[:, None]
        vectors[:, touched] = vectors[:, touched] @ rotation.T
        values[touched] = d[pole] + x
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum(NamedTuple):
    """Row count, mean, and the eigendecomposition of the rows' scatter about their mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def updated(self, n: int, mean: np.ndarray, factor: np.ndarray) -> Spectrum:
        """With ``n`` more rows, whose scatter about their own ``mean`` is factor^T factor.

        Each row of ``factor`` is one rank-one update, and so is the step between the means.
        """
        total = n + self.n
        step = (mean - self.mean) * np.sqrt(self.n * n / total)
        values, vectors = self.values, self.vectors
        for row in (*factor, step):
            values, vectors = rank_one_update(values, vectors, row)
        return Spectrum(total, self.mean + (mean - self.mean) * (n / total), values, vectors)

    def with_rows(self, x: np.ndarray) -> Spectrum:
        """With the rows of ``x``; more rows than columns are first turned into a triangle of equal scatter."""
        mean = x.mean(axis=0)
        centred = x - mean
        return self.updated(len(x), mean, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def merged(self, other: Spectrum) -> Spectrum:
        return self.updated(other.n, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)


class Whitening(NamedTuple):
    """Mean, share of the variance and projection of each component, strongest first."""

    n: int
    sums: list[int]
    mean: np.ndarray
    variances: np.ndarray
    total_variance: float
    components: np.ndarray


PARTIAL = "n long, sums array<long>, mean array<double>, eigenvalues array<double>, vectors array<double>"


def _partial(s: Spectrum, sums: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"n": [s.n], "sums": [sums], "mean": [s.mean], "eigenvalues": [s.values], "vectors": [s.vectors.ravel()]})


def _merge(partials: pd.DataFrame) -> tuple[Spectrum, np.ndarray]:
    size = len(partials["mean"].iloc[0])
    whole = Spectrum.empty(size)
    for r in partials.sort_values("n", ascending=False, kind="stable").itertuples():
        whole = whole.merged(Spectrum(r.n, r.mean, r.eigenvalues, np.reshape(r.vectors, (size, size))))
    return whole, np.sum(np.stack(partials["sums"]), axis=0)


def _rows(batch: pd.Series) -> np.ndarray:
    return np.stack(batch.to_numpy())


def fit(vectors: DataFrame, vector_col: str = "x", components: int = 8) -> Whitening | None:
    """The strongest ``components`` of whole-number vectors of equal length; null without any row.

    Reads the rows twice: once for the partial spectra, and once to project all rows
    on the eigenvectors found and solve the small problem that is left, which removes
    what rounding the updates left behind. Only matrices as wide as a vector travel.
    """
    rows = vectors.select(F.col(vector_col).alias("x"))

    def spectra(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, sums = None, 0
        for b in batches:
            if len(b):
                x = _rows(b["x"])
                found = (found or Spectrum.empty(x.shape[1])).with_rows(x.astype(float))
                sums = sums + x.sum(axis=0)
        if found:
            yield _partial(found, sums)

    def merge(partials: pd.DataFrame) -> pd.DataFrame:
        return _partial(*_merge(partials))

    partials = rows.mapInPandas(spectra, PARTIAL)
    grouped = partials.groupBy(F.spark_partition_id() % GROUPS).applyInPandas(merge, PARTIAL).toPandas()
    if grouped.empty:
        return None
    whole, sums = _merge(grouped)
    mean = np.array([int(s) / whole.n for s in sums])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(whole.vectors)
        for b in batches:
            if len(b):
                y = (_rows(b["x"]) - mean) @ whole.vectors
                total += y.T @ y
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    summed = rows.mapInPandas(project, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    inner = summed.toPandas().sort_values("at")["value"].to_numpy().reshape(whole.vectors.shape) / whole.n
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    best = np.argsort(-values, kind="stable")[:components]
    return Whitening(whole.n, sums.tolist(), mean, values[best], float(np.trace(inner)), (whole.vectors @ turn)[:, best])


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "x", output: str = "whitened") -> DataFrame:
    """``vectors`` with an array column of its coordinates, each of unit variance over the fitted rows.

    A component without variance (up to rounding) gives null.
    """
    flat = model.variances <= 1e3 * EPS * max(model.total_variance, 0)
    scaled = model.components / np.sqrt(np.where(flat, 1.0, model.variances))

    @F.pandas_udf("array<double>")
    def run(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=object)
        y = ((_rows(x) - model.mean) @ scaled).astype(object)
        y[:, flat] = None
        return pd.Series(list(y))

    return vectors.withColumn(output, run(vector_col))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """The largest entry of the whitened rows' covariance minus the identity; components without values are left out."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            if len(b):
                y = _rows(b["y"]).astype(float)
                y = np.column_stack([np.ones(len(y)), y])
                total = total + y.T @ y
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    found = whitened.select(F.col(column).alias("y")).mapInPandas(sums, "at int, value double")
    total = found.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()
    if not len(total):
        return None
    size = int(np.sqrt(len(total)))
    total = total.reshape(size, size) / total[0]
    error = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)
    return None if np.isnan(error).all() else float(np.nanmax(np.abs(error)))


def deviations(vectors: DataFrame, model: Whitening, vector_col: str = "x", output: str = "deviation") -> DataFrame:
    """``vectors`` with the sum over all dimensions of (n * x - sum of x)^2, exact; null beyond a long."""
    sums = np.array(model.sums, dtype=object)

    @F.pandas_udf("long")
    def run(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype="Int64")
        rows = _rows(x)
        if model.n * float(np.abs(rows).max()) + float(np.abs(sums).max()) < np.sqrt(2.0**62 / len(sums)):
            apart = model.n * rows - sums.astype(np.int64)
            return pd.Series((apart * apart).sum(axis=1))
        exact = [int(((model.n * r.astype(object) - sums) ** 2).sum()) for r in rows]
        return pd.Series([e if e < 1 << 63 else None for e in exact], dtype="Int64")

    return vectors.withColumn(output, run(vector_col))


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, scale: float = 1024, offset: int = 0) -> DataFrame:
    """``id`` and ``x``, the vector as whole numbers floor(scale * entry) + offset, stored for several passes.

    Whole numbers add up to the same sums in any order of rows. Rows are left out if
    their vector is null or empty, has a null, NaN or infinite entry, or has another
    length than most. Entries beyond 2^40 count as that; rows that repeat an id all stay.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[b["x"].notna()]
            for size, rows in b.groupby(b["x"].map(len)):
                entries = np.stack(rows["x"].to_numpy()).astype(float)
                usable = np.isfinite(entries).all(axis=1)
                if size and usable.any():
                    whole = np.clip(np.floor(scale * entries[usable]), -LARGEST, LARGEST).astype(np.int64) + offset
                    yield pd.DataFrame({"id": rows["id"][usable], "x": list(whole)})

    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    stored = materialize(source.mapInPandas(run, "id long, x array<long>"))
    sizes = stored.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    return stored.filter(F.size("x") == sizes[0].size) if len(sizes) > 1 else stored
