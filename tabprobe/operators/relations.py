"""Correlation and covariance matrices and what the report draws from them.

Every ordered pair comes from one aggregate over the table: each unordered
pair contributes ``regr_sxx``, ``regr_syy`` and ``regr_sxy`` (or
``covar_samp``), which skip a row when either value is NULL. Inputs are masked
to finite values first, so pairs are complete over finite rows. A wide table
has too many pairs for one aggregate. There every task multiplies blocks of values
and of presence masks instead, which gives the sums of all pairs in one scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions import fields, finite, is_id, is_numeric_type, py_round_even
from tabprobe.session import collect_one

PAIRS_PER_PASS = 300
"""Most aggregates one scan carries; the pairs of wider tables come from matrix products."""

CANCELLED = 1e-4
"""Share of a sum of squares below which too few digits are left after taking off the mean."""

MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("x", T.StringType()),
        T.StructField("y", T.StringType()),
        T.StructField("x_ordinal", T.IntegerType()),
        T.StructField("y_ordinal", T.IntegerType()),
        T.StructField("r", T.DoubleType()),
    ]
)


def _numeric(df: DataFrame, exclude_id: bool):
    return [
        (f.name, i, f.dataType)
        for i, f in fields(df)
        if is_numeric_type(f.dataType) and not (exclude_id and is_id(f.name))
    ]


def _pairs(cols):
    return [(a, b) for ia, a in enumerate(cols) for b in cols[ia:]]


def _batched(df: DataFrame, aggs: list) -> dict:
    """Run many aggregates in as few scans as ``PAIRS_PER_PASS`` allows; returns {alias: value}."""
    out: dict = {}
    for start in range(0, len(aggs), PAIRS_PER_PASS):
        out.update(collect_one(df.agg(*aggs[start : start + PAIRS_PER_PASS])).asDict())
    return out


def _centered(df: DataFrame, cols) -> tuple[dict, dict]:
    """Finite values shifted by their column mean, and the counts of a first cheap pass.

    Co-moments do not change under a shift, but their floating-point error
    grows with the magnitude of the values; centring keeps it near the
    precision of the data.
    """
    raw = {c[0]: finite(c[0], c[2]) for c in cols}
    if 2 * len(cols) < PAIRS_PER_PASS:
        first = _batched(
            df,
            [F.count(F.lit(1)).alias("rows")]
            + [F.count(raw[c[0]]).alias(f"n{k}") for k, c in enumerate(cols)]
            + [F.avg(raw[c[0]]).alias(f"a{k}") for k, c in enumerate(cols)],
        )
    else:
        by_place = df.select(F.posexplode(F.array(*raw.values())).alias("k", "x")).groupBy("k")
        first = {"rows": 0}
        # a single value is shifted to exactly 0
        center = F.when(F.min("x") == F.max("x"), F.min("x")).otherwise(F.avg("x")).alias("a")
        for r in by_place.agg(F.count(F.lit(1)).alias("rows"), F.count("x").alias("n"), center).collect():
            first |= {"rows": r["rows"], f"n{r['k']}": r["n"], f"a{r['k']}": r["a"]}
    fin = {c[0]: raw[c[0]] - F.lit(first.get(f"a{k}") or 0.0) for k, c in enumerate(cols)}
    return fin, first


def _summed_products(df: DataFrame, values: list[Column]) -> np.ndarray:
    """Sums over the rows where columns a and b are both present, for every pair at [:, a, b].

    The four planes are the number of rows and the sums of a, of a * a and of a * b.
    A task keeps one set of sums, whatever the number of its rows.
    """
    size = len(values)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, 4, size))
        for b in batches:
            x = b.to_numpy("float64")
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype("float64")
            for plane, (left, right) in enumerate(((there, there), (x, there), (x * x, there), (x, x))):
                total[:, plane] += left.T @ right
        yield pd.DataFrame({"a": range(size), "sums": [row.tobytes() for row in total]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for a, sums in zip(b["a"], b["sums"]):
                total[a] = total.get(a, 0.0) + np.frombuffer(sums)
        yield pd.DataFrame({"a": list(total), "sums": [row.tobytes() for row in total.values()]})

    schema = "a int, sums binary"
    numbers = df.select(*(v.alias(f"v{k}") for k, v in enumerate(values)))
    rows = numbers.mapInPandas(multiply, schema).repartition("a").mapInPandas(add, schema).collect()
    out = np.zeros((4, size, size))
    for r in rows:
        out[:, r["a"]] = np.frombuffer(r["sums"]).reshape(4, size)
    return out


def _wide_comoments(df: DataFrame, values: list[Column]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every pair [a, b] of centred columns: common rows, and the co-moments aa and ab over them.

    Where the common rows lie so far from a column's mean that the subtraction loses
    digits, Spark's own aggregates work the pair out again.
    """
    with np.errstate(all="ignore"):
        n, s, squares, products = _summed_products(df, values)
        own, shared = squares - s * s / n, products - s * s.T / n
        doubtful = (squares != 0) & ~(own > CANCELLED * squares)
    again = [(int(a), int(b)) for a, b in np.argwhere(doubtful | doubtful.T) if a <= b]
    aggs = []
    for a, b in again:
        x, y = values[a], values[b]
        aggs += [F.regr_sxx(y, x).alias(f"xx{a}_{b}"), F.regr_syy(y, x).alias(f"yy{a}_{b}"), F.regr_sxy(y, x).alias(f"xy{a}_{b}")]
    exact = _batched(df, aggs)
    for a, b in again:
        own[b, a], own[a, b] = exact[f"yy{a}_{b}"], exact[f"xx{a}_{b}"]
        shared[a, b] = shared[b, a] = exact[f"xy{a}_{b}"]
    return n, own, shared


def _wide_pearson(df: DataFrame, cols, fin: dict) -> dict:
    n, own, shared = _wide_comoments(df, [fin[c[0]] for c in cols])
    out = {}
    for a, b in ((a, b) for a in range(len(cols)) for b in range(a, len(cols))):
        if not n[a, b] or not own[a, b] or not own[b, a]:
            r = None
        else:
            r = 1.0 if a == b else max(-1.0, min(1.0, float(shared[a, b]) / math.sqrt(own[a, b] * own[b, a])))
        out[(cols[a][0], cols[b][0])] = r
    return out


def _pearson(df: DataFrame, cols) -> dict:
    """{(x, y): r} over pairwise-finite rows, for every unordered pair.

    One cheap scan counts finite values per column and finds its mean. A pair of columns that are
    finite on every row needs only ``covar_samp`` and the two column variances;
    other pairs also need the variances over their common rows.
    """
    fin, counts = _centered(df, cols)
    full = {c[0]: counts.get(f"n{k}", 0) == counts["rows"] for k, c in enumerate(cols)}
    pairs = [(ia, ib) for ia in range(len(cols)) for ib in range(ia + 1, len(cols))]
    if len(pairs) > PAIRS_PER_PASS:
        return _wide_pearson(df, cols, fin)
    aggs = [F.regr_sxx(fin[c[0]], fin[c[0]]).alias(f"m{k}") for k, c in enumerate(cols)]
    for ia, ib in pairs:
        fa, fb = fin[cols[ia][0]], fin[cols[ib][0]]
        aggs.append(F.regr_sxy(fb, fa).alias(f"xy{ia}_{ib}"))
        if not (full[cols[ia][0]] and full[cols[ib][0]]):
            aggs += [F.regr_sxx(fb, fa).alias(f"xx{ia}_{ib}"), F.regr_syy(fb, fa).alias(f"yy{ia}_{ib}")]
    r = _batched(df, aggs)
    out = {}
    for k, c in enumerate(cols):
        out[(c[0], c[0])] = 1.0 if r[f"m{k}"] else None
    for ia, ib in pairs:
        sxy = r[f"xy{ia}_{ib}"]
        sxx = r.get(f"xx{ia}_{ib}", r[f"m{ia}"])
        syy = r.get(f"yy{ia}_{ib}", r[f"m{ib}"])
        if sxy is None or not sxx or not syy:
            v = None
        else:
            v = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        out[(cols[ia][0], cols[ib][0])] = v
    return out


def correlation_matrix(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included), rounded to 2 decimals.

    NULL when fewer than two rows have both values finite, or when either
    column is constant over those rows.
    """
    cols = _numeric(df, exclude_id)
    spark = df.sparkSession
    if len(cols) < 2:
        return spark.createDataFrame([], MATRIX_SCHEMA)
    vals = _pearson(df, cols)
    rows = []
    for a in cols:
        for b in cols:
            v = vals.get((a[0], b[0]), vals.get((b[0], a[0])))
            rows.append((a[0], b[0], a[1], b[1], py_round_even(v)))
    return spark.createDataFrame(rows, MATRIX_SCHEMA)


def covariance_matrix(df: DataFrame, exclude_id: bool = False) -> DataFrame:
    """Sample covariance of every ordered pair over pairwise-finite rows, unrounded."""
    cols = _numeric(df, exclude_id)
    fin, _ = _centered(df, cols)
    pairs = _pairs(cols)
    if len(pairs) > PAIRS_PER_PASS:
        n, _, shared = _wide_comoments(df, [fin[c[0]] for c in cols])
        at = {c[0]: k for k, c in enumerate(cols)}
        places = {(a[0], b[0]): (at[a[0]], at[b[0]]) for a, b in pairs}
        vals = {pair: float(shared[p] / (n[p] - 1)) if n[p] > 1 else None for pair, p in places.items()}
    else:
        r = _batched(df, [F.covar_samp(fin[a[0]], fin[b[0]]).alias(f"c{k}") for k, (a, b) in enumerate(pairs)])
        vals = {(a[0], b[0]): r[f"c{k}"] for k, (a, b) in enumerate(pairs)}
    rows = []
    for a in cols:
        for b in cols:
            rows.append((a[0], b[0], vals.get((a[0], b[0]), vals.get((b[0], a[0])))))
    return df.sparkSession.createDataFrame(rows, "x string, y string, cov double")


def high_correlations(matrix: DataFrame, warning: float = 0.8, critical: float = 0.9) -> DataFrame:
    """Each unordered pair once whose rounded |r| exceeds 0.8; above 0.9 is critical."""
    r = F.col("r")
    return (
        matrix.where((F.col("x_ordinal") < F.col("y_ordinal")) & r.isNotNull() & (F.abs(r) > warning))
        .select(
            "x",
            "y",
            "r",
            F.when(F.abs(r) > critical, "critical").otherwise("warning").alias("severity"),
        )
        .orderBy("x_ordinal", "y_ordinal")
    )


def key_relationships(
    matrix: DataFrame, k: int = 8, floor: float = 0.5, strong: float = 0.8, unique_pairs: bool = False
) -> DataFrame:
    """The k strongest off-diagonal cells with |r| >= 0.5.

    Both directions of a pair count as cells, as a heat map shows them;
    ``unique_pairs=True`` keeps each pair once (x before y in table order).
    """
    r = F.col("r")
    order = [F.abs(r).desc(), F.col("x_ordinal"), F.col("y_ordinal")]
    off_diagonal = (F.col("x_ordinal") < F.col("y_ordinal")) if unique_pairs else (F.col("x") != F.col("y"))
    top = matrix.where(off_diagonal & r.isNotNull() & (F.abs(r) >= floor)).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "x",
        "y",
        "r",
        F.when(F.abs(r) >= strong, "strong").otherwise("moderate").alias("strength"),
        F.when(r > 0, "positive").otherwise("negative").alias("direction"),
    )
