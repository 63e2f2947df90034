"""Numeric column statistics computed in a fixed, small number of scans.

The plan does not grow with the number of columns:

* pass 1 is one global aggregate over every requested column: counts, mean,
  sample deviation, skewness, min and max;
* pass 2 depends on pass 1's literals. Every finite value is tagged with its
  ten-bin histogram index, a fine bin index (``FINE_BINS`` equal-width bins
  between min and max), and whether it is a z-score outlier or lies strictly
  between min and max; one ``groupBy`` on those tags yields the histograms,
  the outlier and two-value counts, and a fine histogram with exact per-bin
  min and max. Its size is bounded by columns x bins, whatever the data size;
* an exact quantile walks the fine histogram to the bin that holds its rank.
  Binning is monotone, so that bin's [min, max] holds exactly its rows. One more
  scan takes the values of those bins out of the table; sorting them gives the
  value at the rank. Bins too large for one task are stored and split again on
  their own range first. One row per rank reaches the driver.

Only schema-sized results (one row per column) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions import col, fields, finite, is_missing, is_numeric_type
from tabprobe.session import collect_one, materialize, wide_aggregates

FINE_BINS = 1024
"""Fine bins per column that first locate a quantile's rank."""

BRACKET_BINS = 65_536
"""Bins that each later round splits the bracket around a rank into."""

SORTED_VALUES = 1_000_000
"""Most values around a rank that one task sorts; larger brackets are split first."""

HIST_BINS = 10


@dataclass
class ColumnStats:
    """Statistics of one column over its finite values (numeric columns only)."""

    name: str
    ordinal: int
    dtype: T.DataType
    rows: int = 0
    missing: int = 0
    n: int = 0
    mean: float | None = None
    std: float | None = None
    min: float | None = None
    max: float | None = None
    skew_pop: float | None = None
    outliers: int | None = None
    between: int | None = None
    distinct: int | None = None
    hist: list[int] | None = None
    edges: list[float] | None = None
    quantiles: dict[float, float | None] = field(default_factory=dict)
    raw_min: float | None = None

    @property
    def skewness(self) -> float | None:
        """Bias-corrected sample skewness; NULL for n < 3 or a constant column."""
        n = self.n
        if n < 3 or self.skew_pop is None or math.isnan(self.skew_pop):
            return None
        return self.skew_pop * math.sqrt(n * (n - 1)) / (n - 2)

    @property
    def near_constant(self) -> bool:
        """Deviation 0, or at most two distinct values (nothing strictly inside the range)."""
        if self.n == 0:
            return False
        if self.std is not None and self.std == 0:
            return True
        if self.distinct is not None:
            return self.distinct <= 2
        return self.between == 0

    @property
    def outlier_pct(self) -> float | None:
        if self.n == 0 or self.outliers is None:
            return None
        return 100.0 * self.outliers / self.n

    @property
    def median(self) -> float | None:
        return self.quantiles.get(0.5)


def histogram_edges(lo: float, hi: float, bins: int = HIST_BINS) -> list[float]:
    """Equal-width edges; a single value is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    return [lo + i * width for i in range(bins)] + [hi]


def _bin_index(x, edges: list[float]):
    """Number of inner edges <= x: bins hold their left edge, the last also its right.

    The arithmetic guess floor((x - lo) / width) can be one bin off next to an
    edge, so it is checked against the exact edge values on both sides. Where
    neighbouring doubles are not much closer than the edges, the edges are counted.
    """
    bins = len(edges) - 1
    if edges[-1] - edges[0] < 1e-9 * max(abs(edges[0]), abs(edges[-1])) or edges[-1] - edges[0] < 1e-300:
        return sum(((x >= F.lit(e)).cast("int") for e in edges[1:-1]), F.lit(0))
    lo, width = edges[0], (edges[-1] - edges[0]) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    # edge i is lo + i * width, evaluated with the same double operations as histogram_edges
    upper = F.lit(lo) + (guess + 1).cast("double") * F.lit(width)
    lower = F.lit(lo) + guess.cast("double") * F.lit(width)
    return (
        F.when((guess < bins - 1) & (x >= upper), guess + 1)
        .when((guess > 0) & (x < lower), guess - 1)
        .otherwise(guess)
    )


def _fine_bin(x, lo: float, hi: float):
    """Monotone bin index in [0, FINE_BINS) over [lo, hi]."""
    if not hi > lo:
        return F.lit(0)
    if hi - lo < 1e-300:
        return F.when(x > F.lit(lo), FINE_BINS - 1).otherwise(0)
    scale = FINE_BINS / (hi - lo)
    return F.least(F.floor((x - F.lit(lo)) * F.lit(scale)), F.lit(FINE_BINS - 1)).cast("int")


@dataclass
class _Target:
    """One rank of one column, and the bracket of values that holds it."""

    k: int
    rank: int
    lo: float = 0.0
    hi: float = 0.0
    below: int = 0
    held: int = 0
    value: float | None = None

    @property
    def resolved(self) -> bool:
        return self.value is not None

    def locate(self, bins: list[tuple[int, int, float, float]]) -> None:
        """Narrow the bracket to the fine bin (index, count, min, max) that holds the rank."""
        cum = 0
        for _, c, lo, hi in sorted(bins):
            if cum + c > self.rank:
                self.lo, self.hi, self.below, self.held = lo, hi, cum, c
                return
            cum += c


@dataclass
class TableStats:
    """Row count, per-column missing counts and numeric statistics of one table."""

    rows: int
    columns: list[tuple[str, int, T.DataType]]
    missing: dict[str, int]
    numeric: list[ColumnStats]
    extra: dict = field(default_factory=dict)

    @property
    def missing_cells(self) -> int:
        return sum(self.missing.values())

    @property
    def cells(self) -> int:
        return self.rows * len(self.columns)


def profile_table(
    df: DataFrame, columns: list[str] | None = None, extra: dict | None = None, **options
) -> TableStats:
    """:func:`profile_numeric` plus the missing count of every column, in the same scans.

    ``extra`` maps names to further aggregate expressions computed in the
    first pass; their values are returned in ``TableStats.extra``.
    """
    missing: dict = {"__extra__": dict(extra or {})}
    numeric = profile_numeric(df, columns, _missing_out=missing, **options)
    extra_values = missing.pop("__extra__")
    cols = [(f.name, i, f.dataType) for i, f in fields(df)]
    rows = numeric[0].rows if numeric else None
    if rows is None:
        rows = missing.pop("__rows__")
    missing.pop("__rows__", None)
    return TableStats(rows, cols, missing, numeric, extra_values)


def profile_numeric(
    df: DataFrame,
    columns: list[str] | None = None,
    *,
    _missing_out: dict | None = None,
    quantiles: tuple[float, ...] | dict[str, tuple[float, ...]] = (),
    histogram: bool = False,
    outliers: bool = False,
    two_value: bool = False,
    distinct: bool = False,
    raw_min: bool = False,
    z: float = 3.0,
) -> list[ColumnStats]:
    """Statistics of the named numeric columns (default: all), in table order.

    ``quantiles`` applies to every column, or maps column names to their own
    probabilities. ``raw_min`` also records the minimum over all values,
    infinities included (``ColumnStats.raw_min``).
    """
    ordinals = {f.name: (i, f.dataType) for i, f in fields(df)}
    if columns is None:
        columns = [f.name for _, f in fields(df) if is_numeric_type(f.dataType)]
    stats = [ColumnStats(c, ordinals[c][0], ordinals[c][1]) for c in columns]
    if not stats and _missing_out is None:
        return stats
    fin = {s.name: finite(s.name, s.dtype) for s in stats}

    # ---- pass 1: moments, one global aggregate for all columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k, s in enumerate(stats):
        f = fin[s.name]
        aggs += [
            F.count(f).alias(f"n{k}"),
            F.avg(f).alias(f"mean{k}"),
            F.stddev_samp(f).alias(f"std{k}"),
            F.min(f).alias(f"min{k}"),
            F.max(f).alias(f"max{k}"),
            F.skewness(f).alias(f"skew{k}"),
            F.count_if(is_missing(s.name, s.dtype)).alias(f"miss{k}"),
        ]
        if raw_min:
            aggs.append(F.min(col(s.name).cast("double")).alias(f"rawmin{k}"))
    extra = _missing_out.get("__extra__", {}) if _missing_out is not None else {}
    if _missing_out is not None:
        aggs += [
            F.count_if(is_missing(f.name, f.dataType)).alias(f"allmiss{i}") for i, f in fields(df)
        ]
        aggs += [e.alias(f"extra_{name}") for name, e in extra.items()]
    r1 = collect_one(df.agg(*aggs))
    if _missing_out is not None:
        _missing_out["__rows__"] = r1["rows"]
        _missing_out["__extra__"] = {name: r1[f"extra_{name}"] for name in extra}
        for i, f in fields(df):
            _missing_out[f.name] = r1[f"allmiss{i}"]
    targets: dict[tuple[int, int], _Target] = {}
    wanted: list[tuple[int, float, int, int, float]] = []
    for k, s in enumerate(stats):
        s.rows = r1["rows"]
        s.n = r1[f"n{k}"]
        s.missing = r1[f"miss{k}"]
        s.mean, s.std = r1[f"mean{k}"], r1[f"std{k}"]
        s.min, s.max, s.skew_pop = r1[f"min{k}"], r1[f"max{k}"], r1[f"skew{k}"]
        if raw_min:
            s.raw_min = r1[f"rawmin{k}"]
        if s.n > 0 and histogram:
            s.edges = histogram_edges(s.min, s.max)
        probs = quantiles.get(s.name, ()) if isinstance(quantiles, dict) else quantiles
        for p in probs:
            if s.n == 0:
                s.quantiles[p] = None
                continue
            pos = p * (s.n - 1)
            i0 = math.floor(pos)
            i1 = min(i0 + 1, s.n - 1) if pos > i0 else i0
            wanted.append((k, p, i0, i1, pos - i0))
            for r in (i0, i1):
                targets.setdefault((k, r), _Target(k, r, s.min, s.max))

    # ---- pass 2: one grouped pass over tags that depend on pass 1
    live = [(k, s) for k, s in enumerate(stats) if s.n > 0]
    quant_cols = {t.k for t in targets.values()}
    if live and (outliers or two_value) and not (histogram or quant_cols):
        # only counts are needed: one global aggregate, no grouping
        aggs = []
        for k, s in live:
            f = fin[s.name]
            if outliers and s.std:
                aggs.append(F.count_if(F.abs((f - F.lit(s.mean)) / F.lit(s.std)) > F.lit(z)).alias(f"o{k}"))
            if two_value:
                aggs.append(F.count_if((f > F.lit(s.min)) & (f < F.lit(s.max))).alias(f"m{k}"))
        r2 = collect_one(df.agg(*aggs)).asDict() if aggs else {}
        for k, s in live:
            s.outliers = r2.get(f"o{k}", 0) if outliers else None
            s.between = r2.get(f"m{k}") if two_value else None
    elif live and (histogram or outliers or two_value or quant_cols):
        values = df.select(*[fin[s.name].alias(f"v{k}") for k, s in live])
        tags, parts = [], []
        for k, s in live:
            f = F.col(f"v{k}")
            hb = _bin_index(f, s.edges) if histogram else F.lit(0)
            fb = _fine_bin(f, s.min, s.max) if k in quant_cols else F.lit(0)
            if outliers and s.std:
                of = F.abs((f - F.lit(s.mean)) / F.lit(s.std)) > F.lit(z)
            else:
                of = F.lit(False)
            mf = (f > F.lit(s.min)) & (f < F.lit(s.max)) if two_value else F.lit(False)
            tags += [f, hb.cast("int").alias(f"h{k}"), fb.alias(f"b{k}"), of.alias(f"o{k}"), mf.alias(f"m{k}")]
            parts.append(
                F.struct(
                    F.lit(k).alias("k"),
                    F.col(f"v{k}").alias("x"),
                    F.col(f"h{k}").alias("h"),
                    F.col(f"b{k}").alias("b"),
                    F.col(f"o{k}").alias("o"),
                    F.col(f"m{k}").alias("m"),
                )
            )
        with wide_aggregates(df.sparkSession):
            groups = (
                values.select(*tags)
                .select(F.inline(F.array(*parts)))
                .where(F.col("x").isNotNull())
                .groupBy("k", "h", "b", "o", "m")
                .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
                .collect()
            )
        fine: dict[int, dict[int, list]] = {}
        for k, s in live:
            s.hist = [0] * HIST_BINS if histogram else None
            s.outliers = 0 if outliers else None
            s.between = 0 if two_value else None
        for g in groups:
            s = stats[g["k"]]
            c = g["c"]
            if histogram:
                s.hist[g["h"]] += c
            if outliers and g["o"]:
                s.outliers += c
            if two_value and g["m"]:
                s.between += c
            if g["k"] in quant_cols:
                acc = fine.setdefault(g["k"], {}).setdefault(g["b"], [0, g["lo"], g["hi"]])
                acc[0] += c
                acc[1] = min(acc[1], g["lo"])
                acc[2] = max(acc[2], g["hi"])
        for t in targets.values():
            bins = [(b, v[0], v[1], v[2]) for b, v in fine.get(t.k, {}).items()]
            t.locate(bins)

    _resolve_quantiles(df, stats, fin, list(targets.values()))
    for k, p, i0, i1, frac in wanted:
        v0, v1 = targets[(k, i0)].value, targets[(k, i1)].value
        stats[k].quantiles[p] = v0 if v0 == v1 or frac == 0 else v0 + (v1 - v0) * frac

    if distinct:
        _distinct_counts(df, stats, fin)
    return stats


def _resolve_quantiles(df, stats, fin, targets: list[_Target]) -> None:
    """Find the value at every target rank exactly, with one scan of the table."""
    for t in targets:
        if t.lo == t.hi:
            t.value = t.lo
    wide = [t for t in targets if not t.resolved]
    if not wide:
        return
    near = _values_near(df, stats, fin, wide)
    if any(t.held > SORTED_VALUES for t in wide):
        near = materialize(near)
    while large := [t for t in wide if t.held > SORTED_VALUES and t.lo < t.hi]:
        _narrow(near, wide, large)
    _sort_brackets(near, wide)


def _values_near(df, stats, fin, wide: list[_Target]) -> DataFrame:
    """The values inside each bracket: ``t``, the bracket's place in ``wide``, and ``x``."""
    parts = []
    for ti, t in enumerate(wide):
        f = fin[stats[t.k].name]
        inside = (f >= F.lit(t.lo)) & (f <= F.lit(t.hi))
        parts.append(F.when(inside, F.struct(F.lit(ti).alias("t"), f.cast("double").alias("x"))))
    return df.select(F.explode(F.array(*parts)).alias("e")).where(F.col("e").isNotNull()).select("e.*")


def _own(values: list):
    """The entry of ``values`` for a row's bracket."""
    return F.element_at(F.array(*map(F.lit, values)), F.col("t") + 1)


def _at_ranks(counts: DataFrame, order: str, wide: list[_Target]) -> list:
    """The row of ``counts`` (``c`` values each) that holds each bracket's rank."""
    upto = F.sum("c").over(Window.partitionBy("t").orderBy(order))
    rank = _own([t.rank - t.below for t in wide])
    placed = counts.withColumn("before", upto - F.col("c"))
    return placed.where((F.col("before") <= rank) & (F.col("before") + F.col("c") > rank)).collect()


def _sort_brackets(near: DataFrame, wide: list[_Target]) -> None:
    """Read the value at each rank from the sorted values of its bracket."""
    inside = (F.col("x") >= _own([t.lo for t in wide])) & (F.col("x") <= _own([t.hi for t in wide]))
    found = _at_ranks(near.where(inside).groupBy("t", "x").agg(F.count(F.lit(1)).alias("c")), "x", wide)
    if len(found) < len(wide):
        raise ValueError("the table changed while its quantiles were read")
    for r in found:
        wide[r["t"]].value = r["x"]


def _scale(lo: float, hi: float) -> tuple[str, float, float]:
    """The scale on which a bracket is split evenly, and the bracket's ends on it.

    Signs are parted first, then magnitudes; values of like magnitude are split as they are.
    """
    if lo <= 0 <= hi:
        return "sign", float((lo > 0) - (lo < 0)), float((hi > 0) - (hi < 0))
    if max(abs(lo), abs(hi)) / 4 > min(abs(lo), abs(hi)):
        return "log", _signed_log(lo), _signed_log(hi)
    return "value", lo, hi


def _signed_log(x: float) -> float:
    return math.log(x) if x > 0 else -math.log(-x)


def _narrow(near: DataFrame, wide: list[_Target], large: list[_Target]) -> None:
    """Narrow every large bracket to the bin of its own range that holds the rank."""
    x, split = F.col("x"), [any(t is u for u in large) for t in wide]
    scales, starts, ends = zip(*(_scale(t.lo, t.hi) if s else ("value", 0.0, 1.0) for t, s in zip(wide, split)))
    on_scale = (
        F.when(_own(scales) == "sign", F.signum(x))
        .when(_own(scales) == "log", F.signum(x) * F.log(F.abs(x)))
        .otherwise(x)
    )
    share = (on_scale - _own(starts)) / (_own(ends) - _own(starts))
    inside = _own(split) & (x >= _own([t.lo for t in wide])) & (x <= _own([t.hi for t in wide]))
    counts = (
        near.where(inside)
        .withColumn("b", F.least(F.greatest(F.floor(share * BRACKET_BINS), F.lit(0)), F.lit(BRACKET_BINS - 1)))
        .groupBy("t", "b")
        .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    )
    found = _at_ranks(counts, "b", wide)
    if len(found) < len(large):
        raise ValueError("the table changed while its quantiles were read")
    for r in found:
        t = wide[r["t"]]
        t.lo, t.hi, t.below, t.held = r["lo"], r["hi"], t.below + r["before"], r["c"]


def _distinct_counts(df, stats, fin) -> None:
    """Exact distinct finite values per column: one unpivot, partial then final grouping."""
    live = [(k, s) for k, s in enumerate(stats) if s.n > 0]
    for s in stats:
        s.distinct = 0
    if not live:
        return
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), fin[s.name].alias("v")) for k, s in live])
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("v").isNotNull())
        .select("k", "v")
        .distinct()
        .groupBy("k")
        .count()
        .collect()
    )
    for r in counts:
        stats[r["k"]].distinct = r["count"]
