"""Per-column numeric reports: summary, histogram, skewness, outliers, variance.

Each report is one row (or ten rows, for the histogram) per column, so it is
built from the schema-sized results of :mod:`tabprobe.operators.stats` and
returned as a small Spark DataFrame with an explicit schema.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.config import DEFAULT, Thresholds
from tabprobe.session import collect_one
from tabprobe.functions import (
    fields,
    finite,
    is_id,
    is_missing,
    is_numeric_type,
    numeric_columns,
    one_decimal_label,
    py_round_even,
    type_name,
)
from tabprobe.operators.stats import ColumnStats, profile_numeric, profile_table

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)

BIN_TYPE = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def _names(df: DataFrame, exclude_id: bool) -> list[str]:
    return [n for n, _ in numeric_columns(df, exclude_id=exclude_id)]


def summary_row(s: ColumnStats) -> tuple:
    return (
        s.name,
        s.ordinal,
        py_round_even(s.mean),
        py_round_even(s.median),
        py_round_even(s.std),
        s.min,
        s.max,
    )


def bins_of(s: ColumnStats) -> list[tuple]:
    """(bin, lower, upper, label, count) for the ten bins of one column."""
    e = s.edges
    return [
        (j, e[j], e[j + 1], f"{one_decimal_label(e[j])}-{one_decimal_label(e[j + 1])}", s.hist[j])
        for j in range(len(e) - 1)
    ]


def numeric_summary(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Mean, median and sample deviation (rounded to 2 decimals), min and max.

    Over finite values of each numeric column that has at least one; the median
    is exact (mean of the two middle values for an even count).
    """
    stats = profile_numeric(df, _names(df, exclude_id), quantiles=(0.5,))
    rows = [summary_row(s) for s in stats if s.n > 0]
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def histogram(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Ten equal-width bins per numeric column with a finite value, empty bins included."""
    stats = profile_numeric(df, _names(df, exclude_id), histogram=True)
    rows = [(s.name, *b) for s in stats if s.n > 0 for b in bins_of(s)]
    return df.sparkSession.createDataFrame(rows, HISTOGRAM_SCHEMA)


def summary_with_bins(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Summary and histogram of every numeric column in three scans of ``df``."""
    stats = profile_numeric(df, _names(df, exclude_id), quantiles=(0.5,), histogram=True)
    schema = T.StructType(SUMMARY_SCHEMA.fields + [T.StructField("bins", T.ArrayType(BIN_TYPE))])
    rows = [
        (*summary_row(s), [(b[0], b[3], b[4]) for b in bins_of(s)]) for s in stats if s.n > 0
    ]
    return df.sparkSession.createDataFrame(rows, schema)


def skewness(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Bias-corrected sample skewness g1 * sqrt(n(n-1)) / (n-2), unrounded."""
    stats = profile_numeric(df, _names(df, exclude_id))
    schema = "column_name string, n bigint, skewness double"
    return df.sparkSession.createDataFrame([(s.name, s.n, s.skewness) for s in stats], schema)


def zscore_outliers(df: DataFrame, thresholds: Thresholds = DEFAULT, exclude_id: bool = True) -> DataFrame:
    """Values with |z| > 3 (sample deviation) per column with a non-zero deviation."""
    stats = profile_numeric(df, _names(df, exclude_id), outliers=True, z=thresholds.z)
    rows = [
        (s.name, s.n, s.outliers, s.outlier_pct, s.outlier_pct > thresholds.outlier_pct)
        for s in stats
        if s.n >= 2 and s.std
    ]
    schema = "column_name string, n bigint, outliers bigint, outlier_pct double, fires boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def low_variance(df: DataFrame, thresholds: Thresholds = DEFAULT, exclude_id: bool = True) -> DataFrame:
    """Constant or two-valued columns, and columns with a tiny coefficient of variation."""
    stats = profile_numeric(df, _names(df, exclude_id), distinct=True)
    rows = []
    for s in stats:
        if s.n == 0:
            continue
        cv = s.std / abs(s.mean) if s.std is not None and s.mean else None
        near = s.near_constant
        low = (not near) and bool(s.mean) and cv is not None and cv < thresholds.low_cv
        rows.append((s.name, s.distinct, s.mean, s.std, cv, near, low))
    schema = (
        "column_name string, distinct bigint, mean double, std double, cv double, "
        "near_constant boolean, low_cv boolean"
    )
    return df.sparkSession.createDataFrame(rows, schema)


COLUMN_STATISTICS_SCHEMA = (
    "column_name string, ordinal int, data_type string, is_id boolean, rows bigint, "
    "missing bigint, finite bigint, distinct bigint, mean double, std double, min double, "
    "max double, skewness double, outliers bigint"
)


def column_statistics(df: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """One unrounded statistics row per column, the basis of the rules and the score."""
    ts = profile_table(df, None, outliers=True, distinct=True, z=thresholds.z)
    by_name = {s.name: s for s in ts.numeric}
    rows = []
    for name, ordinal, dt in ts.columns:
        s = by_name.get(name)
        base = (name, ordinal, type_name(dt), is_id(name), ts.rows, ts.missing[name])
        if s is None:
            rows.append(base + (None,) * 8)
        else:
            out = s.outliers if s.outliers is not None else 0
            rows.append(base + (s.n, s.distinct, s.mean, s.std, s.min, s.max, s.skewness, out))
    return df.sparkSession.createDataFrame(rows, COLUMN_STATISTICS_SCHEMA)


def approx_quantile_summary(df: DataFrame, rank_error: float = 0.01, exclude_id: bool = True) -> DataFrame:
    """Quartiles and median within ``rank_error * n`` ranks, in one scan.

    Uses Spark's Greenwald-Khanna sketch (``percentile_approx``) with ten times
    the requested accuracy; its memory does not grow with the data.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    aggs = []
    cols = [(f.name, f.dataType) for _, f in fields(df) if is_numeric_type(f.dataType)]
    cols = [(n, dt) for n, dt in cols if not (exclude_id and is_id(n))]
    for k, (name, dt) in enumerate(cols):
        f = finite(name, dt)
        aggs += [
            F.count(f).alias(f"n{k}"),
            F.percentile_approx(f, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"q{k}"),
        ]
    spark = df.sparkSession
    schema = "column_name string, n bigint, q1 double, median double, q3 double"
    if not aggs:
        return spark.createDataFrame([], schema)
    r = collect_one(df.agg(*aggs))
    rows = [(name, r[f"n{k}"], *r[f"q{k}"]) for k, (name, _) in enumerate(cols) if r[f"n{k}"] > 0]
    return spark.createDataFrame(rows, schema)


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column (NULL, or NaN in floating columns) and in total."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in fields(df)
    ]
    r = collect_one(df.agg(*aggs))
    per = [(f.name, i, r[f"m{i}"]) for i, f in fields(df)]
    total = sum(m for _, _, m in per)
    cells = r["rows"] * len(per)
    rows = [(n, i, m, total, cells) for n, i, m in per]
    schema = "column_name string, ordinal int, missing bigint, total_missing bigint, cells bigint"
    return df.sparkSession.createDataFrame(rows, schema)
