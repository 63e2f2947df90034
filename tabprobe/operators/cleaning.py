"""Default cleaning: duplicates, sparse columns, numeric and text gaps.

Each step is a DataFrame-to-DataFrame function. :func:`clean` chains them and
stores the deduplicated rows once (checkpoint), so the statistics pass and the
final projection read that copy instead of shuffling the input again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.config import DEFAULT, Thresholds
from tabprobe.functions import col, fields, is_floating_type, is_missing, is_numeric_type, is_text_type
from tabprobe.operators.stats import profile_numeric, profile_table
from tabprobe.session import collect_one, materialize

STRATEGIES = ("median", "mean")
COPIES = "__copies"


def _dedup_keys(df: DataFrame) -> list:
    """Grouping keys for whole-row equality; a map compares by its sorted entries."""
    keys = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, T.MapType):
            keys.append(F.array_sort(F.map_entries(col(f.name))).alias(f"__entries{i}"))
        else:
            keys.append(col(f.name))
    return keys


def _distinct_rows(df: DataFrame, with_copies: bool = False) -> DataFrame:
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps and not with_copies:
        return df.dropDuplicates()
    aggs = [F.first(col(m)).alias(m) for m in maps]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias(COPIES))
    grouped = df.groupBy(*_dedup_keys(df)).agg(*aggs)
    out = [col(f.name) for f in df.schema.fields] + ([col(COPIES)] if with_copies else [])
    return grouped.select(*out)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN.

    Spark groups on every column with a map-side partial aggregate, so many
    copies of one row collapse before the shuffle. Map columns, which Spark
    cannot group on, compare by their sorted entries.
    """
    return _distinct_rows(df)


@dataclass
class SparseResult:
    report: DataFrame
    table: DataFrame
    kept: list[str]
    dropped: list[str]


def _sparse_decision(rows: int, present: dict[str, int], threshold: float):
    limit = math.floor(rows * threshold)
    return limit, {name: p >= limit for name, p in present.items()}


def drop_sparse_columns(df: DataFrame, threshold: float = DEFAULT.drop_threshold) -> SparseResult:
    """Keep a column when its present values (not NULL, not NaN) reach floor(rows * threshold)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~is_missing(f.name, f.dataType)).alias(f"p{i}") for i, f in fields(df)
    ]
    r = collect_one(df.agg(*aggs))
    present = {f.name: r[f"p{i}"] for i, f in fields(df)}
    limit, keep = _sparse_decision(r["rows"], present, threshold)
    rows = [(f.name, i, present[f.name], limit, keep[f.name]) for i, f in fields(df)]
    report = df.sparkSession.createDataFrame(
        rows, "column_name string, ordinal int, present bigint, limit bigint, kept boolean"
    )
    kept = [f.name for f in df.schema.fields if keep[f.name]]
    dropped = [f.name for f in df.schema.fields if not keep[f.name]]
    return SparseResult(report, df.select(*[col(n) for n in kept]), kept, dropped)


def fill_expr(name: str, dt, value: float | None):
    c = col(name)
    gap = c.isNull() | F.isnan(c) if is_floating_type(dt) else c.isNull()
    if value is None:
        return c.cast("double").alias(name)
    return F.when(gap, F.lit(float(value))).otherwise(c.cast("double")).alias(name)


def fill_values(df: DataFrame, columns: list[str], strategy: str = "median") -> dict[str, float | None]:
    """Median or mean of each column's finite values (None when it has none)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown fill strategy {strategy!r}; use 'median' or 'mean'")
    q = (0.5,) if strategy == "median" else ()
    stats = profile_numeric(df, columns, quantiles=q)
    return {s.name: (s.median if strategy == "median" else s.mean) for s in stats}


def impute_numeric(df: DataFrame, strategy: str = "median", columns: list[str] | None = None) -> DataFrame:
    """Fill NULL and NaN of every numeric column (id included) with its median or mean.

    Numeric columns become double; infinities stay; a column with no finite
    value keeps its gaps.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    values = fill_values(df, columns, strategy)
    return apply_fills(df, values)


def apply_fills(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    out = []
    for f in df.schema.fields:
        if f.name in values:
            out.append(fill_expr(f.name, f.dataType, values[f.name]))
        else:
            out.append(col(f.name))
    return df.select(*out)


def fill_categorical(df: DataFrame, value: str = "Unknown") -> DataFrame:
    """NULL in every text column becomes ``value``; nothing else changes."""
    return df.select(
        *[
            F.coalesce(col(f.name), F.lit(value)).alias(f.name) if is_text_type(f.dataType) else col(f.name)
            for f in df.schema.fields
        ]
    )


@dataclass
class CleanResult:
    """The cleaned table and what cleaning did."""

    table: DataFrame
    rows_before: int
    rows_after: int
    duplicates_removed: int
    columns_before: list[str]
    columns_after: list[str]
    dropped_columns: list[str] = field(default_factory=list)
    fills: dict[str, float | None] = field(default_factory=dict)


def clean(
    df: DataFrame,
    fill_strategy: str = "median",
    drop_threshold: float = DEFAULT.drop_threshold,
    remove_duplicates: bool = True,
    thresholds: Thresholds | None = None,
) -> CleanResult:
    """Deduplicate, drop sparse columns, fill numeric gaps, then text gaps with ``Unknown``.

    Every step reads the previous one's result. The deduplicated rows are
    stored once; one statistics pass over them serves both the sparse-column
    decision and the fill values.
    """
    if fill_strategy not in STRATEGIES:
        raise ValueError(f"unknown fill strategy {fill_strategy!r}; use 'median' or 'mean'")
    if thresholds is not None:
        drop_threshold = thresholds.drop_threshold
    columns_before = [f.name for f in df.schema.fields]
    q = (0.5,) if fill_strategy == "median" else ()
    if remove_duplicates:
        # one grouping both removes copies and counts them; the copies are summed in the profile's first pass
        counted = materialize(_distinct_rows(df, with_copies=True))
        base = counted.drop(COPIES)
        numeric = [f.name for f in base.schema.fields if is_numeric_type(f.dataType)]
        ts = profile_table(counted, numeric, extra={"rows_before": F.sum(COPIES)}, quantiles=q)
        ts.missing.pop(COPIES, None)
        rows_before = ts.extra["rows_before"] or 0
    else:
        base = df
        numeric = [f.name for f in base.schema.fields if is_numeric_type(f.dataType)]
        ts = profile_table(base, numeric, quantiles=q)
        rows_before = ts.rows
    if rows_before == 0:
        return CleanResult(df, 0, 0, 0, columns_before, columns_before)
    rows = ts.rows
    present = {name: rows - m for name, m in ts.missing.items()}
    _, keep = _sparse_decision(rows, present, drop_threshold)
    fills = {
        s.name: (s.median if fill_strategy == "median" else s.mean) for s in ts.numeric if keep[s.name]
    }
    out = []
    for f in base.schema.fields:
        if not keep[f.name]:
            continue
        if f.name in fills:
            out.append(fill_expr(f.name, f.dataType, fills[f.name]))
        elif is_text_type(f.dataType):
            out.append(F.coalesce(col(f.name), F.lit("Unknown")).alias(f.name))
        else:
            out.append(col(f.name))
    table = base.select(*out)
    return CleanResult(
        table=table,
        rows_before=rows_before,
        rows_after=rows,
        duplicates_removed=rows_before - rows,
        columns_before=columns_before,
        columns_after=[f.name for f in base.schema.fields if keep[f.name]],
        dropped_columns=[f.name for f in base.schema.fields if not keep[f.name]],
        fills=fills,
    )


CLEANING_SUMMARY_SCHEMA = (
    "rows_before bigint, rows_after bigint, duplicates_removed bigint, columns_before int, "
    "columns_after int, dropped_columns array<string>, nulls_left bigint"
)


def cleaning_summary(result: CleanResult) -> DataFrame:
    """One row: rows and columns before and after, duplicates removed and gaps left."""
    t = result.table
    gaps = [F.count_if(is_missing(f.name, f.dataType)) for f in t.schema.fields]
    nulls_left = sum(gaps, F.lit(0)) if gaps else F.lit(0)
    return t.agg(nulls_left.cast("bigint").alias("nulls_left")).select(
        F.lit(result.rows_before).cast("bigint").alias("rows_before"),
        F.lit(result.rows_after).cast("bigint").alias("rows_after"),
        F.lit(result.duplicates_removed).cast("bigint").alias("duplicates_removed"),
        F.lit(len(result.columns_before)).cast("int").alias("columns_before"),
        F.lit(len(result.columns_after)).cast("int").alias("columns_after"),
        F.array(*[F.lit(c) for c in result.dropped_columns]).cast("array<string>").alias("dropped_columns"),
        "nulls_left",
    )

