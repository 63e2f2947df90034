"""Table-level profile and a deterministic preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.functions import col, py_round_even, type_name


def stored_bytes(df: DataFrame) -> int | None:
    """Total size of the files behind ``df``, one size per distinct file.

    Reads only the hidden ``_metadata`` column, so no data pages are decoded.
    """
    try:
        meta = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
    except Exception:
        return None
    r = meta.distinct().agg(F.sum("s").alias("b")).collect()[0]["b"]
    return int(r) if r is not None else 0


def table_profile(df: DataFrame) -> DataFrame:
    """rows, columns, column names and Spark type names, and stored size in KB."""
    rows = df.count()
    size = stored_bytes(df)
    names = [f.name for f in df.schema.fields]
    types = [type_name(f.dataType) for f in df.schema.fields]
    kb = py_round_even(size / 1024.0, 2) if size is not None else None
    return df.sparkSession.createDataFrame(
        [(rows, len(names), names, types, kb)],
        "rows bigint, columns int, column_names array<string>, column_types array<string>, size_kb double",
    )


def preview(df: DataFrame, n: int = 5, key: str | None = "id") -> DataFrame:
    """The first n rows under a total order: ``key`` first, then every column in table order.

    NULLs sort first and NaN after every number. Spark picks the rows with a
    bounded top-k (``TakeOrderedAndProject``), never a full sort.
    """
    names = [f.name for f in df.schema.fields]
    order_cols = ([key] if key in names else []) + [c for c in names if c != key]
    order = [col(c).asc_nulls_first() for c in order_cols]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *[col(c) for c in names])

