"""Value counts of text columns, exact and approximate.

All text columns share one ``unpivot`` and one ``groupBy``. Grouping is
partial-then-final, so a value that fills a third of a column is combined on
the map side and never lands whole in one task. Results stay distributed: a
breakdown can be as large as its input and is never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from tabprobe.functions import col, fields, is_id, is_text_type, partition_counts, round_even
from tabprobe.session import collect_one


def _text(df: DataFrame, exclude_id: bool = True) -> list[tuple[str, int]]:
    return [
        (f.name, i)
        for i, f in fields(df)
        if is_text_type(f.dataType) and not (exclude_id and is_id(f.name))
    ]


def long_values(df: DataFrame, columns: list[tuple[str, int]]) -> DataFrame:
    """(ordinal, column_name, value) for every cell of the given columns, nulls kept."""
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("ordinal"), F.lit(n).alias("column_name"), col(n).cast("string").alias("value"))
            for n, i in columns
        ]
    )
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, columns: list[tuple[str, int]]) -> DataFrame:
    """(ordinal, column_name, value, count) per distinct value, null included."""
    return long_values(df, columns).groupBy("ordinal", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def categorical_breakdown(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Count and share of every distinct value of every text column, no cap.

    ``label`` is the value or ``Missing`` for null; ``is_missing`` keeps a
    literal text ``Missing`` apart from null.
    """
    cols = _text(df, exclude_id)
    schema = (
        "column_name string, value string, is_missing boolean, label string, count bigint, percentage double"
    )
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    rows = df.count()
    counts = value_counts(df, cols)
    pct = F.lit(100.0) * F.col("count") / F.lit(rows) if rows else F.lit(None).cast("double")
    return counts.select(
        "column_name",
        "value",
        F.col("value").isNull().alias("is_missing"),
        F.coalesce("value", F.lit("Missing")).alias("label"),
        F.col("count").cast("bigint").alias("count"),
        round_even(pct, 2).alias("percentage"),
    )


def categorical_cardinality(df: DataFrame, exclude_id: bool = True) -> DataFrame:
    """Distinct values per text column, null counted as one value."""
    cols = _text(df, exclude_id)
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("unique_values", T.LongType()),
        ]
    )
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    distinct = long_values(df, cols).distinct()
    counted = distinct.groupBy("ordinal", "column_name").agg(F.count(F.lit(1)).alias("unique_values"))
    names = df.sparkSession.createDataFrame([(n, i) for n, i in cols], "column_name string, ordinal int")
    return (
        names.join(counted.drop("column_name"), "ordinal", "left")
        .select("column_name", "ordinal", F.coalesce("unique_values", F.lit(0)).cast("bigint").alias("unique_values"))
        .orderBy("ordinal")
    )


EXACT_BELOW = 1000
"""Columns whose sketch estimate is below this are recounted exactly."""


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct non-null values per column by HyperLogLog, exact for small counts.

    One scan builds a DataSketches HLL sketch per column (relative error about
    1.04 / sqrt(2 ** lg_k), 0.8% by default; memory fixed per column). A second,
    grouped scan recounts exactly only the columns the sketch puts below
    ``EXACT_BELOW``, which hold few groups by construction.
    """
    cols = [(f.name, i) for i, f in fields(df)]
    aggs = []
    for k, (name, _) in enumerate(cols):
        c = col(name).cast("string")
        aggs += [
            F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(f"a{k}"),
            F.max(c.isNull()).alias(f"h{k}"),
            F.max(c == F.lit("")).alias(f"e{k}"),
        ]
    r = collect_one(df.agg(*aggs))
    # the sketch skips empty strings, which are values here
    est = {name: r[f"a{k}"] + (1 if r[f"e{k}"] else 0) for k, (name, _) in enumerate(cols)}
    has_null = {name: bool(r[f"h{k}"]) for k, (name, _) in enumerate(cols)}
    small = [(n, i) for n, i in cols if est[n] < EXACT_BELOW]
    if small:
        exact = (
            long_values(df, small)
            .where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name")
            .count()
            .collect()
        )
        for n, _ in small:
            est[n] = 0
        for row in exact:
            est[row["column_name"]] = row["count"]
    rows = [(n, i, est[n], has_null[n]) for n, i in cols]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, ordinal int, approx_distinct bigint, has_null boolean"
    )


def frequent_values(df: DataFrame, support: float = 0.0075) -> DataFrame:
    """Values holding at least ``support`` of the rows, per column, with exact counts.

    No full breakdown is built. Each partition counts with ``2 / support``
    counters per column, however many values it has, and misses at most
    ``support / 2`` of its own rows of any value. So a value reaching ``support``
    overall must have reported counts of ``support / 2`` of all rows. At most
    ``2 / support`` values per column pass that test (267 at the default), so
    the candidates are a proven-small list: it is collected, broadcast, and
    only those values are counted exactly. Values are compared as text; nulls
    are ignored.
    """
    spark = df.sparkSession
    names = [f.name for f in df.schema.fields]
    keys = [f"c{i}" for i in range(len(names))]
    text = df.select(*[col(n).cast("string").alias(k) for n, k in zip(names, keys)])
    counters = math.ceil(2 / support)
    rows = df.count()
    cloudpickle.register_pickle_by_value(partition_counts)
    reported = text.mapInPandas(
        lambda it: partition_counts.frequent_in_partition(it, keys, counters),
        "column_name string, value string, local bigint",
    )
    candidates = (
        reported.groupBy("column_name", "value")
        .agg(F.sum("local").alias("reported"))
        .where(F.col("reported") >= F.lit(support / 2 * rows))
        .collect()
    )
    by_key = dict(zip(keys, names))
    cand = spark.createDataFrame(
        [(by_key[r["column_name"]], r["value"]) for r in candidates], "column_name string, value string"
    )
    cells = long_values(df, [(n, i) for i, n in enumerate(names, start=1)])
    return (
        cells.join(F.broadcast(cand), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .where(F.col("approx_count") >= F.lit(support * rows))
        .select("column_name", "value", F.col("approx_count").cast("bigint").alias("approx_count"))
    )
