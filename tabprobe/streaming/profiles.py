"""The profile of a growing table, kept current without reading old rows again.

A profile has one row per column: counts, moments and sketches, all of which can be
merged. New rows are summarised by themselves and merged into the stored profile, so
a refresh costs what the new rows cost, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions import col, fields, finite, is_missing, is_numeric_type
from tabprobe.operators.stats import HIST_BINS
from tabprobe.session import wide_aggregates

QUANTILE_SIZE = 1600
"""Size of the quantile sketches: ranks are off by about 0.3% of the values, in some 40 KB a column."""

QUANTILES = 1000
"""Evenly spaced quantiles from which a report counts its bins."""

DISTINCT_BITS = 14
"""Size of the distinct sketches: counts are off by about 0.8%, and as good as exact below a few hundred."""

PROFILE_SCHEMA = (
    "column_name string, ordinal int, rows long, missing long, n long, mean double, m2 double, "
    "min double, max double, quantiles binary, seen binary"
)


def summarise(rows: DataFrame) -> DataFrame:
    """The profile of ``rows`` alone, from one scan. Infinities are neither missing nor part of the moments."""
    empty = F.lit(None)
    aggs = []
    for i, f in fields(rows):
        numeric = is_numeric_type(f.dataType)
        value = finite(f.name, f.dataType) + F.lit(0.0) if numeric else col(f.name)
        moments = {
            "n": F.count(value),
            "mean": F.avg(value),
            "m2": F.var_pop(value) * F.count(value),
            "min": F.min(value),
            "max": F.max(value),
            "quantiles": F.kll_sketch_agg_double(value, QUANTILE_SIZE),
        } if numeric else dict.fromkeys(("n", "mean", "m2", "min", "max", "quantiles"), empty)
        parts = {
            "column_name": F.lit(f.name),
            "ordinal": F.lit(i),
            "rows": F.count(F.lit(1)),
            "missing": F.count_if(is_missing(f.name, f.dataType)),
            **moments,
            "seen": F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS),
        }
        kinds = T.StructType.fromDDL(PROFILE_SCHEMA)
        aggs.append(F.struct(*(parts[k.name].cast(k.dataType).alias(k.name) for k in kinds)))
    return rows.agg(F.array(*aggs).alias("columns")).select(F.inline("columns"))


def merge(profiles: DataFrame) -> DataFrame:
    """One profile from the rows of several: that of all their tables together."""
    parts = F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "m2")))
    merged = profiles.groupBy("column_name", "ordinal").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.nullif(F.sum("n"), F.lit(0))).alias("mean"),
        parts.alias("parts"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).alias("quantiles"),
        F.hll_union_agg("seen").alias("seen"),
    )

    def add(total: Column, p: Column) -> Column:
        return total + p["m2"] + p["n"] * F.pow(p["mean"] - F.col("mean"), F.lit(2.0))

    m2 = F.when(F.col("n") > 0, F.aggregate("parts", F.lit(0.0), add))
    return merged.withColumn("m2", m2).select(*T.StructType.fromDDL(PROFILE_SCHEMA).names)


def report(profile: DataFrame) -> DataFrame:
    """What a profile says of each column, with its median and the counts of ten equal-width bins.

    Moments and bins are null for columns that are not numeric or hold no finite value.
    """
    there, single = F.col("n") > 0, F.col("min") == F.col("max")
    low = F.col("min") - F.when(single, 0.5).otherwise(0.0)
    width = (F.col("max") + F.when(single, 0.5).otherwise(0.0) - low) / HIST_BINS

    at = [F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)]
    evenly = F.kll_sketch_get_quantile_double("quantiles", F.array(*at))

    def held(i: int) -> Column:
        def inside(x: Column) -> Column:
            # a bin holds its left edge, the last one also its right edge
            return ((x >= low + i * width) | F.lit(i == 0)) & ((x < low + (i + 1) * width) | F.lit(i == HIST_BINS - 1))

        return F.round(F.size(F.filter("evenly", inside)) * F.col("n") / QUANTILES).cast("long")

    bins = F.array(*map(held, range(HIST_BINS)))
    profile = profile.withColumn("evenly", F.when(there, evenly))
    return profile.select(
        "column_name",
        "ordinal",
        "rows",
        "missing",
        F.hll_sketch_estimate("seen").alias("distinct"),
        F.when(there, F.col("mean")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("std"),
        "min",
        "max",
        F.when(there, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("median"),
        F.when(there, bins).alias("bins"),
    )


# ---------------------------------------------------------------- stored profiles


def stored_profile(spark: SparkSession, store: str, before: int | None = None) -> DataFrame | None:
    """The profile after the last batch (or the last one before batch ``before``); None if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(store)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    versions = spark.read.schema(f"{PROFILE_SCHEMA}, batch long").parquet(store)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    # a batch that ran twice has stored its profile twice
    return versions.where(F.col("batch") == last).drop("batch").dropDuplicates(["ordinal"])


def add_batch(batch: DataFrame, number: int, store: str) -> None:
    """Merge the rows of a batch into the stored profile.

    Each batch builds on the profile before it, so a batch that is repeated after a
    crash gives the same profile again and counts once.
    """
    spark = batch.sparkSession
    with wide_aggregates(spark):
        new, old = summarise(batch), stored_profile(spark, store, before=number)
        merged = merge(new if old is None else old.unionByName(new))
        merged.coalesce(1).withColumn("batch", F.lit(number)).write.mode("append").partitionBy("batch").parquet(store)


def keep_profile(rows: DataFrame, store: str, checkpoint: str) -> None:
    """Profile everything that has arrived in the stream ``rows`` since the last call."""
    query = (
        rows.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
