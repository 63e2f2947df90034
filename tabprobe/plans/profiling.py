"""Profiling jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<name>.parquet`` and returns a DataFrame. Parameters have the
defaults a user of the profiler gets; pass others by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.config import DEFAULT, Thresholds
from tabprobe.operators import categorical, columns, profile, relations, summary, typing
from tabprobe.operators.quality import analyze
from tabprobe.functions import numeric_columns
from tabprobe.session import followed_path, new_output_path
from tabprobe.streaming import profiles


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- benchmark workloads


def lineitem_summary_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics and ten-bin histograms of every numeric lineitem column."""
    return summary.summary_with_bins(read_table(spark, data_dir, "lineitem"))


def lineitem_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric lineitem columns."""
    return relations.correlation_matrix(read_table(spark, data_dir, "lineitem"))


def orders_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts and shares of every text column of orders."""
    return categorical.categorical_breakdown(read_table(spark, data_dir, "orders"))


# ---------------------------------------------------------------- column selection


def staff_numeric_columns(spark: SparkSession, data_dir: str, type_class: str = "numeric") -> DataFrame:
    return columns.select_by_type(read_table(spark, data_dir, "staff"), type_class)


def staff_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.exclude_id(read_table(spark, data_dir, "staff"))


def staff_finite_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.finite_only(read_table(spark, data_dir, "staff"))


# ---------------------------------------------------------------- table profile


def staff_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(read_table(spark, data_dir, "staff"))


def staff_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.missing_counts(read_table(spark, data_dir, "staff"))


def staff_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profile.preview(read_table(spark, data_dir, "staff"), n=n, key="id")


# ---------------------------------------------------------------- numeric reports


def staff_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.numeric_summary(read_table(spark, data_dir, "staff"))


def staff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.histogram(read_table(spark, data_dir, "staff"))


def staff_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.skewness(read_table(spark, data_dir, "staff"))


def staff_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.zscore_outliers(read_table(spark, data_dir, "staff"))


def staff_low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.low_variance(read_table(spark, data_dir, "staff"))


def staff_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.column_statistics(read_table(spark, data_dir, "staff"))


def staff_approx_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    return summary.approx_quantile_summary(read_table(spark, data_dir, "staff"), rank_error)


def staff_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.correlation_matrix(read_table(spark, data_dir, "staff"))


def staff_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.covariance_matrix(read_table(spark, data_dir, "staff"), exclude_id=False)


def staff_high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.high_correlations(relations.correlation_matrix(read_table(spark, data_dir, "staff")))


def staff_key_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.key_relationships(relations.correlation_matrix(read_table(spark, data_dir, "staff")))


# ---------------------------------------------------------------- rules and score


def staff_column_insights(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff"), thresholds).insights()


def staff_quality_score(
    spark: SparkSession, data_dir: str, duplicates_removed: int = 0, original_rows: int | None = None
) -> DataFrame:
    a = analyze(read_table(spark, data_dir, "staff"), DEFAULT, duplicates_removed, original_rows)
    return a.score()


def staff_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff")).band()


def staff_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff")).recommendations()


def staff_global_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff")).global_insights()


def staff_most_problematic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff")).most_problematic()


def staff_top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff")).top_issues().select("rank", "column_name", "rule", "severity")


def staff_univariate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(read_table(spark, data_dir, "staff"), report=True).univariate_report()


# ---------------------------------------------------------------- text tables


def purchase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.categorical_breakdown(read_table(spark, data_dir, "purchase_uploads"))


def purchase_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.categorical_cardinality(read_table(spark, data_dir, "purchase_uploads"))


def purchase_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.approx_distinct_counts(read_table(spark, data_dir, "purchase_uploads"))


def purchase_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.frequent_values(read_table(spark, data_dir, "purchase_uploads"))


def purchase_tokens_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing.missing_tokens_to_null(read_table(spark, data_dir, "purchase_uploads"))


def purchase_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return typing.infer_column_types(read_table(spark, data_dir, "purchase_uploads"))


def typed_profile(df: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Load text as a CSV upload would (tokens, inferred types) and score it.

    One row: rows, numeric column names, missing cells, rule findings on
    numeric columns other than id, and the score.
    """
    typed = typing.typed_load(df)
    a = analyze(typed, thresholds)
    names = [n for n, _ in numeric_columns(typed, exclude_id=False)]
    issues = a.insights().agg(F.count(F.lit(1)).cast("int").alias("issues"))
    return a.score().crossJoin(issues).select(
        F.lit(a.table.rows).cast("bigint").alias("rows"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("numeric_columns"),
        F.col("missing_cells"),
        "issues",
        "score",
    )


def purchase_typed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_profile(read_table(spark, data_dir, "purchase_uploads"))


# ---------------------------------------------------------------- growing tables


def staff_live_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The profile of the staff table, refreshed from the rows that were added since the last call.

    ``output`` holds the profile and the place reached in the table; by default a new folder.
    """
    output = output or new_output_path(spark, "profile")
    schema = read_table(spark, data_dir, "staff").schema
    files = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    feed = files.parquet(followed_path(f"{data_dir.rstrip('/')}/staff.parquet"))
    profiles.keep_profile(feed, f"{output}/profile", f"{output}/checkpoint")
    stored = profiles.stored_profile(spark, f"{output}/profile")
    return profiles.report(profiles.summarise(spark.createDataFrame([], schema)) if stored is None else stored)
