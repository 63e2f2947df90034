"""Cleaning and repair jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; parameters are
keyword arguments with the defaults a user gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.operators import cleaning, repair
from tabprobe.operators.drift import column_drift
from tabprobe.operators.quality import analyze
from tabprobe.plans.profiling import read_table
from tabprobe.session import materialize, new_output_path


def staff_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(read_table(spark, data_dir, "staff"))


def staff_drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Which staff columns survive the sparse-column threshold (the restricted table is ``.table``)."""
    return cleaning.drop_sparse_columns(read_table(spark, data_dir, "staff"), threshold).report


def staff_impute_numeric(spark: SparkSession, data_dir: str, strategy: str = "median") -> DataFrame:
    return cleaning.impute_numeric(read_table(spark, data_dir, "staff"), strategy)


def purchase_fill_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_categorical(read_table(spark, data_dir, "purchase_uploads"))


def staff_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_table(spark, data_dir, "staff")).table


def staff_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(cleaning.clean(read_table(spark, data_dir, "staff")))


def staff_fill_missing(
    spark: SparkSession, data_dir: str, column: str = "rating", strategy: str = "median"
) -> DataFrame:
    return repair.fill_missing(read_table(spark, data_dir, "staff"), column, strategy)


def staff_log_transform(spark: SparkSession, data_dir: str, column: str = "bonus") -> DataFrame:
    return repair.log_transform(read_table(spark, data_dir, "staff"), column)


def staff_cap_outliers(spark: SparkSession, data_dir: str, column: str = "sick_days") -> DataFrame:
    """Interquartile clipping, with the 3-sigma band for a column whose quartiles coincide."""
    return repair.cap_outliers(read_table(spark, data_dir, "staff"), column)


def staff_cap_outliers_flat(spark: SparkSession, data_dir: str, column: str = "incidents") -> DataFrame:
    """Clipping of a column whose quartiles coincide: mean +/- 3 deviations."""
    return repair.cap_outliers(read_table(spark, data_dir, "staff"), column)


def staff_finalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.finalize_nulls(read_table(spark, data_dir, "staff"))


def staff_apply_request(
    spark: SparkSession, data_dir: str, request_id: int = 4000000002, output: str | None = None
) -> DataFrame:
    """Apply one stored repair request to staff and finalize gaps.

    The repaired table is stored in ``table`` under ``output`` and returned; its new
    score, issues and suggestions are stored beside it in ``insights``.
    """
    actions = repair.request_actions(read_table(spark, data_dir, "repair_requests"), request_id)
    out = output or new_output_path(spark, "repaired-staff")
    repair.apply_recommendations(read_table(spark, data_dir, "staff"), actions).write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    analyze(table).global_insights().write.parquet(f"{out}/insights")
    return table


def staff_column_drift(spark: SparkSession, data_dir: str, request_id: int = 4000000002) -> DataFrame:
    """What default cleaning, and one stored repair request, change in each staff column."""
    staff = read_table(spark, data_dir, "staff")
    actions = repair.request_actions(read_table(spark, data_dir, "repair_requests"), request_id)
    repaired = materialize(repair.apply_recommendations(staff, actions))
    return column_drift(staff, {"clean": materialize(cleaning.clean(staff).table), "repair": repaired})


def staff_validate_repair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    staff = read_table(spark, data_dir, "staff")
    requests = read_table(spark, data_dir, "repair_requests")
    return repair.validate_repair_list(staff, requests)


def staff_repair_until_healthy(
    spark: SparkSession, data_dir: str, max_rounds: int = 5, output: str | None = None
) -> DataFrame:
    """Score-and-repair rounds on staff; the final table is written to ``output``."""
    result = repair.repair_until_healthy(read_table(spark, data_dir, "staff"), max_rounds)
    out = output or new_output_path(spark, "healed-staff")
    result.table.write.mode("errorifexists").parquet(out)
    return result.rounds


def clean_and_score(df: DataFrame, output: str | None = None) -> DataFrame:
    """Clean with the defaults, charge the removed duplicates, and score the cleaned table."""
    spark = df.sparkSession
    result = cleaning.clean(df)
    table = result.table
    if output:
        from tabprobe.sources.export import write_table

        table = write_table(table, output)
    a = analyze(table, duplicates_removed=result.duplicates_removed, original_rows=result.rows_before)
    return a.global_insights().select(
        F.lit(result.rows_before).cast("bigint").alias("original_rows"),
        F.lit(result.duplicates_removed).cast("bigint").alias("duplicates_removed"),
        "*",
    )


def staff_clean_and_score(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    return clean_and_score(read_table(spark, data_dir, "staff"), output or new_output_path(spark, "clean-staff"))


def score_stages(df: DataFrame) -> DataFrame:
    """Score a table raw, after default cleaning, and after its own suggested repairs.

    One row per stage (raw, cleaned, repaired): row count, score and the
    suggestions of that stage. Cleaning is charged for the duplicates it
    removed; the repairs are the raw stage's suggestions applied in order.
    """
    spark = df.sparkSession
    raw = analyze(df)
    raw_recs = raw.summary()["recs"]
    cleaned = cleaning.clean(df)
    cleaned_table = materialize(cleaned.table)
    cleaned_a = analyze(
        cleaned_table, duplicates_removed=cleaned.duplicates_removed, original_rows=cleaned.rows_before
    )
    actions = [repair.Action(r["action"], r["column_name"]) for r in raw_recs]
    repaired = materialize(repair.apply_recommendations(df, actions))
    repaired_a = analyze(repaired, duplicates_removed=0)

    def stage(name: str, a) -> DataFrame:
        return a.global_insights().select(
            F.lit(name).alias("stage"),
            F.lit(a.table.rows).cast("bigint").alias("rows"),
            "score",
            "recommendations",
        )

    out = stage("raw", raw).unionByName(stage("cleaned", cleaned_a)).unionByName(stage("repaired", repaired_a))
    return spark.createDataFrame(out.collect(), out.schema)


def staff_drop_column(spark: SparkSession, data_dir: str, column: str = "notes") -> DataFrame:
    """Staff without the column named exactly ``column``; an unknown name changes nothing."""
    return repair.drop_column(read_table(spark, data_dir, "staff"), column)
