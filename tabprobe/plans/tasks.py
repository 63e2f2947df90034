"""End-to-end tasks on one dataset: analyse, correlate, cleanse, repair, export.

Each task reads the dataset, writes its side outputs as Parquet tables under
``output`` (default: a fresh folder under the session's work folder), appends
one ENGINE event to ``output/activity_log`` and returns its headline result.
The input is never modified; an output that overlaps it is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.operators import categorical, cleaning, relations, repair
from tabprobe.operators.quality import analyze
from tabprobe.session import materialize, new_output_path
from tabprobe.sources import export
from tabprobe.streaming.eventlog import log_event


def _staff_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/staff.parquet"


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_staff_path(data_dir))


def analyse_dataset(df: DataFrame, output: str, owner_id: int | None = None) -> DataFrame:
    """Global verdict of ``df``; writes the univariate report and the text breakdown."""
    a = analyze(df, report=True)
    a.univariate_report().write.mode("errorifexists").parquet(f"{output}/univariate_report")
    categorical.categorical_breakdown(df).write.mode("errorifexists").parquet(f"{output}/categorical_breakdown")
    log_event(df.sparkSession, f"{output}/activity_log", "Univariate analysis finished", "INFO", "ENGINE", owner_id)
    return a.global_insights()


def univariate_task(
    spark: SparkSession, data_dir: str, output: str | None = None, owner_id: int | None = None
) -> DataFrame:
    return analyse_dataset(_staff(spark, data_dir), output or new_output_path(spark, "univariate"), owner_id)


def correlate_dataset(df: DataFrame, output: str, owner_id: int | None = None) -> DataFrame:
    """Strongly correlated pairs; writes the full matrix and the key relationships."""
    matrix = materialize(relations.correlation_matrix(df))
    matrix.write.mode("errorifexists").parquet(f"{output}/correlation_matrix")
    relations.key_relationships(matrix).write.mode("errorifexists").parquet(f"{output}/key_relationships")
    log_event(df.sparkSession, f"{output}/activity_log", "Bivariate analysis finished", "INFO", "ENGINE", owner_id)
    return relations.high_correlations(matrix)


def bivariate_task(
    spark: SparkSession, data_dir: str, output: str | None = None, owner_id: int | None = None
) -> DataFrame:
    return correlate_dataset(_staff(spark, data_dir), output or new_output_path(spark, "bivariate"), owner_id)


def cleanse_dataset(
    df: DataFrame, input_path: str, output: str, owner_id: int | None = None
) -> DataFrame:
    """Default cleaning written as a new working copy; returns what cleaning changed.

    Also stores the refreshed profile (row count, column list, missing total).
    """
    export.check_output_path(output, [input_path])
    result = cleaning.clean(df)
    stored = export.write_table(result.table, f"{output}/cleaned", inputs=[input_path])
    result.table = stored
    summary = materialize(cleaning.cleaning_summary(result))
    summary.select(
        F.col("rows_after").alias("rows"),
        F.array(*[F.lit(c) for c in result.columns_after]).alias("column_names"),
        F.col("nulls_left").alias("missing_total"),
        F.current_timestamp().alias("refreshed_at"),
    ).write.mode("errorifexists").parquet(f"{output}/profile")
    log_event(df.sparkSession, f"{output}/activity_log", "Cleansing finished", "INFO", "ENGINE", owner_id)
    return summary


def cleanse_task(
    spark: SparkSession, data_dir: str, output: str | None = None, owner_id: int | None = None
) -> DataFrame:
    out = output or new_output_path(spark, "cleanse")
    return cleanse_dataset(_staff(spark, data_dir), _staff_path(data_dir), out, owner_id)


def repair_dataset(
    df: DataFrame, actions, request_id: int, input_path: str, output: str, owner_id: int | None = None
) -> DataFrame:
    """Apply a repair list, store the repaired copy, rescore it.

    An action that is an error raises before anything is written.
    """
    export.check_output_path(output, [input_path])
    repaired = repair.apply_recommendations(df, actions)
    stored = export.write_table(repaired, f"{output}/repaired", inputs=[input_path])
    a = analyze(stored)
    top = a.top_issues().agg(F.count(F.lit(1)).cast("int").alias("remaining_issues"))
    recs = a.recommendations().agg(F.count(F.lit(1)).cast("int").alias("remaining_recommendations"))
    result = materialize(
        a.band()
        .crossJoin(top)
        .crossJoin(recs)
        .select(
            F.lit(request_id).cast("bigint").alias("request_id"),
            F.col("score").alias("new_score"),
            "band",
            "remaining_issues",
            "remaining_recommendations",
        )
    )
    log_event(df.sparkSession, f"{output}/activity_log", f"Repair request {request_id} applied", "INFO", "ENGINE", owner_id)
    return result


def repair_task(
    spark: SparkSession,
    data_dir: str,
    request_id: int = 4000000002,
    output: str | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    requests = spark.read.parquet(f"{data_dir.rstrip('/')}/repair_requests.parquet")
    actions = repair.request_actions(requests, request_id)
    out = output or new_output_path(spark, "repair")
    return repair_dataset(_staff(spark, data_dir), actions, request_id, _staff_path(data_dir), out, owner_id)


def write_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None, csv_output: str | None = None
) -> DataFrame:
    """Clean staff and write it to a new location; returns the written copy read back."""
    out = output or new_output_path(spark, "cleaned-staff")
    export.check_output_path(out, [_staff_path(data_dir)])
    table = cleaning.clean(_staff(spark, data_dir)).table
    return export.write_table(table, out, inputs=[_staff_path(data_dir)], csv_output=csv_output)


def json_safe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.json_safe_records(_staff(spark, data_dir))
