"""Column rules, the quality score, rankings and repair suggestions.

The statistics of a table's numeric columns (one struct per column, built
from a fixed number of scans by :mod:`tabprobe.operators.stats`) are held as
an array in one row. Rules, the score, the rankings and the suggestions are
then Spark higher-order-function expressions over that array
(``transform``, ``filter``, ``sort_array``, ``slice``): one projection, no
shuffle. The scoring of many datasets applies the very same expressions to one row
per table, so thousands of tables are scored in one grouped job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.config import DEFAULT, Thresholds
from tabprobe.functions import numeric_columns
from tabprobe.operators.stats import TableStats, profile_table
from tabprobe.operators.summary import BIN_TYPE, SUMMARY_SCHEMA, bins_of, summary_row

TOP = 3

STAT_TYPE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("skewness", T.DoubleType()),
        T.StructField("outliers", T.LongType()),
        T.StructField("outlier_pct", T.DoubleType()),
        T.StructField("near_constant", T.BooleanType()),
    ]
)

ISSUE_TYPE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)
REC_TYPE = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("cols", T.ArrayType(STAT_TYPE)),
        T.StructField("rows", T.LongType()),
        T.StructField("missing_cells", T.LongType()),
        T.StructField("cells", T.LongType()),
        T.StructField("duplicates_removed", T.LongType()),
        T.StructField("original_rows", T.LongType()),
    ]
)


def score_band(score: Column) -> Column:
    """green above 80, yellow above 50, red otherwise."""
    return F.when(score > 80, "green").when(score > 50, "yellow").otherwise("red")


def _d(x: float) -> str:
    """A double literal in Spark SQL."""
    return f"{float(x)!r}D"


def _finding(order: int, rule: str, severity: str, direction: str, message: str) -> str:
    return (
        "named_struct('column_name', c.column_name, 'ordinal', c.ordinal, "
        f"'rule_order', {order}, 'rule', '{rule}', 'severity', '{severity}', "
        f"'direction', CAST({direction} AS STRING), 'message', CAST({message} AS STRING))"
    )


def column_rules_sql(thresholds: Thresholds = DEFAULT) -> str:
    """SQL for the findings of every column struct ``c`` in ``cols``, in rule order.

    ``no_data`` and ``near_constant`` stop the column; ``skew`` (warning),
    ``outliers`` (critical) and ``low_cv`` (info) can fire together.
    """
    live = "c.n > 0 AND NOT c.near_constant"
    direction = "CASE WHEN c.skewness > 0 THEN 'right' WHEN c.skewness < 0 THEN 'left' END"
    z = f"{thresholds.z:g}"
    outlier_msg = (
        "format_string('%d values (%.1f%%) lie more than " + z + " standard deviations from the mean', "
        "c.outliers, c.outlier_pct)"
    )
    rules = [
        f"CASE WHEN c.n = 0 THEN {_finding(1, 'no_data', 'info', 'NULL', repr('No finite values to analyse'))} END",
        "CASE WHEN c.n > 0 AND c.near_constant THEN "
        f"{_finding(2, 'near_constant', 'info', 'NULL', repr('Constant, or holds at most two distinct values'))} END",
        f"CASE WHEN {live} AND abs(c.skewness) > {_d(thresholds.skew)} THEN "
        f"{_finding(3, 'skew', 'warning', direction, f'format_string({chr(39)}Skewed to the %s (skewness %.2f){chr(39)}, {direction}, c.skewness)')} END",
        f"CASE WHEN {live} AND c.outlier_pct > {_d(thresholds.outlier_pct)} THEN "
        f"{_finding(4, 'outliers', 'critical', 'NULL', outlier_msg)} END",
        f"CASE WHEN {live} AND c.mean != 0 AND try_divide(c.std, abs(c.mean)) < {_d(thresholds.low_cv)} THEN "
        f"{_finding(5, 'low_cv', 'info', 'NULL', repr('Values barely vary relative to their mean'))} END",
    ]
    return "flatten(transform(cols, c -> filter(array(" + ", ".join(rules) + "), x -> x IS NOT NULL)))"


SEVERITY_SQL = "CASE {0} WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 WHEN 'info' THEN 1 ELSE 0 END"


def verdict_frame(base: DataFrame, thresholds: Thresholds = DEFAULT, keys: tuple[str, ...] = (), top: int = TOP) -> DataFrame:
    """Judge rows holding ``VERDICT_SCHEMA`` fields (``cols`` and the counts).

    Adds: issues, critical, warning, info, the three penalties, score, band,
    top (ranked issues), worst (ranked columns with their issue counts) and
    recs (suggestions). Each intermediate array is its own projection step,
    so no expression is evaluated twice; each step is SQL text, parsed once.
    """
    step1 = base.select(
        *keys, "cols", "rows", "missing_cells", "cells", "duplicates_removed", "original_rows"
    ).selectExpr("*", f"{column_rules_sql(thresholds)} AS issues")
    step2 = step1.selectExpr(
        "*",
        "CAST(size(filter(issues, i -> i.severity = 'critical')) AS INT) AS critical",
        "CAST(size(filter(issues, i -> i.severity = 'warning')) AS INT) AS warning",
        "CAST(size(filter(issues, i -> i.severity = 'info')) AS INT) AS info",
        "transform(slice(sort_array(transform(issues, i -> named_struct("
        f"'a', -{SEVERITY_SQL.format('i.severity')}, 'b', i.ordinal, 'c', i.rule_order, 'i', i))), 1, {top}), "
        "r -> r.i) AS top",
        "transform(slice(sort_array(transform(cols, c -> named_struct("
        "'a', -size(filter(issues, i -> i.column_name = c.column_name)), 'b', c.ordinal, 'column_name', c.column_name))), "
        f"1, {top}), w -> named_struct('column_name', w.column_name, 'issue_count', CAST(-w.a AS INT))) AS worst",
    )
    step3 = step2.selectExpr(
        "*",
        "CASE WHEN cells > 0 THEN least(100.0D * missing_cells / cells, 40.0D) ELSE 0.0D END AS missing_penalty",
        "CASE WHEN original_rows > 0 THEN least(40.0D * duplicates_removed / original_rows, 20.0D) ELSE 0.0D END "
        "AS duplicate_penalty",
        "CASE WHEN size(cols) > 0 THEN CAST(least(15 * critical + 5 * warning + 2 * info, 50) AS DOUBLE) ELSE 0.0D END "
        "AS issue_penalty",
        "filter(transform(top, (i, k) -> named_struct('seq', CAST(k + 1 AS INT), "
        "'action', CASE i.rule WHEN 'outliers' THEN 'cap_outliers' WHEN 'skew' THEN 'log_transform' END, "
        "'column_name', i.column_name, "
        "'reason', CASE i.rule WHEN 'outliers' THEN 'Clip extreme values to the quartile fences' "
        "ELSE 'Compress a long tail with ln(1 + x)' END)), r -> r.action IS NOT NULL) AS candidates",
    )
    return step3.selectExpr(
        "*",
        "greatest(10.0D, least(100.0D, "
        "rint((100.0D - missing_penalty - duplicate_penalty - issue_penalty) * 100.0D) / 100.0D + 0.0D)) AS score",
        "filter(candidates, (r, k) -> NOT exists(slice(candidates, 1, k), "
        "p -> p.action = r.action AND p.column_name = r.column_name)) AS recs",
    ).withColumn("band", score_band(F.col("score")))


def global_columns() -> list:
    """score, band, worst_columns, top_issues and recommendations from a verdict row."""
    return [
        "score",
        "band",
        F.transform("worst", lambda w: w["column_name"]).cast(T.ArrayType(T.StringType())).alias("worst_columns"),
        F.transform(
            "top",
            lambda i: F.struct(i["column_name"].alias("column_name"), i["rule"].alias("rule"), i["severity"].alias("severity")),
        )
        .cast(T.ArrayType(ISSUE_TYPE))
        .alias("top_issues"),
        F.transform(
            "recs",
            lambda r: F.struct(r["seq"].alias("seq"), r["action"].alias("action"), r["column_name"].alias("column_name")),
        )
        .cast(T.ArrayType(REC_TYPE))
        .alias("recommendations"),
    ]


@dataclass
class Analysis:
    """Statistics of one table and everything derived from them.

    Build it with :func:`analyze`. Every method returns a small DataFrame
    derived from one verdict row; none of them scans the data again.
    """

    table: TableStats
    thresholds: Thresholds
    duplicates_removed: int
    original_rows: int
    spark: object

    @property
    def candidates(self):
        return [s for s in self.table.numeric if s.name.lower() != "id"]

    def stats_rows(self) -> list[tuple]:
        return [
            (s.name, s.ordinal, s.n, s.mean, s.std, s.skewness, s.outliers, s.outlier_pct, s.near_constant)
            for s in self.candidates
        ]

    def verdict(self) -> DataFrame:
        t = self.table
        row = (self.stats_rows(), t.rows, t.missing_cells, t.cells, self.duplicates_removed, self.original_rows)
        base = self.spark.createDataFrame([row], VERDICT_SCHEMA)
        return verdict_frame(base, self.thresholds)

    def insights(self) -> DataFrame:
        """column_name, ordinal, rule_order, rule, severity, direction, message."""
        return self.verdict().select(F.inline("issues"))

    def score(self) -> DataFrame:
        """One row with the three capped penalties and the score; none for an empty table."""
        return self.verdict().where(F.col("rows") > 0).select(
            F.col("missing_cells").cast("bigint").alias("missing_cells"),
            F.col("cells").cast("bigint").alias("cells"),
            "critical",
            "warning",
            "info",
            "missing_penalty",
            "duplicate_penalty",
            "issue_penalty",
            "score",
        )

    def band(self) -> DataFrame:
        return self.verdict().where(F.col("rows") > 0).select("score", "band")

    def top_issues(self) -> DataFrame:
        """Findings ranked by severity, then column order, then rule order (at most three)."""
        return self.verdict().select(F.posexplode("top").alias("p", "i")).select(
            (F.col("p") + 1).cast("int").alias("rank"),
            F.col("i.column_name").alias("column_name"),
            F.col("i.rule").alias("rule"),
            F.col("i.severity").alias("severity"),
            F.col("i.ordinal").alias("ordinal"),
            F.col("i.rule_order").alias("rule_order"),
        )

    def most_problematic(self) -> DataFrame:
        """The three numeric columns with the most findings; ties go to the earlier column."""
        return self.verdict().select(F.posexplode("worst").alias("p", "w")).select(
            (F.col("p") + 1).cast("int").alias("rank"),
            F.col("w.column_name").alias("column_name"),
            F.col("w.issue_count").alias("issue_count"),
        )

    def recommendations(self) -> DataFrame:
        """cap_outliers for an outlier issue, log_transform for skew, from the top issues."""
        return self.verdict().select(F.inline("recs"))

    def global_insights(self) -> DataFrame:
        """score, band, worst_columns, top_issues and recommendations in one row."""
        return self.verdict().where(F.col("rows") > 0).select(*global_columns())

    def summary(self) -> dict:
        """The verdict as plain Python values (one small action)."""
        return self.verdict().collect()[0].asDict(recursive=True)

    def univariate_report(self) -> DataFrame:
        """Summary, ten bins and fired rules for every numeric column with a finite value."""
        issues: dict[str, list] = {}
        for i in sorted(self.summary()["issues"], key=lambda i: i["rule_order"]):
            issues.setdefault(i["column_name"], []).append((i["rule"], i["severity"]))
        issue_type = T.StructType([T.StructField("rule", T.StringType()), T.StructField("severity", T.StringType())])
        schema = T.StructType(
            SUMMARY_SCHEMA.fields
            + [T.StructField("bins", T.ArrayType(BIN_TYPE)), T.StructField("issues", T.ArrayType(issue_type))]
        )
        rows = [
            (*summary_row(s), [(b[0], b[3], b[4]) for b in bins_of(s)], issues.get(s.name, []))
            for s in self.candidates
            if s.n > 0
        ]
        return self.spark.createDataFrame(rows, schema)


def analyze(
    df: DataFrame,
    thresholds: Thresholds = DEFAULT,
    duplicates_removed: int = 0,
    original_rows: int | None = None,
    report: bool = False,
) -> Analysis:
    """Profile ``df`` once for rules, score and rankings.

    ``report=True`` also computes exact medians and histograms for the
    univariate report, in the same scans.
    """
    cols = [n for n, _ in numeric_columns(df, exclude_id=True)]
    options = dict(outliers=True, two_value=True, z=thresholds.z)
    if report:
        options.update(quantiles=(0.5,), histogram=True)
    table = profile_table(df, cols, **options)
    if original_rows is None:
        original_rows = table.rows
    return Analysis(table, thresholds, duplicates_removed, original_rows, df.sparkSession)


def column_moments(values: DataFrame, keys: list[str], thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Statistics of the non-null ``x`` of every group, as the rules need them.

    Gives n, mean, std, lo, hi, skewness, outliers, outlier_pct and near_constant.
    """
    moments = values.groupBy(*keys).agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.skewness("x").alias("g1"),
    )
    dev = F.abs((F.col("x") - F.col("mean")) / F.col("std"))
    second = (
        values.join(moments.select(*keys, "mean", "std", "lo", "hi"), keys)
        .groupBy(*keys)
        .agg(
            F.count_if((F.col("std") > 0) & (dev > F.lit(thresholds.z))).alias("outliers"),
            F.count_if((F.col("x") > F.col("lo")) & (F.col("x") < F.col("hi"))).alias("between"),
        )
    )
    n = F.col("n")
    outl = F.coalesce("outliers", F.lit(0)).cast("bigint")
    return moments.join(second, keys, "left").select(
        *keys,
        "n",
        "mean",
        "std",
        "lo",
        "hi",
        F.when((n >= 3) & F.col("g1").isNotNull(), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        outl.alias("outliers"),
        F.when(n > 0, F.lit(100.0) * outl / n).alias("outlier_pct"),
        ((n > 0) & ((F.col("std") == 0) | (F.coalesce("between", F.lit(0)) == 0))).alias("near_constant"),
    )


def column_findings(moments: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """``moments`` (with ordinal and column_name) and an array ``issues`` of each column's findings."""
    stat = F.struct(*(F.col(f.name) for f in STAT_TYPE.fields))
    return moments.withColumn("cols", F.array(stat)).selectExpr("*", f"{column_rules_sql(thresholds)} AS issues").drop("cols")
