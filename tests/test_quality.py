import pytest

from tabprobe.config import Thresholds
from tabprobe.operators import relations
from tabprobe.operators.drift import column_drift
from tabprobe.operators.quality import analyze


def test_tiny_user_table_scores_98(spark):
    df = spark.createDataFrame([("Ada", 25, "admin"), ("Bo", 22, "user")], "name string, age bigint, role string")
    a = analyze(df)
    issues = a.insights().collect()
    assert [(i.column_name, i.rule, i.severity) for i in issues] == [("age", "near_constant", "info")]
    assert a.score().collect()[0].score == 98.0
    g = a.global_insights().collect()[0]
    assert g.band == "green" and g.recommendations == [] and g.worst_columns == ["age"]


def test_empty_table_gives_no_verdict(spark):
    df = spark.createDataFrame([], "age bigint, name string")
    assert analyze(df).global_insights().count() == 0
    assert analyze(df).score().count() == 0


def test_no_numeric_column_has_no_issue_penalty(spark):
    df = spark.createDataFrame([("a",), (None,)], "t string")
    r = analyze(df).score().collect()[0]
    assert r.issue_penalty == 0.0 and r.missing_penalty == 40.0 and r.score == 60.0


def test_score_floor_and_caps(spark):
    rows = [(float(i % 2), None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = analyze(df, duplicates_removed=9, original_rows=10).score().collect()[0]
    assert r.missing_penalty == 40.0 and r.duplicate_penalty == 20.0
    assert r.score == max(10.0, round(100 - 40 - 20 - r.issue_penalty, 2))


def skewed_with_outliers(spark):
    # 100 small values, 7 huge ones: right skew and 6.5% outliers by z-score
    rows = [(i, float(i % 10), 5.0 + (i % 2)) for i in range(100)] + [(100 + i, 1000.0, 5.0) for i in range(7)]
    return spark.createDataFrame(rows, "id bigint, spike double, calm double")


def test_rules_order_and_recommendations(spark):
    a = analyze(skewed_with_outliers(spark))
    top = a.top_issues().collect()
    assert [(t.column_name, t.rule) for t in top][:2] == [("spike", "outliers"), ("spike", "skew")]
    recs = a.recommendations().collect()
    assert [(r.seq, r.action, r.column_name) for r in recs] == [(1, "cap_outliers", "spike"), (2, "log_transform", "spike")]
    skew = [i for i in a.insights().collect() if i.rule == "skew"][0]
    assert skew.direction == "right" and skew.severity == "warning"


def test_thresholds_are_parameters(spark):
    df = skewed_with_outliers(spark)
    strict = analyze(df, Thresholds(skew=100.0, outlier_pct=50.0))
    assert [i.rule for i in strict.insights().collect() if i.column_name == "spike"] == []


def test_id_column_is_left_out(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(20)], "ID bigint, v double")
    assert [r.column_name for r in analyze(df).most_problematic().collect()] == ["v"]


def test_correlation_handles_constant_and_null_columns(spark):
    rows = [(float(i), 2.0 * i + 1, 3.0, None if i % 2 else float(-i)) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    m = {(r.x, r.y): r.r for r in relations.correlation_matrix(df).collect()}
    assert m[("a", "b")] == 1.0 and m[("b", "a")] == 1.0
    assert m[("a", "c")] is None and m[("c", "c")] is None
    assert m[("a", "d")] == -1.0
    high = relations.high_correlations(relations.correlation_matrix(df)).collect()
    assert {(h.x, h.y, h.severity) for h in high} == {("a", "b", "critical"), ("a", "d", "critical"), ("b", "d", "critical")}
    keys = relations.key_relationships(relations.correlation_matrix(df)).collect()
    assert len(keys) == 6 and keys[0].rank == 1 and keys[0].strength == "strong"
    once = relations.key_relationships(relations.correlation_matrix(df), unique_pairs=True).collect()
    assert {(r.x, r.y) for r in once} == {("a", "b"), ("a", "d"), ("b", "d")}


def test_key_relationships_cut_at_eight(spark):
    rows = [(float(i), float(i) + (i % 3), float(i) * 2 - (i % 5), float(i % 7) + i) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    keys = relations.key_relationships(relations.correlation_matrix(df)).collect()
    assert len(keys) == 8 and [k.rank for k in keys] == list(range(1, 9))


@pytest.mark.parametrize("score,band", [(80.0, "yellow"), (80.01, "green"), (50.0, "red"), (50.01, "yellow")])
def test_band_edges(spark, score, band):
    from pyspark.sql import functions as F

    from tabprobe.operators.quality import score_band

    got = spark.range(1).select(score_band(F.lit(score)).alias("b")).collect()[0].b
    assert got == band


def test_operators_accept_an_empty_table(spark):
    from tabprobe.operators import categorical, cleaning, columns, repair, summary

    df = spark.createDataFrame([], "id bigint, a double, b bigint, t string")
    assert summary.numeric_summary(df).count() == 0
    assert summary.histogram(df).count() == 0
    assert summary.column_statistics(df).count() == 4
    assert summary.missing_counts(df).where("cells = 0").count() == 4
    assert relations.correlation_matrix(df).where("r IS NOT NULL").count() == 0
    assert categorical.categorical_breakdown(df).count() == 0
    assert categorical.categorical_cardinality(df).collect()[0].unique_values == 0
    assert categorical.frequent_values(df).count() == 0
    assert {r.approx_distinct for r in categorical.approx_distinct_counts(df).collect()} == {0}
    assert cleaning.clean(df).rows_after == 0
    assert repair.finalize_nulls(df).count() == 0
    assert repair.cap_outliers(df, "a").schema == df.schema
    assert repair.log_transform(df, "b").count() == 0
    assert columns.finite_only(df).count() == 0
    assert repair.repair_until_healthy(df).rounds.count() == 1


def test_column_drift_compares_each_column(spark):
    before = spark.createDataFrame(
        [(1, 1.0, "a", 5.0), (2, None, None, 5.0), (3, 3.0, "b", 5.0), (4, 80.0, "b", 5.0)], "id long, x double, t string, gone double"
    )
    drift = column_drift(before, {"same": before, "fill": before.drop("gone").fillna({"x": 3.0, "t": "-"})})
    rows = {(r.change, r.column_name): r for r in drift.collect()}
    assert len(rows) == 8
    x = rows["fill", "x"]
    assert (x.ordinal, x.kept, x.missing_before, x.missing_after) == (2, True, 1, 0)
    assert (x.mean_before, x.mean_after, x.median_before, x.median_after) == (28.0, 21.75, 3.0, 3.0)
    assert (x.issues_before, x.issues_after) == (0, 0)
    gone = rows["fill", "gone"]
    assert not gone.kept and gone.issues_before > 0
    assert (gone.missing_after, gone.mean_after, gone.median_after, gone.issues_after) == (None,) * 4
    assert (rows["fill", "id"].mean_before, rows["fill", "id"].issues_before) == (2.5, None)
    assert (rows["fill", "t"].missing_before, rows["fill", "t"].mean_before, rows["fill", "t"].issues_after) == (1, None, None)
    assert rows["same", "gone"].issues_after == gone.issues_before
