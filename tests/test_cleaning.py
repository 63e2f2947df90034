import math
import os

import pytest

from tabprobe.operators import cleaning, columns, repair, typing
from tabprobe.operators.quality import analyze
from tabprobe.plans import cleaning as plans

NAN = float("nan")
INF = float("inf")


@pytest.fixture
def people(spark):
    rows = [
        (1, 30, "a", 1.0, None, "x"),
        (1, 30, "a", 1.0, None, "x"),  # exact copy
        (2, None, None, NAN, None, "y"),
        (3, 50, "Missing", INF, 7.0, None),
        (4, 40, "b", 3.0, None, "z"),
    ]
    return spark.createDataFrame(rows, "id bigint, age bigint, t string, r double, sparse double, u string")


def test_drop_duplicates_is_idempotent(spark, people):
    once = cleaning.drop_duplicates(people)
    assert once.count() == 4
    assert cleaning.drop_duplicates(once).count() == 4


def test_nan_rows_compare_equal(spark):
    df = spark.createDataFrame([(NAN, None), (NAN, None)], "a double, b string")
    assert cleaning.drop_duplicates(df).count() == 1


def test_sparse_columns_at_the_limit(spark, people):
    r = cleaning.drop_sparse_columns(people, 0.5)
    report = {x.column_name: x for x in r.report.collect()}
    assert report["sparse"].present == 1 and report["sparse"].limit == 2 and not report["sparse"].kept
    assert report["r"].present == 4 and report["r"].kept  # infinity counts as present
    assert r.dropped == ["sparse"] and r.table.columns == ["id", "age", "t", "r", "u"]
    assert cleaning.drop_sparse_columns(people, 0.2).dropped == []


def test_clean_chain(spark, people):
    result = cleaning.clean(people)
    assert result.duplicates_removed == 1 and result.rows_after == 4
    assert result.dropped_columns == ["sparse"]
    rows = sorted(result.table.collect(), key=lambda r: r.id)
    assert rows[1].age == 40.0  # median of 30, 50, 40
    assert rows[1].t == "Unknown" and rows[2].t == "Missing"
    assert math.isinf(rows[2].r)  # infinities stay
    assert rows[1].r == 2.0  # median of finite 1.0, 3.0
    summary = cleaning.cleaning_summary(result).collect()[0]
    assert summary.rows_before - summary.rows_after == summary.duplicates_removed
    assert summary.nulls_left == 0


def test_clean_empty_table_passes_through(spark):
    df = spark.createDataFrame([], "a bigint, b string")
    result = cleaning.clean(df)
    assert result.table.schema == df.schema and result.rows_after == 0


def test_impute_strategies(spark, people):
    mean = cleaning.impute_numeric(people, "mean").where("id = 2").collect()[0]
    assert mean.age == pytest.approx((30 + 30 + 50 + 40) / 4)
    with pytest.raises(ValueError):
        cleaning.impute_numeric(people, "mode")


def test_fill_categorical_keeps_tokens(spark):
    df = spark.createDataFrame([(None, "NA"), ("", None)], "a string, b string")
    got = cleaning.fill_categorical(df).collect()
    assert [tuple(r) for r in got] == [("Unknown", "NA"), ("", "Unknown")]


def test_repairs(spark):
    rows = [(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]] + [(None,), (NAN,), (INF,)]
    df = spark.createDataFrame(rows, "v double")
    capped = [r.v for r in repair.cap_outliers(df, "v").collect()]
    # quartiles 3 and 7: fences -3 and 13
    assert capped[8] == 13.0 and capped[11] == 13.0 and capped[9] is None and math.isnan(capped[10])
    logged = repair.log_transform(df, "v").collect()
    assert logged[0].v == pytest.approx(math.log(2.0)) and math.isinf(logged[11].v)
    neg = spark.createDataFrame([(1,), (-1,)], "v bigint")
    assert repair.log_transform(neg, "v").schema == neg.schema
    with pytest.raises(repair.RepairError):
        repair.fill_missing(spark.createDataFrame([("a",)], "t string"), "t")
    with pytest.raises(repair.RepairError):
        repair.fill_missing(df, "v", "mode")
    assert repair.fill_missing(df, "nope").schema == df.schema


def test_sigma_capping_when_quartiles_coincide(spark):
    values = [0] * 95 + [10] * 4 + [200]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    mean = sum(values) / len(values)
    std = (sum((x - mean) ** 2 for x in values) / (len(values) - 1)) ** 0.5
    got = sorted({r.v for r in repair.cap_outliers(df, "v").collect()})
    assert got[:2] == [0.0, 10.0] and got[2] == pytest.approx(mean + 3 * std) and len(got) == 3
    flat = spark.createDataFrame([(5,)] * 4, "v bigint")
    assert repair.cap_outliers(flat, "v").schema == flat.schema


def test_finalize_nulls(spark):
    df = spark.createDataFrame([(1.0, None, "a"), (INF, None, None), (3.0, None, "b")], "a double, b double, c string")
    got = repair.finalize_nulls(df).collect()
    assert [r.a for r in got] == [1.0, 2.0, 3.0]
    assert [r.b for r in got] == [0.0, 0.0, 0.0]
    assert [r.c for r in got] == ["a", "", "b"]


def test_validate_repair_list(spark):
    staff = spark.createDataFrame([(1, "a", 2.0)], "id bigint, notes string, v double")
    reqs = spark.createDataFrame(
        [
            (1, 1, "drop_column", "notes", None),
            (1, 2, "fill_missing", "notes", None),
            (1, 3, "normalize", "v", None),
            (1, 4, "fill_missing", "v", "mode"),
            (2, 1, "fill_missing", "notes", None),
            (2, 2, "cap_outliers", "notes", None),
            (2, 3, "Cap_Outliers", "v", None),
            (2, 4, "cap_outliers", " v", None),
            (2, 5, "log_transform", "v", None),
        ],
        "request_id bigint, seq int, action string, column_name string, strategy string",
    )
    got = {(r.request_id, r.seq): r.status for r in repair.validate_repair_list(staff, reqs).collect()}
    assert got == {
        (1, 1): "applied",
        (1, 2): "skipped_unknown_column",
        (1, 3): "skipped_unknown_action",
        (1, 4): "error_strategy",
        (2, 1): "error_not_numeric",
        (2, 2): "skipped_not_numeric",
        (2, 3): "skipped_unknown_action",
        (2, 4): "skipped_unknown_column",
        (2, 5): "applied",
    }


def test_apply_recommendations_in_order(spark):
    df = spark.createDataFrame([(float(v), "t") for v in [1, 2, 3, 4, 5, 6, 7, 8, 1000]], "v double, s string")
    out = repair.apply_recommendations(
        df, [{"action": "cap_outliers", "column": "v"}, {"action": "log_transform", "column": "v"}, {"action": "x", "column": "v"}]
    )
    top = max(r.v for r in out.collect())
    assert top == pytest.approx(math.log1p(13.0))


def test_repair_until_healthy_stops(spark):
    rows = [(i, float(i % 10)) for i in range(100)] + [(100 + i, 1000.0) for i in range(7)]
    df = spark.createDataFrame(rows, "id bigint, spike double")
    result = repair.repair_until_healthy(df, max_rounds=5)
    rounds = result.rounds.orderBy("round").collect()
    assert rounds[0].round == 0 and rounds[-1].stop and not any(r.stop for r in rounds[:-1])
    assert rounds[-1].score >= rounds[0].score


def test_select_and_exclude(spark):
    df = spark.createDataFrame([(1, "a", True, 2.0)], "Id bigint, s string, b boolean, customer_id double")
    assert columns.select_by_type(df).columns == ["Id", "customer_id"]
    assert columns.select_by_type(df, "categorical").columns == ["s"]
    assert columns.select_by_type(df, "non_numeric").columns == ["s", "b"]
    assert columns.exclude_id(df).columns == ["s", "b", "customer_id"]


def test_type_inference(spark):
    df = spark.createDataFrame(
        [("001", "1.5", "1e3", " 7", "NA", "99999999999999999999", "7\n"), (None, "99999999999999999999") + (None,) * 5],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    kinds = {r.column_name: r.inferred_type for r in typing.infer_column_types(df).collect()}
    assert kinds == {"a": "bigint", "b": "double", "c": "double", "d": "string", "e": "double", "f": "string", "g": "string"}


def test_awkward_column_names(spark):
    from tabprobe.operators import categorical, relations, summary

    rows = [(i, float(i), float(i % 4), "a b" if i % 2 else None) for i in range(12)] + [(0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "`ID` bigint, `unit.price` double, `Order Date` double, `my col` string")
    s = {r.column_name: r for r in summary.numeric_summary(df).collect()}
    assert set(s) == {"unit.price", "Order Date"} and s["unit.price"].max == 11.0
    m = {(r.x, r.y): r.r for r in relations.correlation_matrix(df).collect()}
    assert m[("unit.price", "unit.price")] == 1.0
    b = {(r.column_name, r.label): r["count"] for r in categorical.categorical_breakdown(df).collect()}
    assert b[("my col", "Missing")] == 7
    result = cleaning.clean(df)
    assert result.duplicates_removed == 1 and result.table.columns == ["ID", "unit.price", "Order Date", "my col"]
    assert repair.cap_outliers(df, "unit.price").columns == df.columns


def test_map_and_nested_columns(spark):
    rows = [(1, {"a": 1, "b": 2}, [1, 2]), (1, {"b": 2, "a": 1}, [1, 2]), (1, {"a": 1}, [1, 2])]
    df = spark.createDataFrame(rows, "k bigint, m map<string,int>, arr array<int>")
    assert cleaning.drop_duplicates(df).count() == 2
    result = cleaning.clean(df)
    assert result.duplicates_removed == 1 and result.table.columns == ["k", "m", "arr"]


@pytest.mark.parametrize(
    "actions",
    [
        [("log_transform", "b", None), ("fill_missing", "r", "mean"), ("fill_missing", "a", None)],
        [("cap_outliers", "b", None), ("log_transform", "b", None), ("cap_outliers", "a", None)],
        [("drop_column", "t", None), ("fill_missing", "t", None), ("cap_outliers", "r", None), ("nope", "a", None)],
        [("log_transform", "a", None), ("cap_outliers", " a", None), ("fill_missing", "b", "median")],
    ],
)
def test_batched_repairs_equal_one_by_one(spark, actions):
    rows = [(i, float(i % 9) if i % 5 else None, -1.0 if i == 3 else float(i * i), "x" if i % 2 else None, float("nan") if i == 7 else i / 3.0) for i in range(40)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, t string, r double")
    acts = [repair.Action(*a) for a in actions]
    one_by_one = df
    for a in acts:
        one_by_one = repair.apply_action(one_by_one, a)
    batched = repair.apply_recommendations(df, acts, finalize=False)
    assert batched.columns == one_by_one.columns
    pairs = zip(sorted(batched.collect(), key=lambda r: r.id), sorted(one_by_one.collect(), key=lambda r: r.id))
    for x, y in pairs:
        for u, v in zip(x, y):
            assert (u is None and v is None) or (isinstance(u, float) and math.isnan(u) and math.isnan(v)) or u == pytest.approx(v)


def test_a_repaired_table_is_stored_with_its_new_score(spark, sf0001, scratch):
    out = os.path.join(scratch, "repair-request")
    table = plans.staff_apply_request(spark, sf0001, output=out)
    (stored,) = spark.read.parquet(f"{out}/insights").collect()
    assert table.count() == spark.read.parquet(f"{sf0001}/staff.parquet").count()
    assert stored.score == analyze(table).global_insights().first().score
