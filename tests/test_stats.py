import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabprobe.functions.partition_counts import frequent_in_partition
from tabprobe.operators import stats, summary
from tabprobe.operators.stats import histogram_edges, profile_numeric

INF = float("inf")
NAN = float("nan")


def frame(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def finite_of(values):
    return [v for v in values if v is not None and not math.isnan(v) and not math.isinf(v)]


def test_exact_quantiles_match_numpy_with_gaps_and_ties(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.0, 2.0, 5.5]) if i % 3 else rng.gauss(0, 10) for i in range(3000)]
    values += [None, NAN, INF, -INF]  # odd rows
    s = profile_numeric(frame(spark, values), quantiles=(0.25, 0.5, 0.75))[0]
    fin = np.array(finite_of(values))
    for p in (0.25, 0.5, 0.75):
        assert s.quantiles[p] == pytest.approx(float(np.quantile(fin, p)), rel=1e-12, abs=1e-12)


def test_narrowing_keeps_quantiles_exact(spark):
    # a long tail, so that most values share the first bins
    rng = random.Random(3)
    values = [rng.lognormvariate(0, 2) for _ in range(2000)] + [7.0] * 500
    s = profile_numeric(frame(spark, values), quantiles=(0.1, 0.5, 0.9))[0]
    for p in (0.1, 0.5, 0.9):
        assert s.quantiles[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_quantiles_are_exact_on_any_scale(spark):
    rng = random.Random(5)
    spread = [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-307, 307) for _ in range(3001)]
    close = [1e18 + 128.0 * rng.randint(0, 40) for _ in range(3001)]
    tiny = [rng.choice([0.0, -0.0, 5e-324, 1e-323, 1.0]) for _ in range(3001)]
    df = spark.createDataFrame(list(zip(spread, close, tiny)), "a double, b double, c double")
    for s, values in zip(profile_numeric(df, quantiles=(0.1, 0.5, 0.9)), (spread, close, tiny)):
        # 3,000 gaps between values: each of these ranks is a whole number
        assert [s.quantiles[p] for p in (0.1, 0.5, 0.9)] == [sorted(values)[i] for i in (300, 1500, 2700)]


def test_large_brackets_are_split_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(stats, "SORTED_VALUES", 3)
    values = [1.0] * 40 + [2.0**-k for k in range(60)] + [-3e5, 7e9, None, math.inf] + [5.5, 5.25] * 9
    (s,) = profile_numeric(frame(spark, values), ["x"], quantiles=(0.1, 0.25, 0.5, 0.77, 0.9))
    for p, got in s.quantiles.items():
        assert got == pytest.approx(np.quantile(finite_of(values), p), rel=1e-12)


def test_quantiles_take_three_scans(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    rows = spark.range(5000).selectExpr("exp(id / 300D) AS x").mapInPandas(counted, "x double")
    (s,) = profile_numeric(rows, ["x"], quantiles=(0.25, 0.5, 0.75))
    assert s.quantiles[0.5] == pytest.approx(np.quantile(np.exp(np.arange(5000) / 300), 0.5), rel=1e-12)
    assert seen.value == 3 * 5000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 50).map(float), st.none()), min_size=1, max_size=60))
def test_median_property(spark, values):
    s = profile_numeric(frame(spark, values), quantiles=(0.5,))[0]
    fin = finite_of(values)
    if not fin:
        assert s.median is None
    else:
        assert s.median == pytest.approx(float(np.median(fin)))


def test_integer_median_can_be_fractional(spark):
    s = profile_numeric(frame(spark, [1, 2, 3, 4], dtype="bigint"), quantiles=(0.5,))[0]
    assert s.median == 2.5


def test_skewness_is_bias_corrected(spark):
    s = profile_numeric(frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0]))[0]
    assert s.skewness == pytest.approx(2.2324, abs=1e-4)
    assert profile_numeric(frame(spark, [3.0, 3.0, 3.0]))[0].skewness is None
    assert profile_numeric(frame(spark, [1.0, 2.0]))[0].skewness is None


def brute_bins(values):
    fin = finite_of(values)
    edges = histogram_edges(min(fin), max(fin))
    counts = [0] * 10
    for v in fin:
        counts[sum(1 for e in edges[1:10] if e <= v)] += 1
    return counts


@pytest.mark.parametrize(
    "values",
    [
        [0.0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.1] * 3,
        [5.0] * 4,
        [1.0, NAN, INF, None, 2.0, 1e-300, -3.5],
        [0.1 * i for i in range(101)],
    ],
)
def test_histogram_matches_edge_rule(spark, values):
    s = profile_numeric(frame(spark, values), histogram=True)[0]
    assert s.hist == brute_bins(values)
    assert sum(s.hist) == len(finite_of(values))


def test_constant_column_widens_range(spark):
    rows = summary.histogram(frame(spark, [2.0, 2.0])).orderBy("bin").collect()
    assert rows[0].lower == 1.5 and rows[-1].upper == 2.5
    assert rows[0].label == "1.5-1.6"
    assert sum(r["count"] for r in rows) == 2


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    values = [rng.expovariate(0.1) for _ in range(1500)]
    df = frame(spark, values)
    a = profile_numeric(df.repartition(1), quantiles=(0.5,), histogram=True, outliers=True)[0]
    b = profile_numeric(df.repartition(7), quantiles=(0.5,), histogram=True, outliers=True)[0]
    assert a.median == b.median and a.hist == b.hist and a.outliers == b.outliers
    assert a.mean == pytest.approx(b.mean) and a.std == pytest.approx(b.std)


def test_no_finite_values(spark):
    s = profile_numeric(frame(spark, [None, NAN]), quantiles=(0.5,), histogram=True, outliers=True)[0]
    assert s.n == 0 and s.median is None and s.hist is None
    assert summary.numeric_summary(frame(spark, [None, NAN])).count() == 0


def test_low_variance_flags(spark):
    df = spark.createDataFrame(
        [(1.0, 1000000.0 + (i % 3), float(i % 2)) for i in range(30)], "a double, steady double, flag double"
    )
    rows = {r.column_name: r for r in summary.low_variance(df).collect()}
    assert rows["flag"].near_constant and rows["flag"].distinct == 2
    assert rows["steady"].low_cv and not rows["steady"].near_constant
    assert rows["a"].near_constant and rows["a"].std == 0


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    r = summary.approx_quantile_summary(frame(spark, values, name="v")).collect()[0]
    fin = sorted(values)
    n = len(fin)
    for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        t = p * (n - 1)
        below = sum(1 for x in fin if x < v)
        above = sum(1 for x in fin if x > v)
        assert below <= t + 0.01 * n and above <= (n - 1 - t) + 0.01 * n


def test_frequent_values_bounds(spark):
    from collections import Counter

    from tabprobe.operators import categorical

    rng = random.Random(2)
    rows = []
    for i in range(4000):
        r = rng.random()
        a = "hot" if r < 0.3 else ("warm" if r < 0.312 else ("rare" if r < 0.316 else f"u{i}"))
        rows.append((a, None if i % 7 == 0 else str(i % 3)))
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    got = {(r.column_name, r.value): r.approx_count for r in categorical.frequent_values(df).collect()}
    for name, idx in (("a", 0), ("b", 1)):
        exact = Counter(r[idx] for r in rows if r[idx] is not None)
        for v, c in exact.items():
            if c >= 0.01 * len(rows):
                assert got[(name, v)] == c
            if c < 0.005 * len(rows):
                assert (name, v) not in got


def test_frequent_values_need_a_fixed_number_of_counters():
    rng = np.random.default_rng(5)
    values = np.where(rng.random(40_000) < 0.1, "often", np.arange(40_000).astype(str))
    batches = [pd.DataFrame({"a": part, "b": None}) for part in np.array_split(values, 9)]
    (out,) = frequent_in_partition(iter(batches), ["a", "b"], 50)
    assert len(out) <= 50 and set(out["column_name"]) == {"a"}
    often = int((values == "often").sum())
    assert often - 40_000 / 51 <= out.set_index("value")["local"]["often"] <= often
