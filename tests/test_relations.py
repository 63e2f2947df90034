import numpy as np
import pytest

from tabprobe.operators import relations


def gappy(spark, columns, rows=400):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(rows, 4))
    x = base @ rng.normal(size=(4, columns)) + rng.normal(size=(rows, columns))
    x[:, 0] = 5e6 + np.round(x[:, 0])  # almost no relative spread
    x[:, 1] = 7.25  # a single value
    gaps = rng.random(x.shape) < 0.2
    gaps[:, 2] = np.arange(rows) % 2 == 0
    gaps[:, 3] = ~gaps[:, 2]  # never present together with the column before
    x[::2, 4] = 3.0  # constant wherever column 3 is present
    x[5, 5], x[6, 6] = np.inf, np.nan
    cells = [tuple(None if g else float(v) for v, g in zip(r, m)) for r, m in zip(x, gaps)]
    return spark.createDataFrame(cells, ", ".join(f"c{k} double" for k in range(columns))).repartition(5)


@pytest.mark.parametrize("measure, value", [(relations.correlation_matrix, "r"), (relations.covariance_matrix, "cov")])
def test_matrix_products_equal_the_pairwise_aggregates(spark, monkeypatch, measure, value):
    df = gappy(spark, 12)
    pairwise = {(r.x, r.y): r[value] for r in measure(df).collect()}
    monkeypatch.setattr(relations, "PAIRS_PER_PASS", 20)
    blocked = {(r.x, r.y): r[value] for r in measure(df).collect()}
    assert blocked.keys() == pairwise.keys()
    assert pairwise["c2", "c3"] is None
    for pair, expected in pairwise.items():
        assert blocked[pair] == (None if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-9)), pair


def test_a_table_of_many_columns(spark):
    df = gappy(spark, 200, rows=60)
    r = relations.correlation_matrix(df)
    assert r.count() == 200 * 200
    assert r.where("x = y and r = 1.0").count() == 199


def test_many_columns_without_rows(spark):
    r = relations.correlation_matrix(gappy(spark, 160).limit(0))
    assert r.where("r is not null").count() == 0 and r.count() == 160 * 160
