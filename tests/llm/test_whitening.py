import numpy as np
import pytest

from tabprobe.llm.whitening import Spectrum, deviations, fit, fixed_point, identity_error, rank_one_update, whiten


@pytest.mark.parametrize("kind", ["plain", "equal values", "zero entries", "tiny", "zero"])
def test_updates_equal_a_full_decomposition(kind):
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 30):
        a = rng.normal(size=(size, size))
        values, vectors = np.linalg.eigh(a @ a.T)
        v = rng.normal(size=size)
        if kind == "equal values":
            values = np.sort(np.repeat(values, 2)[:size])
        if kind == "zero entries":
            v = vectors[:, : size // 2 + 1] @ v[: size // 2 + 1]
        if kind == "tiny":
            v *= 1e-9
        if kind == "zero":
            v *= 0
        matrix = vectors @ np.diag(values) @ vectors.T + np.outer(v, v)
        new, q = rank_one_update(values, vectors, v)
        scale = np.abs(matrix).max()
        assert np.abs(q.T @ q - np.eye(size)).max() < 1e-12
        assert np.abs(q @ np.diag(new) @ q.T - matrix).max() < 1e-12 * scale
        assert np.all(np.diff(new) >= 0)


def test_spectra_of_parts_combine_to_that_of_all_rows():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 12)) * np.logspace(0, 3, 12) + 50
    x[:, 3] = 7
    whole = Spectrum.empty(12)
    for part in np.split(x, [5, 6, 100]):
        whole = whole.merged(Spectrum.empty(12).with_rows(part))
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    assert whole.n == 300 and np.allclose(whole.mean, x.mean(axis=0))
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, scatter, atol=1e-9 * scatter.max())


def test_whitened_rows_have_unit_covariance(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10)) * 300 + 1000).astype(int)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<long>").repartition(7)
    model = fit(df, components=4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.variances, values, rtol=1e-12)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1, atol=1e-12)
    white = whiten(df, model)
    got = np.array([r.whitened for r in white.orderBy("id").collect()])
    assert np.allclose(np.abs(got), np.abs(centred @ vectors / np.sqrt(values)), atol=1e-9)
    assert identity_error(white) < 1e-9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0]), (4, None), (5, []), (6, [1.0, None]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, [1.0, 2.0, 3.0])]
    df = fixed_point(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v", scale=1, offset=5)
    assert sorted(r.x for r in df.collect()) == [[6, 7], [6, 7], [8, 7]]
    model = fit(df)
    white = deviations(whiten(df, model), model)
    assert all(r.whitened[1] is None and r.whitened[0] is not None for r in white.collect())
    assert sorted(r.deviation for r in white.collect()) == [4, 4, 16]
    assert identity_error(white) < 1e-12
    assert fit(df.filter("false")) is None


def test_large_deviations_are_exact_or_null(spark):
    df = spark.createDataFrame([(1, [3 * 10**9]), (2, [0]), (3, [9 * 10**9])], "id long, x array<long>")
    got = deviations(df, fit(df)).orderBy("id").collect()
    assert [r.deviation for r in got] == [(3 * 3 * 10**9 - 12 * 10**9) ** 2, None, None]
