import math

import numpy as np
import pytest

from tabprobe.operators.stats import profile_numeric
from tabprobe.streaming import profiles

SCHEMA = "id long, x double, steps int, name string, empty double"


def rows(start, stop):
    rng = np.random.default_rng(start)
    out = []
    for i in range(start, stop):
        x = float(rng.lognormal(0, 1)) + 5e6
        out.append((i, [x, None, math.nan, math.inf, x, x][i % 6], i % 11, ["a", "A", "", None][i % 4], None))
    return out


def by_name(profile):
    return {r.column_name: r for r in profiles.report(profile).collect()}


@pytest.fixture
def growing(spark, tmp_path):
    source, store, checkpoint = (str(tmp_path / n) for n in ("table", "profile", "checkpoint"))

    def grow(start, stop):
        spark.createDataFrame(rows(start, stop), SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def refresh():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        profiles.keep_profile(stream, store, checkpoint)
        return profiles.stored_profile(spark, store)

    return grow, refresh, source, store


def test_refreshed_profile_is_that_of_the_whole_table(spark, growing):
    grow, refresh, source, _ = growing
    grow(0, 900)
    grow(900, 1000)
    assert by_name(refresh())["id"].rows == 1000
    grow(1000, 4000)
    got = by_name(refresh())
    whole = spark.read.parquet(source)
    assert [r.ordinal for r in sorted(got.values(), key=lambda r: r.ordinal)] == [1, 2, 3, 4, 5]
    for s in profile_numeric(whole, quantiles=(0.49, 0.51), histogram=True, distinct=True):
        r = got[s.name]
        assert (r.rows, r.missing) == (4000, s.missing)
        if not s.n:
            assert (r.distinct, r.mean, r.std, r.min, r.median, r.bins) == (0, None, None, None, None, None)
            continue
        assert (r.min, r.max) == (s.min, s.max)
        assert r.mean == pytest.approx(s.mean, rel=1e-13) and r.std == pytest.approx(s.std, rel=1e-7)
        assert s.quantiles[0.49] <= r.median <= s.quantiles[0.51]
        assert sum(r.bins) == pytest.approx(s.n, abs=10)
        assert max(abs(a - b) for a, b in zip(r.bins, s.hist)) <= 0.02 * s.n
        assert r.distinct == pytest.approx(s.distinct, rel=0.05)
    assert got["steps"].distinct == 11
    assert (got["name"].distinct, got["name"].missing, got["name"].mean) == (3, 1000, None)


def test_a_repeated_batch_counts_once(spark, growing):
    grow, refresh, source, store = growing
    grow(0, 50)
    refresh()
    profiles.add_batch(spark.read.parquet(source), 0, store)
    assert {r.rows for r in profiles.stored_profile(spark, store).collect()} == {50}


def test_a_table_without_rows(spark):
    r = by_name(profiles.summarise(spark.createDataFrame([], SCHEMA)))
    assert len(r) == 5 and all((x.rows, x.missing, x.distinct, x.bins) == (0, 0, 0, None) for x in r.values())
