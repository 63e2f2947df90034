import numpy as np

from tabprobe.llm.neighbours import LINKS, _both_ways, _first_links, greedy_search, nearest


def plain(rows, queries, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    for i, v in queries:
        score = (x * np.array(v)).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        yield from ((i, r + 1, int(ids[j])) for r, j in enumerate(order))


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 48)) * rng.uniform(0.5, 1.5, size=(3000, 1))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest(df, df.filter("vec_id % 20 = 0")).collect()}
    want = {(q, v) for q, _, v in plain(rows, rows[::20], 20)}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_odd_rows_and_many_copies(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [1.0, 0.0]) for i in range(1, 60)] + [(100, [0.0, 2.0]), (101, [3.0, 1.0])]
    bad = [(200, None), (201, [0.0, 0.0]), (202, [nan, 1.0]), (203, [None, 1.0]), (204, [inf, 1.0]), (None, [1.0, 1.0]), (100, [0.0, 2.0])]
    df = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>")
    queries = df.filter("vec_id in (5, 59, 100, 200, 201)")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nearest(df, queries, 20).collect())
    assert got == sorted(plain(good, [good[4], good[58], good[59]], 20))
    assert nearest(df.limit(0), df.limit(0)).count() == 0 and nearest(df, df.limit(0)).count() == 0


def test_a_search_scores_a_part_of_the_vectors():
    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, at):
            found = super().__getitem__(at)
            Counted.rows += len(found) if found.ndim == 2 else 0
            return found

    rng = np.random.default_rng(3)
    x = rng.normal(size=(8000, 33)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    queries = x[::200]
    links = _first_links(x)
    assert links.shape == (8000, LINKS)
    found = greedy_search(x.view(Counted), _both_ways(links), queries, 256)
    want = np.argsort(-(queries @ x.T), axis=1)[:, :20]
    assert np.mean([np.isin(w, f).mean() for w, f in zip(want, found)]) >= 0.9
    assert Counted.rows < len(queries) * len(x) / 2
