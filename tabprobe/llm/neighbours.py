"""Nearest neighbours by inner product: an NN-descent graph and greedy search along it.

The graph starts with the nearest vectors on the same side of random planes. In each
round Spark joins every vector with the neighbours of its neighbours, and the nearest
of all that were met are kept. A query walks the finished graph from the nearest of
its entry points towards nearer vectors.

Vectors are dealt to shards of bounded size, each with its own graph, so one task
never holds more than a shard; a query asks every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.session import materialize

SHARD_VECTORS = 8192
QUERY_BLOCK = 16_384
LINKS = 16
#: The first links come from so many random partitions of a shard, into parts of so many vectors at most.
PARTITIONS = 4
PART_VECTORS = 512
ROUNDS = 1
ENTRY_POINTS = 1024
#: A search goes on while one of so many nearest vectors found has not been visited.
SEARCH_WIDTH = 200
STEP = 16
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 200_000


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    return rows.filter(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def sharded(rows: DataFrame, copies: int) -> DataFrame:
    """Distinct vectors with their ``copies`` smallest ids, dealt to shards.

    ``node`` is the smallest id. ``lift`` is a further coordinate that gives all
    vectors the same length, so the nearest by inner product are the nearest by angle.
    """
    first = rows.dropDuplicates(["id", "vector"]).withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    nodes = first.filter(F.col("place") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    nodes = materialize(nodes.select(F.element_at("ids", 1).alias("node"), "ids", "vector", square.alias("square")))
    n, most = nodes.agg(F.count("*"), F.max("square")).collect()[0]
    shards = max(1, math.ceil(n / SHARD_VECTORS))
    lift = F.sqrt(F.greatest(F.lit(0.0), F.lit(most or 0.0) - F.col("square")))
    return materialize(nodes.select(F.expr(f"pmod(xxhash64(vector), {shards})").alias("shard"), "node", "ids", "vector", lift.alias("lift")))


def _matrix(nodes: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.stack(nodes["vector"]), nodes["lift"]]).astype(np.float32)


def _best_links(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``x``, its LINKS nearest among the pairs a-b; short lists repeat their last link."""
    n = len(x)
    pairs = np.unique(a.astype(np.int64) * n + b)
    a, b = np.divmod(pairs, n)
    a, b = a[a != b], b[a != b]
    near = np.concatenate([np.einsum("ij,ij->i", x[a[i : i + PAIRS_AT_ONCE]], x[b[i : i + PAIRS_AT_ONCE]]) for i in range(0, max(1, len(a)), PAIRS_AT_ONCE)])
    order = np.lexsort((-near, a))
    a, b = a[order], b[order]
    first, last = np.searchsorted(a, np.arange(n)), np.searchsorted(a, np.arange(n), side="right")
    at = np.minimum(first[:, None] + np.arange(LINKS), np.maximum(last - 1, first)[:, None])
    return np.where((last > first)[:, None], b[np.minimum(at, max(0, len(b) - 1))] if len(b) else 0, np.arange(n)[:, None])


def _linked(nodes: pd.DataFrame, links: np.ndarray) -> pd.DataFrame:
    ids = nodes["node"].to_numpy()
    return pd.DataFrame({"shard": nodes["shard"], "node": ids, "links": list(ids[links])})


LINKED = "shard long, node long, links array<long>"


def _random_parts(x: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """The rows of ``x`` in parts of PART_VECTORS at most, halved again and again by planes between two random rows."""
    parts = [np.arange(len(x))]
    while max(map(len, parts)) > PART_VECTORS:
        halves = []
        for part in parts:
            a, b = rng.choice(part, 2, replace=False)
            side = np.argpartition(x[part] @ (x[a] - x[b]), len(part) // 2)
            halves += [part[side[: len(part) // 2]], part[side[len(part) // 2 :]]]
        parts = halves
    return parts


def _first_links(x: np.ndarray) -> np.ndarray:
    """For every row of ``x``, the nearest of those that share a part with it."""
    rng, a, b = np.random.default_rng(len(x)), [], []
    for _ in range(PARTITIONS):
        for part in _random_parts(x, rng):
            near = x[part] @ x[part].T
            np.fill_diagonal(near, -np.inf)
            k = min(LINKS, len(part) - 1)
            a.append(np.repeat(part, k))
            b.append(part[np.argpartition(-near, k, axis=1)[:, :k]].ravel())
    return _best_links(x, np.concatenate(a), np.concatenate(b))


def first_graph(nodes: DataFrame) -> DataFrame:
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        return _linked(part, _first_links(_matrix(part)))

    return materialize(nodes.groupBy("shard").applyInPandas(run, LINKED))


def improved(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent: every vector meets the neighbours of those it is linked to, either way."""
    out = graph.select("shard", "node", F.explode("links").alias("via"))
    both = out.union(out.select("shard", "via", "node")).union(graph.select("shard", "node", "node")).distinct()
    met = both.join(graph.select("shard", F.col("node").alias("via"), "links"), ["shard", "via"]).select("shard", "node", "links")

    def run(met: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        ids = part["node"].to_numpy()
        a = np.repeat(np.searchsorted(ids, met["node"]), met["links"].map(len))
        b = np.searchsorted(ids, np.concatenate(met["links"].to_numpy()))
        return _linked(part, _best_links(_matrix(part), a, b))

    return materialize(met.groupBy("shard").cogroup(nodes.groupBy("shard")).applyInPandas(run, LINKED))


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``links``, the nearest neighbours found for every node within its shard."""
    graph = first_graph(nodes)
    for _ in range(rounds):
        graph = improved(graph, nodes)
    return graph


def _both_ways(links: np.ndarray) -> np.ndarray:
    """The links of a graph and as many of those that lead to each node."""
    n, k = links.shape
    to, source = links.ravel(), np.repeat(np.arange(n), k)
    order = np.argsort(to, kind="stable")
    to, source = to[order], source[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    back = np.repeat(np.arange(n)[:, None], k, axis=1)
    back[to[place < k], place[place < k]] = source[place < k]
    return np.concatenate([links, back], axis=1)


def greedy_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query, the ``width`` nearest rows of ``x`` met on the way (in no order)."""
    n, q, width = len(x), len(queries), min(width, len(x))
    entry = np.unique(np.linspace(0, n - 1, max(ENTRY_POINTS, width)).astype(int))
    # Where a query met a row: 0 for nowhere yet, else 1 + the place among the links followed at once.
    met = np.zeros((q, n), dtype=np.int32)
    met[:, entry] = 1
    best, near = np.tile(entry, (q, 1)), queries @ x[entry].T
    visited = np.zeros(best.shape, dtype=bool)
    while True:
        chosen = np.argpartition(-near, width - 1, axis=1)[:, :width]
        best, near, visited = (np.take_along_axis(m, chosen, axis=1) for m in (best, near, visited))
        value = np.where(visited, -np.inf, near)
        pick = np.argpartition(-value, min(STEP, width) - 1, axis=1)[:, :STEP]
        unvisited = ~np.take_along_axis(visited, pick, axis=1)
        if not unvisited.any():
            return best
        np.put_along_axis(visited, pick, True, axis=1)
        to = links[np.take_along_axis(best, pick, axis=1)].reshape(q, -1)
        at, place = np.nonzero(np.repeat(unvisited, links.shape[1], axis=1) & (met[np.arange(q)[:, None], to] == 0))
        node = to[at, place]
        met[at, node] = place + 1
        once = met[at, node] == place + 1
        at, place, node = at[once], place[once], node[once]
        score = np.full(to.shape, -np.inf, dtype=np.float32)
        score[at, place] = np.einsum("ij,ij->i", queries[at], x[node])
        best, near = np.concatenate([best, to], axis=1), np.concatenate([near, score], axis=1)
        visited = np.concatenate([visited, np.isneginf(score)], axis=1)


def _each(n: int):
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", width: int = SEARCH_WIDTH
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest found for each query.

    The score is the inner product of the original vectors in double precision;
    ties go to the smaller id, and a row is never its own neighbour. Equal vectors
    are one node, so any number of copies is answered exactly. Rows whose id is
    null, or whose vector is null, zero or holds a null or non-finite component,
    take no part; repeated rows count once. All vectors must have one length.
    """
    nodes = sharded(usable(vectors, id_col, vector_col), k + 1)
    graph = neighbour_graph(nodes)
    asked = materialize(usable(queries, id_col, vector_col).dropDuplicates(["id"]))
    shards, total = nodes.agg(F.max("shard")).collect()[0][0], asked.count()
    kind = "query_id long, score double, ids array<long>"
    if shards is None or not total:
        found = vectors.sparkSession.createDataFrame([], kind)
    else:
        blocks = math.ceil(total / QUERY_BLOCK)
        asked = asked.withColumn("block", F.expr(f"pmod(xxhash64(id), {blocks})")).withColumn("shard", _each(shards + 1))
        held = nodes.join(graph, ["shard", "node"]).withColumn("block", _each(blocks))

        def run(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(part) and len(wanted):
                part = part.sort_values("node")
                ids, exact, x = part["ids"].to_numpy(), np.stack(part["vector"]), _matrix(part)
                links = _both_ways(np.searchsorted(part["node"], np.stack(part["links"])))
                for at in range(0, len(wanted), QUERIES_AT_ONCE):
                    some = wanted.iloc[at : at + QUERIES_AT_ONCE]
                    q = np.stack(some["vector"])
                    lifted = np.column_stack([q, np.zeros(len(q))]).astype(np.float32)
                    for query, vector, best in zip(some["id"], q, greedy_search(x, links, lifted, width)):
                        best = np.sort(best)
                        score = (exact[best] * vector).sum(axis=1)
                        out += [(query, score[i], ids[best[i]]) for i in np.argsort(-score, kind="stable")[: k + 1]]
            return pd.DataFrame(out, columns=["query_id", "score", "ids"])

        found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(run, kind)
    ranked = (
        found.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    )
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
