import random

import xxhash

from tabprobe.llm.components import connected_components
from tabprobe.llm.simhash import close_fingerprints, fingerprint, near_duplicates


def plain_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {n: root(n) for n in nodes}


def test_fingerprints_equal_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices(["a", "B", "É", " ", "\n", "\x1f", "word", " "], k=rng.randint(0, 40)))
        assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_links_join_exactly_what_is_within_the_distance(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(63) for _ in range(12)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for s in seeds for _ in range(12)}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.component for r in connected_components(close_fingerprints(df, 2)).collect()}
    want = components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(-5, -5), (200, 201), (201, 200), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, base, 1), (3, base + " tail", 1), (9, None, 1), (8, "", 1), (None, " ", 1), (5, base, 1), (None, "alone here now", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(df, 3, 2).collect())
    assert got == [(0, 0), (0, 8), (3, 3), (5, 3), (5, 3), (8, 8), (9, 8)]
    assert near_duplicates(df.limit(0), 3, 2).count() == 0
