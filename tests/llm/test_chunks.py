import random

from tabprobe.llm.chunks import CHUNK_BYTES, GEAR, LEAST_BYTES, cuts, drop_repeated_passages


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioustrnlé", k=rng.randint(2, 9))) for _ in range(n))


def test_cuts_equal_a_hash_rolled_byte_by_byte():
    data, rolling, want, last = prose(random.Random(1), 500).encode(), 0, [], -LEAST_BYTES
    for i, b in enumerate(data):
        rolling = (rolling * 2 + int(GEAR[b])) % 65536
        if rolling < 65536 // CHUNK_BYTES:
            want += [i + 1] * (i + 1 - last >= LEAST_BYTES)
            last = i + 1
    assert cuts(data).tolist() == sorted({*want, len(data)})


def test_insertions_leave_the_chunks_behind_them_unchanged():
    rng = random.Random(2)
    text = prose(rng, 2000).encode()
    shifted = b"inserted " + text
    assert len({c - 9 for c in cuts(shifted).tolist()} ^ set(cuts(text).tolist())) <= 3


def test_finds_shared_passages_and_leaves_the_rest_alone(spark):
    rng = random.Random(3)
    passages = [prose(rng, 60) for _ in range(30)]
    docs = [(i, prose(rng, rng.randint(50, 300)), None) for i in range(200)]
    for k, passage in enumerate(passages):
        for i in (2 * k, 2 * k + 80):
            words = docs[i][1].split(" ")
            at = rng.randrange(len(words))
            docs[i] = (i, " ".join(words[:at] + [passage] + words[at:]), None)
    df = spark.createDataFrame(docs, "doc_id long, text string, first_ids string").coalesce(1)
    got = {r.doc_id: r for r in drop_repeated_passages(df).collect()}
    caught = [k for k in range(30) if got[2 * k + 80].first_ids_ == [2 * k]]
    assert len(caught) >= 29
    for i, text, _ in docs:
        if i % 2 or not 80 <= i < 140:
            assert got[i].text == text and got[i].removed_bytes == 0 and got[i].first_ids_ == []


def test_chunks_known_from_different_documents_are_no_passage(spark):
    rng = random.Random(5)
    text = prose(rng, 100).replace("é", "e")
    edges = [0, *cuts(text.encode()).tolist()]
    parts = [text[a:b] for a, b in zip(edges, edges[3:])]
    assert max(map(len, parts)) < 300 < len(text)
    rows = [(i, f"{prose(rng, 20)} {part} {prose(rng, 20)}") for i, part in enumerate(parts)] + [(99, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in drop_repeated_passages(df, min_bytes=300).collect()}
    assert got[99].text == text and got[99].first_ids == []


def test_names_every_source_and_keeps_characters_whole(spark):
    rng = random.Random(6)
    long, short = prose(rng, 200), prose(rng, 40)
    accents = "".join(rng.choices("éèàü", k=4000))
    changed = "".join(rng.choice("éèàü") if rng.random() < 0.01 else c for c in accents)
    rows = [(1, long), (2, short), (3, f"{long} {short}"), (4, accents), (5, changed)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in drop_repeated_passages(df).collect()}
    assert got[3].first_ids == [1, 2] and got[5].removed_bytes > 0
    for i, text in rows:
        assert len(got[i].text.encode()) + got[i].removed_bytes == len(text.encode())


def test_odd_rows(spark):
    text = prose(random.Random(4), 100)
    df = spark.createDataFrame([(1, None), (1, text), (1, text), (None, text), (2, "")], "doc_id long, text string").coalesce(1)
    got = [(r.doc_id, r.text, r.removed_bytes, r.first_ids) for r in drop_repeated_passages(df).collect()]
    n = len(text.encode())
    assert sorted(got, key=str) == sorted([(1, None, 0, []), (1, text, 0, []), (1, "", n, [1]), (None, "", n, [1]), (2, "", 0, [])], key=str)
    assert drop_repeated_passages(df.limit(0)).count() == 0
