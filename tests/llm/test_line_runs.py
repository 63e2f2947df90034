import random

from tabprobe.llm.line_runs import drop_repeated_lines


def plain(texts, least):
    """Tries every run of lines against every earlier place; what lies in the run's first place stays."""
    lines = [[s.strip() for s in t.split("\n") if s.strip()] for t in texts]
    first, gone = {}, [set() for _ in texts]
    for d, doc in enumerate(lines):
        for i in range(len(doc)):
            for j in range(i + 1, len(doc) + 1):
                run = tuple(doc[i:j])
                at, start = first.setdefault(run, (d, i))
                if (at, start) != (d, i) and sum(map(len, run)) >= least:
                    gone[d].update(range(max(i, start + j - i) if at == d else i, j))
    return gone, lines


def test_removes_exactly_the_runs_that_occurred_before(spark):
    rng = random.Random(8)
    stock = [[rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(1, 12))] for _ in range(12)]
    texts = []
    for _ in range(60):
        doc = []
        for _ in range(rng.randint(0, 4)):
            run = rng.choice(stock)
            a = rng.randrange(len(run))
            doc += run[a : a + rng.randint(1, 12)] + [str(rng.random())] * rng.randint(0, 2) + [" "] * rng.randint(0, 1)
        texts.append("\n".join(doc))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    gone, lines = plain(texts, 20)
    assert sum(map(len, gone)) > 50 and any(0 < len(g) < len(x) for g, x in zip(gone, lines))
    for r in drop_repeated_lines(df, 20).collect():
        want = [s for i, s in enumerate(lines[r.doc_id]) if i not in gone[r.doc_id]]
        assert [s.strip() for s in r.text.split("\n") if s.strip()] == want
        assert r.removed_lines == len(gone[r.doc_id])


def test_odd_rows(spark):
    line = "a line that is long enough to be taken away"
    rows = [(1, None, 1), (1, line, 2), (1, line, 3), (None, f"x\n\n{line}\r\n", 4), (2, "", 5), (3, f"{line}\n" * 3, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int").coalesce(1)
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "removed_lines", "removed_lines_"]
    assert {r.removed_lines: r.text for r in got.collect()} == {1: None, 2: line, 3: "", 4: "x\n\n", 5: "", 6: ""}
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_the_first_of_overlapping_copies_stays(spark):
    texts = ["\n".join(["x" * 20] * n) for n in (3, 2, 1)] + ["\n".join(["ab" * 8, "cd" * 8] * 3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in drop_repeated_lines(df, 40).collect()}
    assert got == {0: "\n".join(["x" * 20] * 2), 1: "", 2: "x" * 20, 3: "\n".join(["ab" * 8, "cd" * 8, "ab" * 8])}
