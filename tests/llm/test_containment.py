import random
import re

from tabprobe.llm.containment import contained_items, without_items


def shingles(text, size=5):
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text.lower())
    return words, lambda n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def plain(docs, items):
    out = set()
    for d, text in docs:
        _, of_doc = shingles(text)
        for i, item in items:
            words, of_item = shingles(item)
            size = min(5, len(words))
            mine = of_item(size) if size else set()
            if mine and len(mine & of_doc(size)) >= 0.8 * len(mine) - 1e-9:
                out.add((d, i, round(len(mine & of_doc(size)) / len(mine), 9)))
    return out


def test_equals_a_check_of_every_pair(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefgé" for b in ("in", "on", "Ü")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((2, 4, 5, 9, 14, 30))))) for i in range(40)]
    docs = []
    for d in range(150):
        text = rng.choices(words, k=rng.randint(0, 400))
        for _ in range(rng.randint(0, 2)):
            copy = rng.choice(items)[1].upper().split()
            if rng.random() < 0.6:
                copy[rng.randrange(len(copy))] = "changed"
            text[rng.randint(0, len(text)) :] = copy + text[:20]
        docs.append((d, ", ".join(text)))
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = plain(docs, items)
    assert len(want) > 50
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in got.collect()} == want


def test_odd_rows(spark):
    leak = "one two three four five six"
    docs = spark.createDataFrame([(1, None, 1), (1, f"x {leak} y", 2), (None, leak, 3), (2, "", 4), (1, "clean", 5)], "doc_id long, text string, row int")
    items = spark.createDataFrame([(7, leak), (8, None), (9, ""), (7, leak)], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in contained_items(docs, items).collect()) == [(0, 7), (0, 7), (1, 7), (1, 7)]
    assert sorted(r.row for r in without_items(docs, items).collect()) == [1, 4, 5]
    assert without_items(docs, items.limit(0)).count() == 5
    assert contained_items(docs.limit(0), items).count() == 0
