import random
from collections import Counter

from tabprobe.llm.spelling import signatures, spelling_variants, word_counts


def one_edit(a, b):
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form = best if best is not None and words[best] >= 2 * n else None
        out[w] = [n, len(near), form, words.get(form)]
    for w in out:
        root = w
        while out[root][2] is not None:
            root = out[root][2]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


def variants(df):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


def test_near_words_share_a_signature():
    rng = random.Random(5)
    letters = "aabcdeéz"
    for _ in range(3000):
        word = "".join(rng.choices(letters, k=rng.randint(5, 12)))
        at = rng.randrange(len(word))
        new = rng.choice(letters)
        for other in (word[:at] + new + word[at + 1 :], word[:at] + new + word[at:], word[:at] + word[at + 1 :]):
            assert len(other) < 5 or set(signatures(word)) & set(signatures(other))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    counts = Counter()
    for _ in range(1200):
        counts["".join(rng.choices("abß", k=rng.randint(4, 8)))] = rng.choice([1, 2, 3, 3, 5, 6, 11, 24, 50])
    counts |= {"receive": 64, "recieve": 9, "receve": 32, "recave": 16, "recavé": 4}
    rows = list(counts.items()) + [(None, 9), ("abcde", None)]
    got = variants(spelling_variants(spark.createDataFrame(rows, "word string, n long")))
    expected = plain_variants(counts)
    assert got == expected
    assert expected["recavé"][2:] == ("recave", 16, "receive")


def test_words_of_odd_rows(spark):
    texts = [None, "", "Straße STRASSE straße", "É é Ünter x-ray", "word " * 50_000, "word"]
    docs = spark.createDataFrame([(1, t, 0) for t in texts], "doc_id long, text string, n long")
    got = {r.word: r.n for r in word_counts(docs).collect()}
    assert got == {"straße": 2, "strasse": 1, "É": 1, "é": 1, "Ünter": 1, "x": 1, "ray": 1, "word": 50_001}


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(word_counts(none)).count() == 0
