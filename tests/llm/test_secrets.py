"""The credentials in these texts are made up for the tests."""

import random
import re

from tabprobe.llm.secrets import RULES, Rule, find_secrets, secrets
from tabprobe.llm.trigrams import ALL, TrigramIndex, trigram_query, trigrams_of


def test_patterns_give_the_trigrams_that_a_match_must_hold():
    assert trigram_query("AKIA[A-Z0-9]+") == ("and", (b"aki", b"kia"))
    assert trigram_query("[0-9a-f]{16,}") == ALL
    assert trigram_query("ab?c+d") == ALL
    assert trigram_query("(abc|xyz).*") == ("or", (b"abc", b"xyz"))
    assert trigram_query("(abc|x.z)") == ALL
    assert trigram_query("gh[po]_[a-z]{3}") == ("or", (("and", (b"gho", b"ho_")), ("and", (b"ghp", b"hp_"))))
    assert trigram_query("(?:abc){2}") == ("and", (b"abc", b"bca", b"cab"))
    assert trigram_query("(?:abcd)?x") == ALL


def test_no_match_is_missed_by_the_index():
    rng = random.Random(3)
    patterns = ["ab+c", "(abc|bca)a?", "a(b|c)a[ab]", "(?:ab){2,}c", "[^a]bca", "abc(?=a)", "(?i:ABC)a", "(a|bcb)c*bb"]
    texts = ["".join(rng.choices("abcAé ", k=rng.choice([0, 1, 3, 9, 40]))) for _ in range(400)]
    for p in patterns:
        query = trigram_query(p)
        index = TrigramIndex([t.encode() for t in texts], trigrams_of(query))
        matching = {i for i, t in enumerate(texts) if re.search(p, t, re.ASCII)}
        assert matching <= set(index.search(query).tolist()), p


def plain_secrets(text):
    """Every rule on the whole text, matches that are too short dropped."""
    rows = []
    for order, r in enumerate(RULES):
        for m in re.finditer(r.pattern, text, re.ASCII):
            if len(m[r.group]) >= r.least:
                rows.append((m.start(), order, r.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(rows)]


def test_secrets_of_odd_rows(spark):
    hexes = "0123456789abcdef"
    texts = [
        None,
        "",
        "nothing to see",
        "é PassWord = 'abcdefghijkl' and token: token: abcdefghijklmno",
        "paſsword=abcdefghijklmnop",
        f"AKIA{'A' * 13} AKIA{'B' * 14} {hexes} {hexes[:15]}",
        f"api_key=\"{hexes}\"",
        "x" * 1_500_000 + " secret:" + "k" * 12,
        "postgres://reader:hunter22@db/main ghp_" + "aZ" * 18,
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[6], "x")]
    got = secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in got) == sorted(
        (str(i), plain_secrets(t or "")) for i, t, _ in rows
    )
    by_id = {r.doc_id: [s.kind for s in r.spans] for r in got}
    assert by_id[3] == ["assign"] and by_id[4] == [] and by_id[5] == ["access", "hex"]
    assert by_id[6] == ["assign", "hex"] and by_id[8] == ["url_password", "repository_token"]


def test_no_rows_and_own_rules(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secrets(empty).count() == 0
    assert find_secrets(["pin 1234", "none"], [Rule("pin", r"pin [0-9]+", least=8)]) == [[("pin", 0, 8)], []]
