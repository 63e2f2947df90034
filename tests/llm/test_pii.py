"""Every address, number and account below is made up for the tests."""

import random
import re

from tabprobe.llm.pii import find_spans, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def keep(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else (2 * int(d)) // 10 + (2 * int(d)) % 10 for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if keep(k, m.group())]


def test_spans_equal_the_plain_patterns_on_random_texts():
    rng = random.Random(3)
    parts = list("a.@-+ ()%_é\n") + ["1", "25", "256", "0", "4111111111111111", "a@b.c", "1.2.3.4", "+1 555", "x"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        assert [s[:3] for s in find_spans(text) if s.kind != "iban"] == plain(text), text


def test_account_numbers_need_a_right_checksum_and_context_moves_the_score():
    good, bad = "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"
    assert [s.kind for s in find_spans(good)] == ["iban"] and find_spans(bad) == []
    near, far = find_spans(f"iban {good}")[0], find_spans(good)[0]
    assert near.score > far.score


def test_account_numbers_end_before_the_next_word_or_number():
    belgian, german = "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"
    for after in (" BIC GKCCBEBB", " BANK", f" {german}", ".", ""):
        spans = [(s.start, s.end) for s in find_spans(belgian + after) if s.kind == "iban"]
        assert spans[0] == (0, 19) and len(spans) == 1 + (german in after)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "+1" + " " * 1_000_000, "a@" * 300_000):
        find_spans(text)


def test_odd_rows(spark):
    rows = [(1, None, "a@b.c"), (1, "a@b.c é 10.0.0.1", ""), (None, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = personal_data(df).collect()
    assert sorted(len(r.spans) for r in out) == [0, 0, 2]
    assert personal_data(df.limit(0)).count() == 0
