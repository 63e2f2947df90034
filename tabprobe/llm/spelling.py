"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.llm.rows import id_and_text
from tabprobe.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
A_TO_Z = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
#: Words counted in a task before it hands over its counts.
WORDS_HELD = 200_000
#: Parts that a letter multiset is split into. Two of them may differ between near words.
PARTS = 6
DIFFERING = 2
#: One edit leaves a word's first letters or its last ones alone.
EDGE = 2
#: Shorter words could have their edit in both edges at once.
LEAST_LETTERS = 2 * EDGE + 1


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of letters in whole texts, with A-Z in lower case.

    A null or empty text has no words; repeated rows are counted each time. Tasks
    add up their own counts first, so a very frequent word is no hot key.
    """

    def table(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for b in batches:
            for text in b["text"]:
                seen.update(RUN.findall(text.translate(A_TO_Z) if not text.isascii() else text.lower()))
                if len(seen) >= WORDS_HELD:
                    yield table(seen)
                    seen.clear()
        if seen:
            yield table(seen)

    counts = id_and_text(docs, id_col, text_col).mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> list[int]:
    """Hashes of which near words share at least one.

    The word's letters, numbered by occurrence, are the ones of a binary vector. One
    edit changes at most two of them. With the vector in PARTS parts, some choice of
    all but two parts is therefore equal, and so are the first or the last letters.
    """
    parts, seen = [[] for _ in range(PARTS)], Counter()
    for letter in sorted(word):
        parts[(ord(letter) + seen[letter]) % PARTS].append(letter)
        seen[letter] += 1
    texts = ["".join(p) for p in parts]
    out = []
    for kept in combinations(range(PARTS), PARTS - DIFFERING):
        key = f"{kept}{'|'.join(texts[p] for p in kept)}"
        for edge in ("<" + word[:EDGE], ">" + word[-EDGE:]):
            out.append(xxhash.xxh64_intdigest(key + edge) - (1 << 63))
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct words one edit apart, with their counts ``n_a`` and ``n_b``.

    ``words`` holds each ``word`` once, with ``n``. Candidates meet by an equi-join on
    their signatures and are then compared letter by letter.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(signature=[signatures(w) for w in b["word"]])

    signed = words.select("word", "n").mapInPandas(sign, "word string, n long, signature array<long>")
    signed = materialize(signed).withColumn("signature", F.explode("signature"))
    a = signed.select("signature", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = signed.select("signature", F.col("word").alias("b"), F.col("n").alias("n_b"))
    close = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1)
    met = a.join(b, "signature").filter(close & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where a chain of ``form``s ends.

    Every round doubles the steps taken. Counts double along a chain, so few rounds do.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.filter("next is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """Every word that occurs ``least_n`` times, with the spelling that it is a variant of.

    Takes ``word`` and ``n`` (:func:`word_counts`); rows that repeat a word are added
    up, and words under 5 letters, null words and null counts are left out. Gives ``word``, ``n``,
    ``n_near`` (words one edit apart), ``form`` (the most frequent of them, the first in
    code-point order on ties, if it occurs ``ratio`` times as often; else null),
    ``form_n`` and ``root`` (where the chain of forms ends; the word itself without one).
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that chains of forms end")
    words = counts.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words.filter(F.col("n") >= least_n))
    pairs = materialize(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")).alias("near"))
    both = both.union(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("word")).alias("near"))
    )
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near.word")).alias("form"),
        F.when(is_form, -F.col("near.n")).alias("form_n"),
    )
    found = materialize(found)
    roots = _last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
