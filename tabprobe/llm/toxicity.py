"""Toxicity by weak supervision.

Lexicon voters (terms that labelled toxic texts hold significantly more often than
others, grouped by how much more often) and pattern voters look at every training text. A generative model learns from
their votes alone how far to trust each, and gives every text a probability. A
linear classifier over the terms is then trained on those probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabprobe.llm.label_model import LabelModel
from tabprobe.llm.rows import id_and_text, text_batches
from tabprobe.session import materialize

#: At most so many labelled texts are read to find terms and to fit the classifier.
MAX_EXAMPLES = 20_000
EXAMPLE_PARTS = 12
MAX_TERMS = 2_000
#: A term needs so much evidence (the G statistic of a likelihood-ratio test, above what chance gives
#: among some 100,000 terms) and so many times the share of clean texts.
LEAST_EVIDENCE = 20.0
LEAST_RATIO = 5.0
LEXICONS = 8
STEMS = (4, 5, 6)
#: Share of a text's words that must hold a term, after taking off what chance may give.
LEAST_SHARE = 0.01
CHANCE = 0.5

WORD = re.compile(r"\w+")
#: Shouting, piled-up marks and words that address the reader.
PATTERNS = (
    str.isupper,
    lambda text: "!!!" in text or "???" in text,
    lambda text: " you are " in text or "you're" in text,
)
VOTERS = LEXICONS + len(PATTERNS) + 1


def words_of(token: str) -> list[str]:
    """The words of a text's part between white space."""
    return [token] if token.isalnum() else WORD.findall(token)


def terms_of(word: str) -> set[str]:
    """A word, marked with a final $, and its stems of 4 to 6 letters."""
    return {word + "$", *(word[:n] for n in STEMS if len(word) >= n)}


def terms(text: str) -> set[str]:
    """The distinct terms of a text."""
    words = {w for token in set(text.lower().split()) for w in words_of(token)}
    return {w + "$" for w in words} | {w[:n] for n in STEMS for w in words if len(w) >= n}


def known_terms(text: str, known: frozenset[str], heads: frozenset[str]) -> list[str]:
    """The terms in ``known`` that a text holds, if enough of its words hold one.

    ``heads`` are the first three letters of all known terms. A long text holds some
    stem by chance, so matches count relative to its length.
    """
    tokens = text.lower().split()
    found, matching = set(), set()
    for token in set(tokens):
        for word in words_of(token):
            if word[:3] in heads:
                hits = known & terms_of(word)
                if hits:
                    found |= hits
                    matching.add(token)
    if found and sum(t in matching for t in tokens) - CHANCE < LEAST_SHARE * len(tokens):
        return []
    return sorted(found)


def votes_of(found: list[str], text: str, lexicon_of: dict[str, int]) -> int:
    """One bit per voter that speaks up: a lexicon or pattern that is found, or the one that finds no term."""
    votes = sum(1 << v for v in {lexicon_of[t] for t in found})
    votes |= sum(1 << LEXICONS + i for i, p in enumerate(PATTERNS) if p(text))
    return votes if found else votes | 1 << VOTERS - 1


class Toxicity(NamedTuple):
    """A fitted classifier: a weight per term, and the label model it was trained on."""

    weights: dict[str, float]
    intercept: float
    voters: LabelModel | None


def _toxic_terms(examples: DataFrame) -> dict[str, int]:
    """Terms that occur in a significantly larger share of the toxic texts, and the lexicon of each.

    Each lexicon holds terms of up to twice the ratio of the one before, so that
    ambiguous terms do not share a voter with clear ones.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for b in batches:
            for text, label in zip(b["text"], b["label"]):
                seen[label].update(terms(text))
        rows = [(t, seen[1][t], seen[0][t]) for t in seen[1].keys() | seen[0].keys()]
        yield pd.DataFrame(rows, columns=["term", "toxic", "clean"])

    totals = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    counts = examples.select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    part = lambda n: n * F.log(F.greatest(n, F.lit(1)).cast("double"))
    a, b, every = F.col("toxic"), F.col("clean"), toxic + clean
    cells = part(a) + part(b) + part(toxic - a) + part(clean - b)
    margins = part(a + b) + part(every - a - b) + part(F.lit(toxic)) + part(F.lit(clean))
    evidence = 2 * (cells - margins + part(F.lit(every)))
    ratio = (a + 0.5) / (toxic + 1) / ((b + 0.5) / (clean + 1))
    found = counts.select("term", evidence.alias("evidence"), ratio.alias("ratio"))
    found = found.filter((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("ratio") >= LEAST_RATIO))
    best = found.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect()
    return {r.term: min(LEXICONS - 1, int(np.log2(r.ratio / LEAST_RATIO))) for r in best}


def sampled(rows: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """At most about ``most`` rows, the same ones each time; all, if there are no more."""
    # A share by hash, a little under the bound: no task has to gather or sort the rows.
    share = min(1.0, 0.95 * most / max(1, rows.count()))
    if share == 1:
        return rows
    return rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(texts: DataFrame, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Toxicity:
    """Learn from ``examples`` (text, label 0 or 1) and the unlabelled ``texts`` (text).

    The labels choose the terms of the lexicons and anchor the label model, which
    counts votes over all ``texts``. ``max_examples`` examples are used at most, the
    same ones each time. Rows with a null text or another label are
    ignored. Without toxic examples every text scores zero.
    """
    examples = examples.filter(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    examples = sampled(examples, max_examples).select("text", F.col("label").cast("int").alias("label"))
    examples = materialize(examples.repartition(EXAMPLE_PARTS))
    lexicon_of = _toxic_terms(examples)
    if not lexicon_of:
        return Toxicity({}, -50.0, None)
    lexicon = list(lexicon_of)
    known, heads = frozenset(lexicon), frozenset(t[:3] for t in lexicon)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [known_terms(t, known, heads) for t in b["text"]]
            votes = [votes_of(f, t, lexicon_of) for f, t in zip(found, b["text"])]
            yield pd.DataFrame({"terms": found, "votes": votes, "label": b["label"]})

    cast = "terms array<string>, votes int, label int"
    marked = materialize(examples.mapInPandas(vote, cast))
    texts = texts.filter(F.col("text").isNotNull()).select("text", F.lit(-1).alias("label"))
    votes = texts.mapInPandas(vote, cast).select("votes", "label").union(marked.select("votes", "label"))
    combined = votes.groupBy("votes").pivot("label", [-1, 0, 1]).count().fillna(0).toPandas()
    bits = np.arange(VOTERS)
    spread = lambda v: (np.asarray(v, dtype=np.int64)[:, None] >> bits & 1).astype(float)
    table = spread(combined["votes"])
    known_counts = combined[["0", "1"]].to_numpy(dtype=float).T
    start = (known_counts[1] + 0.05) / (known_counts.sum(axis=0) + 1)
    model = LabelModel(table, combined["-1"].to_numpy(dtype=float), known_counts, start)

    every = np.arange(1 << len(bits))
    chance = F.element_at(F.array(*map(F.lit, model.posterior(spread(every)).round(6).tolist())), F.col("votes") + 1)
    rows = marked.withColumn("p", chance)
    # A text counts as toxic with its probability and as clean with the rest.
    rows = rows.select("terms", F.explode(F.array(*(F.struct(F.lit(y).alias("y"), w.alias("w")) for y, w in ((1.0, F.col("p")), (0.0, 1 - F.col("p")))))).alias("l"))
    vectors = CountVectorizerModel.from_vocabulary(lexicon, inputCol="terms", outputCol="features")
    data = materialize(vectors.transform(rows.select("terms", "l.y", "l.w").filter("w > 0")).select("features", "y", "w"))
    line = LogisticRegression(labelCol="y", weightCol="w", regParam=1e-5, maxIter=60, standardization=False).fit(data.coalesce(4))
    return Toxicity(dict(zip(lexicon, line.coefficients.toArray().tolist())), line.intercept, model)


def score_of(spark: SparkSession, text: Column, model: Toxicity) -> Column:
    """The score (0 to 1, higher: likelier toxic) of a text column; the whole text is read."""
    sent = spark.sparkContext.broadcast((model.weights, model.intercept))

    @F.pandas_udf(DoubleType())
    def run(texts: pd.Series) -> pd.Series:
        weights, intercept = sent.value
        known, heads = frozenset(weights), frozenset(t[:3] for t in weights)
        sums = np.array([sum(map(weights.get, known_terms(text, known, heads))) for text in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -50, 50))))

    return run(F.coalesce(text.cast("string"), F.lit("")))


def score(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row.

    A null or empty text has no toxic term and scores low; other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    return rows.select("doc_id", score_of(docs.sparkSession, F.col("text"), model).alias("score"))


def without_toxic(docs: DataFrame, model: Toxicity, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows that score under ``threshold``, with all their columns; no row leaves its partition."""
    return text_batches(docs).filter(score_of(docs.sparkSession, docs[text_col], model) < threshold)
