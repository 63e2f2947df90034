"""Secrets in text: a trigram index names the texts that each rule could match, and only those are searched."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from tabprobe.llm.rows import id_and_text
from tabprobe.llm.trigrams import TrigramIndex, trigram_query, trigrams_of


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,4}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[A-Za-z0-9._-]{1,64}:[^\s/@:]{3,64}@"),
)


def find_secrets(texts: list[str], rules: Sequence[Rule] = RULES) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of every secret of each text by start, then in the order of the rules."""
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex([t.encode() for t in texts], set().union(*map(trigrams_of, queries)))
    found = [[] for _ in texts]
    for rule, query in zip(rules, queries):
        pattern = re.compile(rule.pattern, re.ASCII)
        for i in index.search(query):
            found[i] += [
                (rule.kind, *m.span())
                for m in pattern.finditer(texts[i])
                if m.end(rule.group) - m.start(rule.group) >= rule.least
            ]
    return [sorted(spans, key=lambda s: s[1]) for spans in found]


def secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Every block of texts gets an inverted index of the trigrams that the rules ask
    for, where the task reads them: no text and no posting is shuffled, and a lost
    task is simply run again. A rule without mandatory trigrams reads all texts.
    Spans are half-open code point positions in whole texts. A null or empty text
    has none; rows that repeat an id are each reported; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in found]
                for found in find_secrets(b["text"].tolist(), rules)
            ]
            yield pd.DataFrame({"doc_id": b["doc_id"], "spans": spans})

    kind = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    return id_and_text(docs, id_col, text_col).mapInPandas(scan, kind)
