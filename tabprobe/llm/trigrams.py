"""A trigram inverted index over a block of texts, and the Boolean queries that regular expressions give.

A query is ALL (any text may match), a trigram, or a tuple ("and" | "or", queries).
Texts and trigrams are UTF-8 bytes with A-Z in lower case, so one index serves
patterns with and without regard to case.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np

ALL = ()
#: A pattern part that stands for more strings than this counts as unknown text.
MAX_STRINGS = 64
#: Bytes indexed at a time; longer texts are read in several steps.
STEP = 1 << 20


def _join(kind: str, queries: Iterable) -> tuple | bytes:
    """AND drops parts that any text meets; OR is met by any text if one of its parts is."""
    parts = list(dict.fromkeys(queries))
    if kind == "and":
        parts = [q for q in parts if q != ALL]
    elif ALL in parts:
        return ALL
    return (kind, tuple(parts)) if len(parts) > 1 else parts[0] if parts else ALL


def _one_of(strings: set[str]) -> tuple | bytes:
    """One of the strings occurs: all trigrams of one of them do."""
    texts = [s.encode().lower() for s in sorted(strings)]
    return _join("or", (_join("and", (t[i : i + 3] for i in range(len(t) - 2))) for t in texts))


def _strings_or_query(op, arg) -> tuple[set[str] | None, tuple | bytes]:
    """What one part of a parsed pattern matches: a few known strings, or else a query."""
    if op is sre.LITERAL:
        return {chr(arg)}, ALL
    if op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
        return {chr(c) for _, c in arg}, ALL
    if op is sre.AT or op in (sre.ASSERT, sre.ASSERT_NOT):
        return {""}, ALL
    if op is sre.SUBPATTERN:
        return _sequence(arg[3])
    if op is sre.BRANCH:
        found = [_sequence(part) for part in arg[1]]
        if all(s is not None for s, _ in found):
            return set().union(*(s for s, _ in found)), ALL
        return None, _join("or", (q if s is None else _one_of(s) for s, q in found))
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
        least, most, part = arg
        if (least, most) == (0, 1):
            strings, _ = _sequence(part)
            return (None if strings is None else strings | {""}), ALL
        if least:
            strings, query = _sequence(list(part) * min(least, 8))
            return (strings if least == most <= 8 else None), (query if strings is None else _one_of(strings))
    return None, ALL


def _sequence(parts) -> tuple[set[str] | None, tuple | bytes]:
    whole, run, needed = True, {""}, []
    for op, arg in parts:
        strings, query = _strings_or_query(op, arg)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            needed += [_one_of(run), query]
            whole, run = False, strings if strings is not None and len(strings) <= MAX_STRINGS else {""}
    return (run, ALL) if whole else (None, _join("and", [*needed, _one_of(run)]))


def trigram_query(pattern: str) -> tuple | bytes:
    """The trigrams that every match of a regular expression must hold; ALL if it demands none.

    Case may be ignored for A-Z alone (re.ASCII), as the index does.
    """
    strings, query = _sequence(sre_parser.parse(pattern))
    return query if strings is None else _one_of(strings)


def trigrams_of(query: tuple | bytes) -> set[bytes]:
    """The trigrams that a query asks for."""
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(trigrams_of, query[1])) if query else set()


class TrigramIndex:
    """For each wanted trigram, the sorted positions of the texts that hold it."""

    def __init__(self, texts: list[bytes], wanted: set[bytes]):
        self.size = len(texts)
        codes = np.array(sorted(int.from_bytes(t) for t in wanted), dtype=np.int32)
        is_wanted = np.zeros(1 << 24, dtype=bool)
        is_wanted[codes] = True
        ends = np.cumsum([len(t) + 1 for t in texts])
        block = np.frombuffer(b"\n".join(texts).lower(), dtype=np.uint8)
        pairs = []
        for at in range(0, len(block) - 2, STEP):
            part = block[at : at + STEP + 2].astype(np.int32)
            grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            hits = np.flatnonzero(is_wanted[grams])
            owner = np.searchsorted(ends, hits + at, side="right")
            pairs.append(np.unique(np.searchsorted(codes, grams[hits]) * self.size + owner))
        keys = np.unique(np.concatenate(pairs)) if pairs else np.array([], dtype=np.int64)
        bounds = np.searchsorted(keys, np.arange(len(codes) + 1) * self.size)
        self.postings = {
            int(c).to_bytes(3): keys[a:b] % self.size for c, a, b in zip(codes, bounds, bounds[1:])
        }

    def search(self, query: tuple | bytes) -> np.ndarray:
        """Positions of the texts that meet a query, in order."""
        if query == ALL:
            return np.arange(self.size)
        if isinstance(query, bytes):
            return self.postings[query]
        merge = np.intersect1d if query[0] == "and" else np.union1d
        return reduce(merge, map(self.search, query[1]))
