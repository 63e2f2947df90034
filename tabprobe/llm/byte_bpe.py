"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string exactly one vocabulary token can end the
prefix's encoding. Storing that token per prefix makes the encoding a walk
backwards, lets bytes be appended without starting again, and lets an edit
re-encode only the bytes around it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from tabprobe.llm.rows import id_and_text

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between other characters always starts a piece.
WORD_BREAK = regex.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = regex.compile(r"\s[ ]|[ ]\s")
CACHED_WORDS = 250_000
CACHED_PAIRS = 400_000


class Vocabulary:
    """The tokens of a rank file, and which of them may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.lengths = list(map(len, self.tokens))
        self.longest = max(self.lengths)
        self._edges: dict[int, tuple[list, list]] = {}
        self._follows: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}
        self._split = regex.compile(SPLIT_PATTERN)

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """From the text of a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merged(self, data: bytes, down_to: int = 1) -> list[int]:
        """The encoding by its definition: join the pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            ranked = [(self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == len(self.tokens):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def edges(self, token: int) -> tuple[list, list]:
        """What stood at the left and at the right edge while a token was merged.

        Each entry is (bytes, rank of the merge that ended it), from the whole token
        down to a single byte. A token that merging never produces has no entries.
        """
        known = self._edges.get(token)
        if known is None:
            data = self.tokens[token]
            known = ([(data, len(self.tokens))],) * 2
            if len(data) > 1:
                halves = self.merged(data, down_to=2)
                if len(halves) == 2:
                    outer = (self.edges(halves[0])[0], self.edges(halves[1])[1])
                    known = tuple(
                        known[k] + [(side[0][0], token)] + side[1:] if side else [] for k, side in enumerate(outer)
                    )
                if len(halves) > 2 or not all(known):
                    known = ([], [])
            self._edges[token] = known
        return known

    def follows(self, before: int, token: int) -> bool:
        """Whether an encoding can hold ``before`` and ``token`` side by side; -1 is the start.

        It cannot if, at some moment of merging, a pair across their border had a
        lower rank than the merges that were next on either side.
        """
        pair = before * len(self.tokens) + token
        known = self._follows.get(pair)
        if known is None:
            if len(self._follows) >= CACHED_PAIRS:
                self._follows.clear()
            lefts = self.edges(token)[0]
            rights = self.edges(before)[1] if before >= 0 else []
            across = (self.ranks.get(a + b, len(self.tokens)) < min(x, y + 1) for a, x in rights for b, y in lefts)
            known = bool(lefts) and (before < 0 or bool(rights)) and not any(across)
            self._follows[pair] = known
        return known

    def extend(self, last: list[int], text: str, start: int = 0) -> None:
        """Add the last token of each further prefix to ``last``; ``text`` begins at byte ``start``."""
        known, size, end = self._follows, len(self.tokens), len(last)
        for at, (token, length) in self.endings.iter(text):
            if start + at + 1 == end:
                before = last[end - length]
                fits = known.get(before * size + token)
                if fits or fits is None and self.follows(before, token):
                    last.append(token)
                    end += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        last = [-1]
        self.extend(last, piece.decode("latin-1"))
        return self.walk_back(last, len(piece))

    def walk_back(self, last: list[int], end: int) -> list[int]:
        """The encoding of the first ``end`` bytes, from the last token of every prefix."""
        if len(last) <= end:
            raise ValueError("the vocabulary lacks single bytes")
        out, lengths = [], self.lengths
        while end:
            token = last[end]
            out.append(token)
            end -= lengths[token]
        out.reverse()
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        words = WORD_BREAK.split(text) if SPACE_RUN.search(text) else text.split(" ")
        out = [self._word(words[0])]
        known = self._words
        for word in words[1:]:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = self._word(" " + word)
            out.append(ids)
        return b"".join(out)

    def forget_words(self) -> None:
        """Free the encodings of words; worker processes outlive their tasks."""
        self._words.clear()

    def _word(self, word: str) -> bytes:
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            ids = self.encode_piece(word.encode())
        else:
            ids = [t for p in self._split.findall(word) for t in self.encode_piece(p.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class Prefixes:
    """One piece of text with the last token of every prefix; can be extended and edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; stored prefixes stay as they are."""
        self.data += data
        base = max(0, len(self.last) - self.vocabulary.longest)
        self.vocabulary.extend(self.last, self.data[base:].decode("latin-1"), base)
        if len(self.last) <= len(self.data):
            raise ValueError("the vocabulary lacks single bytes")

    def _grow(self) -> Iterator[int]:
        """Store the last token of one more prefix at a time; yields the prefix's length."""
        last, follows = self.last, self.vocabulary.follows
        base = max(0, len(last) - self.vocabulary.longest)
        for at, (token, length) in self.vocabulary.endings.iter(self.data[base:].decode("latin-1")):
            end = base + at + 1
            if end == len(last) and follows(last[end - length], token):
                last.append(token)
                yield end

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes start to stop; returns how many prefixes were worked out.

        Behind the edit, a prefix's last token depends only on the bytes and last
        tokens within the longest token's length. Once that many prefixes in a row
        come out as before, the stored rest is still right.
        """
        tail, old = self.data[stop:], self.last[stop + 1 :]
        self.data, self.last = self.data[:start] + data + tail, self.last[: start + 1]
        resumed, same, done = start + len(data), 0, 0
        for end in self._grow():
            done += 1
            if end > resumed:
                same = same + 1 if self.last[end] == old[end - resumed - 1] else 0
                if same >= self.vocabulary.longest:
                    self.last += old[end - resumed :]
                    break
        return done

    def ids(self) -> list[int]:
        return self.vocabulary.walk_back(self.last, len(self.data))


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file, parsed once per worker process."""
    key = hash(rank_file)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary.parse(rank_file)
    return _loaded[key]


def read_ranks(spark, path: str):
    """A rank file of at most a few MB, sent once to every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the
    layout of flat token files. No special tokens are recognised or added. A
    null or empty text has no tokens; rows that repeat an id are each encoded;
    other columns are ignored. With ``decoded``, the ids are decoded again while they
    are at hand, and a column of that name holds the bytes they stand for.
    """
    ranks = read_ranks(docs.sparkSession, rank_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = _vocabulary(ranks.value)
        for b in batches:
            ids = [v.encode(t) for t in b["text"]]
            out = pd.DataFrame({"doc_id": b["doc_id"], "n_tokens": [len(x) // 4 for x in ids], "ids": ids})
            yield out.assign(decoded=[v.decode(x) for x in ids]) if decoded else out
        v.forget_words()

    kind = "doc_id long, n_tokens long, ids binary" + (", decoded binary" if decoded else "")
    return id_and_text(docs, id_col, text_col).mapInPandas(run, kind)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes its ``ids`` stand for (null ids: no bytes)."""
    ranks = read_ranks(encoded.sparkSession, rank_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = _vocabulary(ranks.value)
        for b in batches:
            yield b.assign(decoded=[v.decode(x or b"") for x in b["ids"]])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInPandas(run, f"{names}, decoded binary")
