"""Repeated runs of lines, found with a suffix array over line ids that is built by prefix doubling.

Every suffix of every document's line sequence gets a rank by its first line,
then by its first 2, 4, 8 ... lines: the rank of 2d lines is the pair of the rank
of the first d and that of the next d. Suffixes of equal rank are an interval of
the suffix array with a common prefix at least that long. A suffix that shares
its rank with no other drops out, so each round works on what still repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabprobe.llm.rows import free_name, numbered_in_place
from tabprobe.session import materialize


def _reach(sizes: np.ndarray, least: int) -> np.ndarray:
    """For each line, the number of lines from it on that first hold ``least`` characters; 0 if none."""
    sums = np.concatenate(([0], np.cumsum(sizes)))
    ends = np.searchsorted(sums, sums[:-1] + least)
    return np.where(ends < len(sums), ends - np.arange(len(sizes)), 0)


def line_table(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """One row per non-blank line of ``docs``: its document's ``row``, its place ``seq``, a 128-bit id
    ``line``, and how many lines ``ahead`` or ``back`` from it make a run of ``min_chars`` characters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = []
            for row, text in zip(b["row"], b["text"]):
                lines = [s for s in map(str.strip, text.split("\n")) if s]
                sizes = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
                ids = np.array([xxhash.xxh3_128_digest(s.encode()) for s in lines], dtype=object)
                reach = _reach(sizes, min_chars), _reach(sizes[::-1], min_chars)[::-1]
                parts.append((np.full(len(lines), row), np.arange(len(lines)), ids, *reach))
            if parts:
                yield pd.DataFrame(dict(zip(("row", "seq", "line", "ahead", "back"), map(np.concatenate, zip(*parts)))))

    text = docs.select("row", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return text.mapInPandas(run, "row long, seq int, line binary, ahead int, back int")


def _ranked(suffixes: DataFrame, *key: str) -> DataFrame:
    """Suffixes that share ``key`` with another one, ranked by the first of them.

    The first place is gathered with partial aggregates and joined back, so a line
    that makes up a third of all rows is never brought together in one task.
    """
    first = suffixes.groupBy(*key).agg(F.min(F.struct("row", "seq")).alias("rank"), F.count("*").alias("copies"))
    return suffixes.join(first.filter("copies > 1").drop("copies"), list(key)).drop(*key)


def _at(ranks: DataFrame, column: str, shift) -> DataFrame:
    """The rank of the suffix ``shift`` lines further, as ``column`` of this one."""
    return ranks.select("row", (F.col("seq") - shift).alias("seq"), F.col("rank").alias(column))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``row`` and ``seq`` of every line in a run of enough characters that has occurred before.

    Where a run overlaps its own first occurrence, only the lines behind that occurrence count.
    """
    ranks = materialize(_ranked(lines, "line"))
    runs = materialize(
        ranks.filter("ahead > 0").select("row", "seq", F.col("ahead").alias("length"))
        .union(ranks.filter("back > 0").select("row", F.expr("seq - back + 1"), "back"))
        .distinct()
    )
    longest = runs.agg(F.max("length")).collect()[0][0] or 0
    ranks, depth, found = ranks.select("row", "seq", "rank"), 1, []
    behind = F.when(F.col("rank.row") == F.col("row"), F.col("rank.seq") + F.col("length"))
    later = [F.col("row"), F.greatest("seq", behind).alias("seq"), (F.col("seq") + F.col("length")).alias("stop")]
    again = F.col("rank") != F.struct("row", "seq")
    while depth <= longest:
        exact = runs.filter(F.col("length") == depth).join(ranks, ["row", "seq"])
        found.append(exact.filter(again).select(*later))
        if depth < longest:
            # A run between two powers of two is named by the ranks of its start and its end.
            between = runs.filter((F.col("length") > depth) & (F.col("length") < 2 * depth))
            ends = ranks.select("row", F.col("seq").alias("tail"), F.col("rank").alias("end"))
            named = (
                between.join(ranks.withColumnRenamed("rank", "start"), ["row", "seq"])
                .withColumn("tail", F.col("seq") + F.col("length") - depth)
                .join(ends, ["row", "tail"])
                .select("row", "seq", "length", F.col("length").alias("size"), "start", "end")
            )
            if depth > 1:
                found.append(_ranked(named, "size", "start", "end").filter(again).select(*later))
            pairs = ranks.withColumnRenamed("rank", "start").join(_at(ranks, "end", depth), ["row", "seq"])
            ranks = materialize(_ranked(pairs, "start", "end"))
        depth *= 2
    if not found:
        return lines.select("row", "seq").limit(0)
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    return spans.select("row", F.explode(F.expr("sequence(seq, stop - 1)")).alias("seq")).distinct()


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    out = []
    for text, gone in zip(texts, removed):
        if text is not None and gone is not None:
            left, place, gone = [], 0, set(gone.tolist())
            for line in text.split("\n"):
                filled = bool(line.strip())
                if not (filled and place in gone):
                    left.append(line)
                place += filled
            text = "\n".join(left) if any(map(str.strip, left)) else ""
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, text_col: str = "text") -> DataFrame:
    """``docs`` without runs of lines that occurred before, and the count ``removed_lines``.

    Lines are compared without white space at their ends; blank lines are passed
    over. A run of one or more lines that holds ``min_chars`` characters and also
    occurs earlier, in a previous row or further up, is deleted; its first
    occurrence stays, also where the copies overlap. All columns and rows are kept. A text of which nothing is
    left becomes empty; null texts stay null. If ``docs`` has a column of the
    count's name already, underscores are added to the new one.
    """
    count = free_name(docs, "removed_lines")
    hidden = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    text = f"c{[c.lower() for c in docs.columns].index(text_col.lower())}"
    stored = numbered_in_place(hidden, "row")
    gone = repeated_lines(materialize(line_table(stored, text, min_chars)))
    gone = gone.groupBy("row").agg(F.collect_list("seq").alias("gone"))
    out = stored.join(gone, "row", "left").withColumn(text, _without(text, "gone"))
    columns = [F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)]
    return out.select(*columns, F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(count))
