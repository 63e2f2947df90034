"""Benchmark items contained in documents: size-partitioned MinHash search, exact check.

An item of n shingles that is contained to at least a share t in a document has
ceil(t n) of its shingles there. So one of its n - ceil(t n) + 1 shingles with the
smallest hashes, a MinHash signature whose length depends on the item's size, must
be in the document, however long that is. Only documents that hold one are checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.llm import bit_filter
from tabprobe.llm.rows import free_name, id_and_text, numbered, numbered_in_place, without_rows
from tabprobe.session import materialize

#: Bits of the two filters that every task gets; fixed, so their size never follows the data.
FILTER_BITS = 24

#: Letters, digits and all bytes of other scripts make words; ASCII punctuation and space part them.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


class Words:
    """The lower-cased words of a text with a hash of each."""

    tables = (_powers(BASE, 1 << 16), _powers(INVERSE, 1 << 16))

    def __init__(self, text: str):
        self.data = text.lower().encode()
        octets = np.frombuffer(self.data, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(IN_WORD[octets].astype(np.int8), prepend=0, append=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        if len(octets) > len(Words.tables[0]):
            size = 1 << len(octets).bit_length()
            Words.tables = (_powers(BASE, size), _powers(INVERSE, size))
        up, down = Words.tables
        sums = np.zeros(len(octets) + 1, dtype=np.uint64)
        np.cumsum((octets.astype(np.uint64) + np.uint64(1)) * up[: len(octets)], out=sums[1:])
        self.hashes = _mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def shingle_hashes(self, size: int) -> np.ndarray:
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            total = total * np.uint64(BASE) + self.hashes[k : k + n]
        return _mixed(total)

    def shingle(self, at: int, size: int) -> str:
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[at : at + size], self.ends[at : at + size])).decode()


def item_shingles(items: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct shingles of every item: ``item``, ``item_id``, ``shingle``, ``hash``, ``words``.

    An item of fewer words than a shingle is one shingle of its own length.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for item, item_id, text in zip(b["item"], b["item_id"], b["text"]):
                words = Words(text)
                size = min(shingle_words, len(words.hashes))
                found = {words.shingle(i, size): h for i, h in enumerate(words.shingle_hashes(size))} if size else {}
                rows += [(item, item_id, s, h, size) for s, h in found.items()]
            out = pd.DataFrame(rows, columns=["item", "item_id", "shingle", "hash", "words"])
            yield out.assign(hash=np.array(out["hash"], dtype=np.uint64).view(np.int64))

    rows = numbered(id_and_text(items, id_col, text_col).withColumnRenamed("doc_id", "item_id"), "item")
    return rows.mapInPandas(run, "item long, item_id long, shingle string, hash long, words int")


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item that a document contains.

    Containment is the share of the item's distinct word shingles that occur in the
    document; rows at or above ``threshold`` are returned. Words are compared in
    lower case and without ASCII punctuation. Null and empty texts contain nothing
    and are contained nowhere. Rows that repeat an id are matched one by one; other
    columns are ignored.
    """
    spark = docs.sparkSession
    wanted = materialize(item_shingles(items, shingle_words, item_id_col, item_text_col))
    of_item = Window.partitionBy("item")
    signed = (
        wanted.withColumn("n", F.count("*").over(of_item))
        .withColumn("place", F.row_number().over(of_item.orderBy("hash", "shingle")))
        .withColumn("signature", F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1)
    )
    signed = materialize(signed.drop("place"))
    sizes = [r.words for r in signed.select("words").distinct().collect()]
    filters = spark.sparkContext.broadcast(
        [bit_filter.build(x, "hash", FILTER_BITS) for x in (signed.filter("signature"), signed)]
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signature, known = filters.value
        for b in batches:
            ids, found = [], []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                words = Words(text)
                shingles: set[str] = set()
                for size in sizes:
                    hashes = words.shingle_hashes(size)
                    if bit_filter.passes(signature, hashes).any():
                        shingles.update(words.shingle(i, size) for i in np.flatnonzero(bit_filter.passes(known, hashes)))
                if shingles:
                    ids.append(doc_id)
                    found.append(sorted(shingles))
            yield pd.DataFrame({"doc_id": pd.array(ids, dtype=b["doc_id"].dtype), "shingles": pd.Series(found, dtype=object)})

    hits = numbered(id_and_text(docs, id_col, text_col).mapInPandas(search, "doc_id long, shingles array<string>"))
    return (
        hits.select("row", "doc_id", F.explode("shingles").alias("shingle"))
        .join(signed.select("item", "item_id", "shingle", "n", "signature"), "shingle")
        .groupBy("row", "doc_id", "item", "item_id", "n")
        .agg(F.count("*").alias("shared"), F.max("signature").alias("candidate"))
        .filter(F.col("candidate") & (F.col("shared") >= F.col("n") * threshold - 1e-9))
        .select("doc_id", "item_id", (F.col("shared") / F.col("n")).alias("containment"))
    )


def without_items(docs: DataFrame, items: DataFrame, **how) -> DataFrame:
    """The documents that contain none of ``items``, with all their columns; see contained_items."""
    row = free_name(docs, "contained_row")
    rows = numbered_in_place(docs, row)
    text_col = how.pop("text_col", "text")
    leaks = contained_items(rows, items, id_col=row, text_col=text_col, **how)
    return without_rows(rows, leaks.select(F.col("doc_id").alias(row)), row)
