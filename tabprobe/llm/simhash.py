"""SimHash fingerprints and near-duplicate groups by meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.llm.components import connected_components
from tabprobe.llm.rows import id_and_text
from tabprobe.session import materialize

SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle has one shingle, the whole; one without words has
    fingerprint zero. A bit is set if over half of the shingles' XXH64 hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in b["text"]), dtype=np.uint64, count=len(b))
            yield pd.DataFrame({"doc_id": b["doc_id"], "fingerprint": bits.view(np.int64)})

    return id_and_text(docs, id_col, text_col).mapInPandas(run, "doc_id long, fingerprint long")


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``-``b`` that join all fingerprints within an even ``max_distance`` bits.

    Every fingerprint is sent to all values within half the distance. Two meet at
    a value exactly if they are close enough, so all that meet there are linked to
    the smallest of them. A value is met by 65 fingerprints at most for a distance
    of 2, however many documents there are.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: both sides of a pair go half the way")
    masks = [sum(1 << b for b in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(64), k)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    near = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("met")
    )
    low = near.withColumn("low", F.min("fingerprint").over(Window.partitionBy("met")))
    far_apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("low"))) > max_distance
    return low.filter((F.col("fingerprint") != F.col("low")) & ~far_apart).select(
        F.col("fingerprint").alias("a"), F.col("low").alias("b")
    ).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked,
    and ``component_id`` is the smallest id reachable over such links. Copies are
    one fingerprint, so a group of thousands costs no more than one text. Texts
    without words (null, empty) share fingerprint zero and are linked. A null id
    takes part; its group is named by the other ids, or null without any.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(close_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
