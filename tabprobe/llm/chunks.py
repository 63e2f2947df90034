"""Repeated passages, found with content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever the hash
falls into a fixed range. The cuts depend on the nearest bytes only, so text
inserted before a passage moves the passage's chunks but does not change them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabprobe.llm import bit_filter
from tabprobe.llm.rows import free_name, numbered
from tabprobe.session import materialize

#: A fixed, mixed 16-bit value for each byte.
GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(41)).astype(np.uint16)
CHUNK_BYTES = 24
LEAST_BYTES = 12
#: Bits of the filter for repeated digests that every task gets (8 MB).
FILTER_BITS = 26


def cuts(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where chunks end: after each byte whose rolling hash is in the lowest 1 / chunk_bytes of its range,
    unless such a byte stands less than LEAST_BYTES before it."""
    rolling = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8):  # the sum of 2 w shifted values is two sums of w
        longer = rolling.copy()
        longer[width:] += rolling[:-width] << np.uint16(width)
        rolling = longer
    ends = np.flatnonzero(rolling < 65536 // chunk_bytes) + 1
    ends = ends[np.diff(ends, prepend=-LEAST_BYTES) >= LEAST_BYTES]
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def passages(data: bytes, chunk_bytes: int, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the least runs of whole chunks that cover ``min_bytes``.

    From every chunk one run leads forward and one back, so that together they cover
    any longer run to both of its ends. No run begins or ends inside a character.
    """
    inner = np.append((np.frombuffer(data, dtype=np.uint8) & 0xC0) == 0x80, False)
    ends = cuts(data, chunk_bytes)
    for _ in range(3):
        ends = ends + inner[ends]
    edges = np.unique(np.append(0, ends))
    last = np.searchsorted(edges, edges + min_bytes)
    first = np.searchsorted(edges, edges - min_bytes, side="right") - 1
    forward, back = np.flatnonzero(last < len(edges)), np.flatnonzero(first >= 0)
    runs = np.unique(np.concatenate((forward * len(edges) + last[forward], first[back] * len(edges) + back)))
    return edges[runs // len(edges)], edges[runs % len(edges)]


def passage_table(docs: DataFrame, text_col: str, chunk_bytes: int, min_bytes: int, repeated=None) -> DataFrame:
    """One row per passage of ``docs``: its document's ``row``, bytes ``start`` to ``end``, and the halves
    ``digest`` and ``more`` of its 128-bit digest.

    With ``repeated``, a broadcast bit filter, only passages whose digest passes it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = []
            for row, text in zip(b["row"], b["text"]):
                data = text.encode()
                if len(data) >= max(1, min_bytes):
                    starts, ends = passages(data, chunk_bytes, min_bytes)
                    digests = b"".join(xxhash.xxh3_128_digest(data[x:y]) for x, y in zip(starts.tolist(), ends.tolist()))
                    digest, more = np.frombuffer(digests, dtype=np.int64).reshape(-1, 2).T
                    columns = (np.full(len(ends), row), starts, ends, digest, more)
                    keep = slice(None) if repeated is None else bit_filter.passes(repeated.value, digest.astype(np.uint64))
                    parts.append([c[keep] for c in columns])
            if parts:
                yield pd.DataFrame(dict(zip(("row", "start", "end", "digest", "more"), map(np.concatenate, zip(*parts)))))

    text = docs.select("row", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return text.mapInPandas(run, "row long, start int, end int, digest long, more long")


def repeated_passages(docs: DataFrame, text_col: str, chunk_bytes: int, min_bytes: int) -> DataFrame:
    """The passage table without most passages that occur once.

    Digests alone are counted first. Cutting the texts a second time is cheaper
    than moving the places of all passages between machines.
    """
    counts = passage_table(docs, text_col, chunk_bytes, min_bytes).groupBy("digest").count().filter("count > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(bit_filter.build(counts, "digest", FILTER_BITS))
    return materialize(passage_table(docs, text_col, chunk_bytes, min_bytes, repeated))


def repeated_spans(found: DataFrame) -> DataFrame:
    """``row``, ``spans`` and ``sources``: per document, the bytes of passages that occurred before.

    Passages that overlap or touch are one span. ``sources`` are the rows where the
    passages occur first.
    """
    place = F.struct("row", "start")
    first = found.groupBy("digest", "more").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    later = found.join(first.filter("copies > 1"), ["digest", "more"]).filter(place != F.col("first"))
    per_row = later.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"),
        F.sort_array(F.collect_set("first.row")).alias("sources"),
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for found in b["found"]:
                spans: list[list[int]] = []
                for p in found:
                    if not spans or spans[-1][1] < p["start"]:
                        spans.append([p["start"], p["end"]])
                    spans[-1][1] = max(spans[-1][1], p["end"])
                out.append(spans)
            yield pd.DataFrame({"row": b["row"], "spans": out, "sources": b["sources"]})

    return per_row.mapInPandas(join, "row long, spans array<array<int>>, sources array<long>")


@F.pandas_udf(StringType())
def _cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, gone in zip(texts, spans):
        if text is not None and gone is not None:
            data, at, left = text.encode(), 0, []
            for start, end in gone:
                left.append(data[at:start])
                at = end
            text = b"".join([*left, data[at:]]).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 192, chunk_bytes: int = CHUNK_BYTES, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` without passages that occurred before, with ``removed_bytes`` and ``first_ids``.

    A passage is a run of whole chunks of ``min_bytes`` bytes or more that stands as a
    whole in an earlier row or further up in the text; its first copy stays. Chunks
    that are known from different places only are no passage. ``first_ids`` lists the
    ids of all documents where the removed passages occur first. All columns and rows
    are kept; null and empty texts stay as they are. New columns get underscores where
    ``docs`` has their names already.
    """
    size, origin = free_name(docs, "removed_bytes"), free_name(docs, "first_ids")
    lower = [c.lower() for c in docs.columns]
    stored = numbered(docs.toDF(*(f"c{i}" for i in range(len(lower)))))
    text, doc_id = f"c{lower.index(text_col.lower())}", f"c{lower.index(id_col.lower())}"
    spans = materialize(repeated_spans(repeated_passages(stored, text, chunk_bytes, min_bytes)))
    ids = (
        spans.select("row", F.explode("sources").alias("source"))
        .join(stored.select(F.col("row").alias("source"), F.col(doc_id).alias("id")), "source")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )
    out = stored.join(spans.join(ids, "row"), "row", "left")
    gone = F.aggregate("spans", F.lit(0), lambda n, s: n + s[1] - s[0])
    columns = [(_cut_out(text, "spans") if f"c{i}" == text else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)]
    none = F.array().cast(ids.schema["ids"].dataType)
    return out.select(*columns, F.coalesce(gone, F.lit(0)).alias(size), F.coalesce("ids", none).alias(origin))
