"""Document lengths in flat token files that have no index.

A flat file is a sequence of unsigned integers with a separator after each
document. Files are cut into blocks that are scanned side by side; what a block
begins and ends with is then stitched together along each file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprobe.session import materialize

BLOCK_BYTES = 16 << 20


def _read(path: str, start: int, size: int) -> bytes:
    """A range of a file in any store that Arrow knows by the path's scheme."""
    store, name = fs.FileSystem.from_uri(quote(re.sub(r"^file:/+", "file:///", path), safe="/:@"))
    with store.open_input_file(name) as f:
        return f.read_at(size, start)


def scan_blocks(files: DataFrame, separator: int, token_bytes: int, block_bytes: int) -> DataFrame:
    """Per block of ``files`` (path, length): ``closed``, the tokens since the block's start or the last
    separator at each separator in it, and ``open``, the tokens after its last one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, block in zip(b["path"], b["block"]):
                data = _read(path, int(block) * block_bytes, block_bytes)
                tokens = np.frombuffer(data[: len(data) // token_bytes * token_bytes], dtype=f"<u{token_bytes}")
                at = np.flatnonzero(tokens == separator)
                last = at[-1] + 1 if len(at) else 0
                closed = np.diff(at, prepend=-1) - 1
                yield pd.DataFrame({"path": [path], "block": [block], "closed": [closed], "open": [len(tokens) - last]})

    last_block = F.expr(f"cast((length - 1) div {block_bytes} as long)")
    blocks = files.filter("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    return blocks.repartition("path", "block").mapInPandas(run, "path string, block long, closed array<long>, open long")


def document_lengths(
    spark: SparkSession, folder: str, separator: int, token_bytes: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``path``, ``document`` (its number in the file, from 0) and ``n_tokens`` without the separator.

    Every separator ends a document, an empty one if it follows another. Tokens
    after a file's last separator are a document too; an empty file has none. Bytes
    at the end that do not fill a token are ignored. ``block_bytes`` must be a
    multiple of ``token_bytes``.
    """
    if block_bytes % token_bytes:
        raise ValueError("block_bytes must be a multiple of token_bytes")
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    along = Window.partitionBy("path").orderBy("block")
    scanned = materialize(scan_blocks(files, separator, token_bytes, block_bytes))
    # Only a few numbers of each block go along the file; the documents' lengths join them afterwards.
    blocks = (
        scanned.select("path", "block", F.size("closed").cast("long").alias("ends"), "open")
        .withColumn("stretch", F.sum((F.col("ends") > 0).cast("int")).over(along))
        .withColumn("before", F.sum("ends").over(along) - F.col("ends"))
        # Tokens since the last separator, through the end of this block and then up to its start.
        .withColumn("pending", F.sum("open").over(Window.partitionBy("path", "stretch").orderBy("block")))
        .withColumn("carried", F.coalesce(F.lag("pending").over(along), F.lit(0)))
        .withColumn("is_last", F.lead("block").over(along).isNull())
    )
    ended = blocks.join(scanned.select("path", "block", "closed"), ["path", "block"])
    ended = ended.select("path", "before", "carried", F.posexplode("closed").alias("i", "n")).select(
        "path",
        (F.col("before") + F.col("i")).alias("document"),
        (F.col("n") + F.when(F.col("i") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
    )
    rest = blocks.filter("is_last and pending > 0").select("path", F.col("before") + F.col("ends"), "pending")
    return ended.union(rest)
