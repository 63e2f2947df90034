"""Cleans a corpus for training and encodes it, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. Null and empty texts are never toxic and contain
no benchmark item; all of them are near-duplicates of each other, so one stays. Rows
that repeat an id are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.llm import byte_bpe, containment, line_runs, simhash, toxicity
from tabprobe.llm.jobs import TOXIC_SCORE, toxicity_model
from tabprobe.llm.rows import free_name, numbered_in_place, without_rows
from tabprobe.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a classifier learned from ``labels`` scores under 0.7."""
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that occurred before; those left without any text go."""
    cleaned = line_runs.drop_repeated_lines(docs)
    emptied = (F.col(cleaned.columns[-1]) > 0) & (F.col("text") == "")
    cleaned = cleaned.filter(~F.coalesce(emptied, F.lit(False)))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the first."""
    row = free_name(docs, "simhash_row")
    rows = numbered_in_place(docs, row)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_distance=2, id_col=row)
    return without_rows(rows, groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(row)), row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no item of ``benchmark``."""
    return containment.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, packed as little-endian 32-bit integers, and a digest of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs, ranks, decoded=True)
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
