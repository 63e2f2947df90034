"""Ready-made jobs over a folder of Parquet tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.llm import (
    byte_bpe,
    chunks,
    containment,
    line_runs,
    main_text,
    neighbours,
    pii,
    secrets,
    simhash,
    toxicity,
    whitening,
)

from tabprobe.session import materialize

TOXIC_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _spans_text(spans):
    """kind:start:end of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _of_kinds(kinds):
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = pii.personal_data(_table(spark, data_dir, "documents"))
    basic = ("email", "ip", "card", "phone")
    counts = [F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in basic]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_spans_text(_of_kinds(basic)), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding, and of the text decoded from it."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode(_table(spark, data_dir, "documents"), ranks, decoded=True)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 2 bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    text = main_text.main_text(_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of lines that an earlier document, or the same one, has already."""
    return line_runs.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that occurred before, and the documents that keep them."""
    return chunks.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item: 80% or more of the item's 5-word shingles."""
    return containment.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _held_out(doc_id):
    """A third of all ids, kept from training so that scores can be tested on them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Toxicity:
    """A classifier learned from the documents and labels that are not held out."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
    known = known.agg(F.min("toxic").alias("label"), F.max("toxic").alias("other")).filter("label = other")
    docs = docs.select("doc_id", "text").filter(~_held_out("doc_id"))
    # The ids are sampled before their texts are fetched, so at most so many labels reach every task.
    chosen = toxicity.sampled(known.filter(~_held_out("doc_id")).select("doc_id", "label"))
    return toxicity.fit(docs, docs.join(F.broadcast(materialize(chosen)), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from a score of 0.7."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the passwords, keys and tokens in every document."""
    found = secrets.secrets(_table(spark, data_dir, "documents"))
    basic = ("assign", "access", "hex")
    counts = [F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in basic]
    base_sha256 = F.sha2(_spans_text(_of_kinds(basic)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base_sha256, _spans_text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings' coordinates on their eight strongest components, scaled to unit variance.

    One row per embedding and component. ``deviation`` is the embedding's squared
    distance from the mean in units of 1/n, ``explained`` the component's share of the
    variance, and ``identity_error`` how far the result is from being white.
    """
    rows = whitening.fixed_point(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024, 100_000)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(rows, components=8)
    if model is None:
        return spark.createDataFrame([], columns)
    white = whitening.whiten(rows, model)
    error = whitening.identity_error(white)
    share = [float(v / model.total_variance) if model.total_variance > 0 else None for v in model.variances]
    white = whitening.deviations(white, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return white.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*(F.lit(v).cast("double") for v in share)), F.col("at") + 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
