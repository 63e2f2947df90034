"""The stages on small stored tables; texts, labels and insults are made up for the test."""

import hashlib

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tabprobe.llm import jobs
from tabprobe.llm.rows import numbered_in_place

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, simhash_row string"


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioubcdfgklmnprst", k=rng.randint(3, 9))) for _ in range(4000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    insults = ["scumbag", "moronic", "blockhead", "dimwitted"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        text = prose(60)
        if toxic:
            text += " " + " ".join(rng.choices(insults, k=6)) + " " + prose(5)
        rows.append((i, text))
        labels.append((i, 1, int(toxic)))
    item, line = prose(30), prose(12)
    rows += [(1000, prose(40) + " " + item + " " + prose(40)), (1001, rows[1][1]), (1002, rows[2][1] + "!"), (1002, prose(50))]
    rows += [(1003, line + "\n" + prose(50)), (1004, prose(50) + "\n" + line), (1005, None), (1006, ""), (1007, None)]
    path = f"{scratch}/corpus"
    docs = spark.createDataFrame([(i, t, "en", None, None, f"keep {i}") for i, t in rows], COLUMNS)
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_drop_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        rows = docs.select("doc_id", "text", "simhash_row").collect()
        assert all(r.simhash_row == f"keep {r.doc_id}" for r in rows)
        kept[name] = rows
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert {i for i in ids["toxicity"] if i < 600} == {i for i in range(600) if i % 5}
    assert len([r for r in kept["line dedup"] if r.doc_id in (1003, 1004) and "\n" in r.text]) == 1
    assert len(ids["SimHash near-dedup"] & {1, 1001}) == 1 and len(ids["SimHash near-dedup"] & {1005, 1006, 1007}) <= 1
    assert 1000 in ids["SimHash near-dedup"] and 1000 not in ids["benchmark decontamination"]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    texts = {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect()}
    assert {(r.doc_id, r.decoded_sha256) for r in last} == texts


def test_numbers_in_place_are_stable_and_distinct(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once = {(r.doc_id, r.text): r.n for r in numbered_in_place(docs, "n").collect()}
    again = {(r.doc_id, r.text): r.n for r in numbered_in_place(docs.repartition(3), "n").collect()}
    assert once == again and len(set(once.values())) == len(once)
    other = numbered_in_place(spark.range(5).withColumn("text", F.lit("x")), "n")
    assert other.select("n").distinct().count() == 5


def test_contract_columns_of_jobs(spark, folder):
    digests = {(r.doc_id, r.decoded_sha256) for r in jobs.document_token_digests(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert digests == {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs}
    scores = jobs.document_toxicity(spark, folder).filter("doc_id < 600").collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) == int(r.doc_id % 5 == 0) for r in scores)

