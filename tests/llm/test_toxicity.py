import random

from tabprobe.llm import toxicity

INSULTS = ["zorgbrain", "zorgface", "plonk", "grubble", "snarfing"]  # made up for the test


def corpus(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("aeioustr", k=rng.randint(2, 7))) for _ in range(rng.randint(10, 120))]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).upper() + ",")
        yield i, " ".join(words), int(toxic)


def test_tells_toxic_texts_of_unseen_documents(spark):
    seen = spark.createDataFrame(list(corpus(1500, 1)), "doc_id long, text string, label int")
    model = toxicity.fit(seen, seen.filter("doc_id < 800"))
    unseen = list(corpus(600, 2))
    df = spark.createDataFrame(unseen + [(-1, None, 0), (-2, "", 0), (-2, "", 0)], "doc_id long, text string, score int")
    scores = [(r.doc_id, r.score) for r in toxicity.score(df, model).collect()]
    assert len(scores) == 603 and all(s < 0.5 for i, s in scores if i < 0)
    toxic = {i for i, _, label in unseen if label}
    assert all(s < 0.7 for i, s in scores if i not in toxic)
    assert sum(s >= 0.7 for i, s in scores if i in toxic) >= 0.95 * len(toxic)


def test_wrong_labels_and_quoted_insults_do_not_hide_the_terms(spark):
    rows = []
    for i, text, label in corpus(1500, 3):
        if not label and i % 50 == 1:
            text += f" they said {INSULTS[i % 3]} to me"
        rows.append((i, text, 0 if i % 100 == 0 else label))
    seen = spark.createDataFrame(rows, "doc_id long, text string, label int")
    unseen = list(corpus(600, 4))
    scored = toxicity.score(spark.createDataFrame(unseen, "doc_id long, text string, label int"), toxicity.fit(seen, seen))
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert sum(scores[i] >= 0.7 for i, _, label in unseen if label) >= 0.9 * 120
    assert all(scores[i] < 0.7 for i, _, label in unseen if not label)


def test_without_toxic_examples_nothing_is_toxic(spark):
    df = spark.createDataFrame([(1, "some text", 0), (2, None, 1)], "doc_id long, text string, label int")
    for examples in (df, df.limit(0)):
        assert max(r.score for r in toxicity.score(df, toxicity.fit(df, examples)).collect()) < 0.01


def test_dropping_toxic_texts_keeps_all_other_rows_and_columns(spark):
    model = toxicity.Toxicity({"plonk$": 9.0}, -4.0, None)
    rows = [(1, "a plonk", 5.0), (2, None, 1.0), (2, "", None), (None, "fine", 2.0), (None, "fine", 2.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    kept = toxicity.without_toxic(df, model, 0.7)
    assert kept.columns == df.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.filter("doc_id is null or doc_id > 1").collect()))
    assert toxicity.without_toxic(df.limit(0), model, 0.7).count() == 0
