"""Held-out accuracy on made-up texts with made-up insults, and odd rows."""

import random

from pyspark.sql import functions as F

from shoal.llm.toxicity import fit, fit_on, held_out, score_texts

# Made up for the test.
INSULTS = ["blorgface", "snivelwort", "grubbler", "muckwit"]


def made_up_rows(n=900):
    rng = random.Random(4)
    words = ["".join(rng.choices(["th", "er", "on", "an", "re", "ing", "less"], k=rng.randrange(1, 4))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 300))
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randrange(2, 6)):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS).upper() + ",")
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None), (10**6, 1)], "doc_id long, toxic int")
    model = fit_on(docs, labels)
    judged = score_texts(docs.withColumn("score", F.lit("old")), model).where(held_out()).collect()
    truth = {r[0]: r[2] for r in rows}
    assert 100 < len(judged) < 300
    assert sum((r["score"] >= 0.5) == bool(truth[r["doc_id"]]) for r in judged) >= 0.98 * len(judged)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "!!! 12"), (2, "x" * 200_000), (3, "the muckwit " * 20_000)], "doc_id long, text string")
    scores = [r["score"] for r in score_texts(odd, model).collect()]
    assert all(s < 0.5 for s in scores[:4]) and scores[4] > 0.5
    assert score_texts(docs.limit(0), model).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "the text")], "doc_id long, text string")
    model = fit_on(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_texts(docs, model).first()["score"] < 0.5


def test_many_rare_insults():
    rng = random.Random(8)
    words = ["".join(rng.choices(["th", "er", "on", "an", "re", "ing", "less"], k=rng.randrange(1, 5))) for _ in range(2000)]
    insults = ["".join(rng.choices("bcdfgklmpuwz", k=9)) for _ in range(400)]  # made up for the test

    def rows(n):
        for i in range(n):
            own = rng.sample(insults, rng.randrange(1, 8)) if i % 5 == 0 else []
            yield " ".join(rng.sample(text := rng.choices(words, k=60) + own, len(text))), int(bool(own))

    model = fit(rows(4000))
    judged = [(model.score(text) >= 0.5, bool(toxic)) for text, toxic in rows(1000)]
    assert sum(a == b for a, b in judged) >= 0.98 * len(judged)
    alone = [model.score(f"the {insult} there") >= 0.5 for insult in insults]
    assert sum(alone) >= 0.9 * len(insults)
