"""Held-out labels of texts made up for the test; disguised words must be read as the plain ones."""

import random

from pyspark.sql import functions as F

from zonelytics.llm.toxicity import letter_model, restore, score_documents

PLAIN = "the river runs past old houses and people walk along its banks every evening when light fades".split()
RUDE = ["rotter", "stinker", "blighter"]
SIGNS = {"o": "0", "i": "1", "e": "3", "t": "7"}


def disguise(rng, word):
    way = rng.randrange(4)
    if way == 0:
        return "".join(SIGNS.get(c, c) for c in word)
    if way == 1:
        return ".".join(word)
    return " ".join(word) if way == 2 else word.replace("r", "rrrr", 1)


def test_restores_and_scores(spark):
    rng = random.Random(9)
    texts = []
    for i in range(600):
        words = rng.choices(PLAIN, k=rng.randint(10, 60))
        if i % 4 == 0:
            word = rng.choice(RUDE)
            words[3:3] = [word if i < 400 else disguise(rng, word)] * 2
        texts.append(" ".join(words))
    texts += [None, "", "a " * 100_000, "12 34"]
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, id string")
    letters = letter_model(docs)
    assert restore("r0tt3r", letters) == "rotter" and restore("s-t-i-n-k-e-r", letters) == "stinker"
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (9999, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_documents(docs, labels).collect()}
    assert len(found) == len(texts) and all(0 <= x <= 1 for x in found.values())
    assert sum((found[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)) >= 190
    assert max(found[i] for i in range(600, 604)) < 0.5


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_documents(docs, labels).collect()] == [0.0]
    assert score_documents(docs.where(F.lit(False)), labels).count() == 0
