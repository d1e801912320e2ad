"""Classes against a brute-force comparison of all pairs; signatures against exact similarities."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from zonelytics.llm.bag_minhash import bags, duplicate_classes, signatures, word_runs


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return (a & b).total() / (a | b).total() if a and b else 0


def brute_force(texts):
    found = list(range(len(texts)))
    whole = [bag(t) for t in texts]
    name = lambda i: i if found[i] == i else name(found[i])
    for i in range(len(texts)):
        for j in range(i):
            if similarity(whole[i], whole[j]) >= 0.8:
                a, b = sorted((name(i), name(j)))
                found[b] = a
    return [name(i) for i in range(len(texts))]


def made_up_texts():
    """Random words with exact copies, chains of edits and texts that repeat a few words."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    for base in range(0, 40, 2):
        text = texts[base].split()
        for _ in range(rng.randint(1, 12)):
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    texts += [texts[3]] * 30 + [" ".join(["spam"] * n) for n in (20, 24, 30, 60, 300, 330)]
    return texts + [None, "", " \n", None, "one", "One", "a b c d", "a b c d e", "x " * 50_000]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, size int")
    found = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_signatures_are_unbiased():
    rng = random.Random(6)
    base = [f"{rng.choice('abc')} b c d {i % 30}" for i in range(90)]
    texts = [" ".join(base), " ".join(base[:60] + base[:20]), " ".join(base[20:] + base[40:])]
    marks = signatures(*bags(*word_runs(pa.array(texts, pa.large_string()))), 3, 6000)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        assert abs(np.mean(marks[i] == marks[j]) - similarity(bag(texts[i]), bag(texts[j]))) < 0.03


def test_empty_table(spark):
    assert duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
