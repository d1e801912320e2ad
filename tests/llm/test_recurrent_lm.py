"""Word counts against a plain-Python version; the network against the sum of all probabilities."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from zonelytics.llm import recurrent_lm as lm


def tokens(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", small) + [""]


def test_counts_and_gain(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 40)  # most words are joined
    rng = random.Random(3)
    kinds = [[f"{k}{i}" for i in range(30)] for k in "ab"]  # a text keeps to one of two word lists
    texts = [" ".join(rng.choices(rng.choice(kinds), k=rng.randint(1, 90))) for _ in range(400)]
    texts += [None, "", " \n", "\x1cA É é x", "new words", "a1 " * 20_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, id string, train string")
    found = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    counts = Counter(t for i, x in enumerate(texts) if i % 5 for t in tokens(x))
    total = counts.total()
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total), i
        assert math.isclose(r.base_score, base, abs_tol=1e-6 * len(own)), i
    held = [i for i in range(0, 400, 5)]
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held)


def test_every_training_text_trains_the_network(spark, monkeypatch):
    monkeypatch.setattr(lm, "START", 1)
    texts = ["a b c d e f g h"] * 6

    def score(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        return {r.doc_id: r.score for r in lm.score_texts(docs, F.lit(True)).collect()}[0]

    before = score(texts)
    for i in (1, 3, 5):  # the same words in another order: only the network can tell
        assert abs(score(texts[:i] + ["h g f e d c b a"] + texts[i + 1:]) - before) > 1e-4, i


def test_probabilities_sum_to_one():
    weights = lm.new_weights()
    state = np.full((lm.VOCABULARY, lm.STATE), 0.3, np.float32)
    assert abs(np.exp(lm._output(weights, state, np.arange(lm.VOCABULARY))[0]).sum() - 1) < 1e-3


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(float) for k, v in lm.new_weights().items()}
    states, words = rng.normal(size=(5, lm.STATE)), rng.integers(0, lm.VOCABULARY, 5)
    slopes = {k: np.zeros_like(v) for k, v in weights.items()}
    back = lm._output(weights, states, words, slopes)[1]
    moved = states.copy()
    moved[2, 3] += 1e-5
    change = (lm._output(weights, moved, words)[0].sum() - lm._output(weights, states, words)[0].sum()) / 1e-5
    assert abs(change + back[2, 3]) < 1e-3


def test_slopes_through_time_match_differences():
    rng = np.random.default_rng(2)
    weights = {k: v.astype(float) for k, v in lm.new_weights().items()}
    inputs, state, pull = rng.integers(0, 9, (6, 4)), rng.normal(size=(4, lm.STATE)), rng.normal(size=(6, 4, lm.STATE))
    loss = lambda: (lm._steps(weights, state, inputs)[0][1:] * pull).sum()
    inner, into = lm.through_time(weights, *lm._steps(weights, state, inputs), pull)
    words, sums = lm.row_sums(inputs.ravel(), into.reshape(-1, 3 * lm.STATE))
    before = loss()
    for name, at, slope in [("U", (3, 5), inner[3, 5]), ("U", (1, 60), inner[1, 60])] + [
            ("E", (int(w), c), sums[i, c]) for i, w in enumerate(words) for c in (2, 30, 71)]:
        weights[name][at] += 1e-6
        assert abs((loss() - before) / 1e-6 - slope) < 1e-3, (name, at)
        weights[name][at] -= 1e-6


def test_state_is_carried_over_windows():
    """A text scored whole equals the sum of its steps taken one by one, in any company."""
    rng = np.random.default_rng(3)
    weights = lm.new_weights()
    texts = [rng.integers(0, lm.VOCABULARY, n) for n in (3 * lm.WINDOW + 5, 1, lm.WINDOW)]
    found = lm.log_likelihoods(weights, np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts]))
    for text, value in zip(texts, found):
        state, total, before = np.zeros((1, lm.STATE), np.float32), 0.0, lm.VOCABULARY
        for word in text:
            state = lm._steps(weights, state, np.array([[before]]))[0][-1]
            total, before = total + lm._output(weights, state, np.array([word]))[0][0], word
        assert abs(total - value) < 1e-3 * len(text)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
