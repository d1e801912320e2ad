"""Spelling groups must equal a comparison of all words with each other."""

import random
from collections import Counter

from zonelytics.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def brute_force(words):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, words):
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string")
    return {tuple(r) for r in spelling.group_spellings(table).collect()}


def test_equals_brute_force(spark):
    rng = random.Random(3)  # made-up words of few letters, so that many are anagrams or one edit apart
    words = []
    for _ in range(300):
        word = "".join(rng.choice("abcdeéÀ÷xyz") for _ in range(rng.randint(5, 9)))
        for times in (rng.choice([5, 30, 200]), 6, 5, 4):
            words += [word] * times
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]
    words += [None] * 9 + [""] * 9 + ["q" * 5000] * 5 + ["q" * 4999] * 25
    assert found(spark, words) == brute_force(words)


def test_chain_and_ties(spark):
    words = ["letters"] * 125 + ["lettters"] * 25 + ["letttters"] * 5 + ["corpus"] * 5 + ["corpux"] * 25 + ["corpua"] * 25
    rows = {r[0]: r[1:3] for r in found(spark, words)}
    assert rows["letttters"] == ("lettters", "letters")
    assert rows["corpus"] == ("corpua", "corpua")


def test_no_words(spark):
    assert found(spark, []) == set()


def test_keys_are_not_broadcast(spark, tmp_path):
    """A small file of words makes many times as many keys, which must not pass through one process."""
    spark.createDataFrame([("letters", 9), ("lettters", 9)], "word string, n long").write.parquet(str(tmp_path / "words"))
    near = spelling.near_words(spark.read.parquet(str(tmp_path / "words")))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert near.count() == 2
