"""Remaining lines against a brute-force comparison of all lines."""

import random

from pyspark.sql import functions as F

from zonelytics.llm import line_dedup, similar_groups
from zonelytics.llm.line_dedup import remove_repeated_lines
from zonelytics.llm.storage import written


def runs(line):
    return {line[i:i + 8] for i in range(max(1, len(line) - 7))}


def brute_force(texts):
    lines = [(i, n, x) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if x.strip()]
    found = list(range(len(lines)))
    name = lambda i: i if found[i] == i else name(found[i])
    whole = [runs(x[2]) for x in lines]
    for i in range(len(lines)):
        for j in range(i):
            if len(whole[i] & whole[j]) >= 0.8 * len(whole[i] | whole[j]):
                a, b = sorted((name(i), name(j)))
                found[b] = a
    gone = {x[:2] for i, x in enumerate(lines) if name(i) != i}
    return [None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone)
            for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    rng = random.Random(8)
    words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{i}" for i in range(300)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(80)]
    for line in lines[:40]:  # edits of one character, some of them several times over
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice("xyzé\U0001f600") + line[at + 1:]
            lines.append(line)
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(60)]
    texts += [None, "", "\n\n", " \n\t\nword\n", "word", "ab\nab\nab", texts[0], "same " * 400, "long" * 5_000 + "\nend"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines int, version string")
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert len(found) == len(texts) and found[0].version == "x"
    for i, text in enumerate(brute_force(texts)):
        assert found[i].text == text, i
        assert found[i].n_lines == (len(texts[i].split("\n")) if texts[i] is not None else 0)


def test_long_lines_at_the_threshold(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(1500):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=600))
        other = list(line)
        for at in range(40, 600, 70):  # eight edits of one character leave a similarity of 0.805
            other[at] = "#"
        texts.append((line, "".join(other)))
    assert len(runs(texts[0][0]) & runs(texts[0][1])) >= 0.8 * len(runs(texts[0][0]) | runs(texts[0][1]))
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert [i for i, x in enumerate(texts) if found[i] != x[0]] == []


def test_lines_with_a_common_passage_need_few_comparisons(spark, monkeypatch):
    """Many different lines quote one sentence; only the edited copies among them are alike."""
    rng = random.Random(10)
    make = lambda k: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=k))
    quote, texts = make(60), []
    for _ in range(400):
        line = make(200) + quote + make(200)
        texts += [line, line[:100] + "#" + line[101:]]
    rows = {}

    def counted(frame, name):
        table = written(frame, name)
        rows[name] = rows.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(similar_groups, "written", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert [i for i, x in enumerate(texts) if found[i] != (x if i % 2 == 0 else "")] == []
    assert rows["differences"] < 20 * len(texts)


def test_unlike_lines_hardly_share_keys(spark, monkeypatch):
    """Lines of the same few syllables have many short runs in common, but aren't alike."""
    rng = random.Random(11)
    syllables = ["the", "an", "ti", "on", "ed", "er", "sh", "wh", "ing", "ly", "ou", "st"]
    texts = ["".join(rng.choices(syllables, k=80)) for _ in range(2000)]
    shared = []

    def counted(items, *others):
        keys = items.select("id", F.explode("keys").alias("key"))
        shared.append(keys.join(keys.groupBy("key").count().where("count > 1"), "key").select("id").distinct().count())
        return items.select("id", F.col("id").alias("component"))

    monkeypatch.setattr(line_dedup, "similar_groups", counted)
    remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert shared[0] < 20


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
