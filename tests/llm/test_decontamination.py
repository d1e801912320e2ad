"""Items hidden in longer texts, whole and reworded, must be found and nothing else."""

import random

from zonelytics.llm.decontamination import common_words, find_leaks


def longest(a, b):
    table = [0] * (len(b) + 1)
    for x in a:
        before = table[:]
        for j, y in enumerate(b, 1):
            table[j] = before[j - 1] + 1 if x == y else max(before[j], table[j - 1])
    return table[-1]


def test_common_words():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 30))] for _ in range(2))
        assert common_words(a, b) == longest(a, b)


def test_finds_hidden_items(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    text = lambda n: rng.choices(words, weights=[1 / (i + 1) for i in range(3000)], k=n)
    items = [text(rng.randint(12, 90)) for _ in range(40)]
    docs, truth = [], set()
    for i in range(300):
        body = text(rng.randint(1, 400))
        if i % 3 == 0:
            k = rng.randrange(40)
            own = list(items[k])
            if i % 2:  # every eighth word replaced
                own[::8] = rng.choices(words, k=len(own[::8]))
            at = rng.randint(0, len(body))
            body[at:at] = own
            truth.add((i, k))
        docs.append((i, " ".join(body).capitalize() + ".", 1, "x"))
    docs += [(900, None, 1, "x"), (901, "", 1, "x"), (902, " ".join(items[0]), 1, "x"), (902, " ".join(items[0]), 1, "x")]
    truth.add((902, 0))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int, item string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, bench).collect()} == truth
    assert find_leaks(table, bench.limit(0)).count() == find_leaks(table.limit(0), bench).count() == 0


def test_finds_copies_of_thousands_of_items(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(20_000)]
    text = lambda n: rng.choices(words, weights=weights, k=n)
    weights = [1 / (i + 5) for i in range(20_000)]
    sources = [text(80) for _ in range(3000)]
    items = [x[:rng.randint(17, 56)] for x in sources]
    docs = []
    for i, item in enumerate(items):
        body = text(200)
        at = rng.randint(0, len(body))
        docs.append((i, " ".join(body[:at] + item + body[at:])))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, bench).collect()}
    assert found == {(i, i) for i in range(3000)}


def test_finds_items_made_of_common_words(spark):
    rng = random.Random(5)
    rare, common = [f"w{i}" for i in range(5000)], [f"c{i}" for i in range(40)]
    text = lambda n: [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]
    plain, copied, other = rng.choices(common, k=30), text(30), text(30)
    docs = [text(100) for _ in range(200)]
    docs[7][50:50] = plain
    docs[8][20:20] = other
    group = text(40) + copied + text(40)
    docs += [group] * 100  # a third of all documents
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate([plain, copied, other])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, bench).collect()}
    assert found == {(7, 0), (8, 2)} | {(i, 1) for i in range(200, 300)}
