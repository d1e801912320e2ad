"""Rankings must equal scores worked out for every pair of item and document."""

import math
import random
import re
from collections import Counter

from zonelytics.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    total, length = len(counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    wanted = {}
    for i, text in set(items):
        wanted.setdefault(i, []).extend(terms(text))
    out = []
    for item, asked in wanted.items():
        scores = []
        for i, c, n in counted:
            m = 75 + 25 * n * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in asked), (i is not None, i)))
        out += [(item, r, i[1], -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out, key=str)


def check(spark, docs, items, k=7):
    found = lexical_search.rank_documents(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, n int"),
                                          spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, score int"), k=k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, k)


def some_docs(count=900):
    rng = random.Random(1)  # made-up texts whose words are as unevenly spread as in prose
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "a1", "B"]
    text = lambda n: rng.choice([" ", "-", ", "]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(count)]
    docs += [(count + i, docs[3][1]) for i in range(200)] + [(5000, None), (5001, ""), (5002, " ?!"), (5003, text(40_000)), (None, "w1 W2 É")]
    return docs, [(i, text(rng.randint(1, 25))) for i in range(40)], text


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 300)  # several trees and levels
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    docs, items, text = some_docs()
    items += [(7, items[7][1]), (8, "w1 w1 another"), (90, None), (91, "  "), (92, "unheard"), (None, "w5 w250"), (93, text(3000)), (94, docs[3][1])]
    check(spark, docs, items)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)
    docs, items, _ = some_docs(100)
    check(spark, docs, items[:15])


def test_empty_tables(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])
    check(spark, [(1, "")], [(1, "")])


def test_branches_are_cut(monkeypatch):
    """The walk looks at few documents when an item has a clear answer."""
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(2)
    rows = [np.unique(rng.zipf(1.3, 30) % 500).tolist() for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({
        "id": list(range(4000)), "n": [30] * 4000, "terms": pa.array(rows, pa.list_(pa.int32())),
        "counts": pa.array([[1] * len(r) for r in rows], pa.list_(pa.int32()))})
    held = np.bincount(np.concatenate(rows), minlength=500)
    turns = np.empty(500, np.int32)
    turns[np.argsort(-held, kind="stable")] = np.arange(500)
    weights = np.sort((1000 * np.log(8002 / (2 * held + 1))).astype(np.int64))
    tree = lexical_search._Tree(batch, turns, weights, 4000, 120_000)
    seen = []
    add = lexical_search._Best.add
    monkeypatch.setattr(lexical_search._Best, "add", lambda self, s, i: (seen.append(len(s)), add(self, s, i))[1])
    best = lexical_search._Best(1)
    tree.search(turns[rows[17]], np.ones(len(rows[17]), np.int64), best)
    assert 17 in best.ids and sum(seen) < 1500
