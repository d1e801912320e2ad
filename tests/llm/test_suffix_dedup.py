"""What is removed must equal a search for every string of 100 bytes in all that comes before it."""

import random

import numpy as np
import pytest

from zonelytics.llm import suffix_dedup


def brute_force(docs, length=100):
    seen, out = set(), []
    for i, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, d[1] or "")):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = [True] * length
            seen.add(data[at:at + length])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def check(spark, docs):
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, start int, id string")
    found = suffix_dedup.remove_repeats(table.repartition(3))
    rows = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(rows, key=str) == brute_force(docs)


def some_docs():
    rng = random.Random(4)  # made-up texts that share passages, some cut short or changed in a letter
    word = lambda: "".join(rng.choice("abcdeé日 ") for _ in range(rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(8, 60)) for _ in range(12)]
    docs = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(passages)
            a, b = sorted((rng.randrange(len(p)), rng.randrange(len(p))))
            parts += [text(rng.randint(0, 30)), rng.choice([p, p[a:b], p[:a] + "#" + p[a:]])]
        docs.append((i, "".join(parts)))
    docs += [(200 + i, docs[5][1]) for i in range(5)] + [(300, None), (301, ""), (302, "a" * 99), (303, "a" * 100), (304, "a" * 700), (305, "ab" * 300)]
    return docs + [(None, docs[8][1]), (7, docs[9][1] + "!"), (7, docs[7][1]), (306, "\0" * 150), (307, "x" + "\0" * 120), (310, text(3000) + docs[3][1])]


def test_equals_brute_force(spark):
    check(spark, some_docs())


@pytest.mark.parametrize("step", [150, 333, 1 << 19])
def test_stretches_hold_every_string_once(monkeypatch, step):
    monkeypatch.setattr(suffix_dedup, "STEP", step)
    texts = [(d[1] or "").encode() for d in some_docs()]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    held = [(t, s) for run in suffix_dedup._runs(np.frombuffer(b"".join(texts), np.uint8), offsets)
            for t, start, size, *_ in zip(*run) for s in range(start - offsets[t], start - offsets[t] + size)]
    assert held == [(t, s) for t, text in enumerate(texts) for s in range(len(text) - 99)]


def test_popular_anchors(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "POPULAR", 2)
    check(spark, [d for d in some_docs() if d[0] is not None and d[0] != 7])


def test_no_repeats_and_no_rows(spark):
    check(spark, [(1, "short"), (2, None)])
    check(spark, [])


@pytest.mark.parametrize("batch", [1, 7, 500])
def test_levels_grow_geometrically(batch):
    rng = np.random.default_rng(batch)
    suffixes = np.array([b"%0100d" % x for x in rng.integers(0, 700, 1500)], "S100")
    index, seen, found = suffix_dedup.SuffixLevels(), set(), []
    for at in range(0, len(suffixes), batch):
        found += index.add(suffixes[at:at + batch]).tolist()
        sizes = [len(x) for x in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    assert found == [x in seen or bool(seen.add(x)) for x in suffixes.tolist()]
