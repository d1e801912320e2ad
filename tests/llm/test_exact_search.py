"""The search must equal a brute-force product of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from zonelytics.llm import exact_search


def brute_force(rows, k):
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def check(spark, rows, k=5):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, v int")
    found = exact_search.top_products(table, F.col("id") % 10 == 0, k=k)
    assert {tuple(r) for r in found.collect()} == brute_force([r[:2] for r in rows], k)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "VECTOR_BLOCK", 150)  # several blocks of each kind
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(exact_search, "SEEDS", 30)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 3])).tolist(), "x", 1) for i in range(500)]
    rows += [(500 + i, rows[7][1], None, None) for i in range(40)]  # ties
    rows += [(600, None, "x", 1), (601, [1.0, None] + [0.0] * 6, "x", 1), (610, [float("nan")] * 8, "x", 1),
             (611, [float("inf")] * 8, "x", 1), (620, [0.0] * 8, "x", 1)]
    check(spark, rows)


def test_few_rows_and_none(spark):
    check(spark, [(0, [1.0, 2.0], "x", 1), (1, [0.5, 0.5], "x", 1)])
    check(spark, [])


def test_components_beyond_double_precision(spark):
    check(spark, [(i, [1e4 + i * 0.37, 3e3 * i + 0.11], "x", 1) for i in range(30)])
