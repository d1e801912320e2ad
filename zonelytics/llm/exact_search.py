"""Exact search for the largest inner products between integer vectors.

Vectors are ordered by length and cut into blocks.  A task holds one block of
vectors and one block of queries and takes the vectors from the longest down.
All vectors are rotated onto the singular directions of the whole table, which
puts most of a product into its first terms.  After a part of the terms, the
rest of a product can't exceed the product of the two remaining lengths
(Cauchy-Schwarz), so a pair whose partial sum plus that bound stays below the
query's k-th best score so far is dropped for good.  Survivors get their exact
integer score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 32_768
QUERY_BLOCK = 4_096
#: Longest vectors that give every query a first lower bound; a fixed number, so safe to send to all tasks.
SEEDS = 1_024
STEP = 4_096
#: Below this product of lengths, sums of integer products are exact in double precision.
EXACT = 2.0 ** 52


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """``id``, ``v`` (floor of scale times each component) and ``squares``, the squared length.

    Vectors that are null, or that hold a null or non-finite component, are left out.
    """
    scaled = F.transform(F.col(f"`{vector_column}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = ~F.exists(f"`{vector_column}`", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    found = vectors.where(F.col(f"`{vector_column}`").isNotNull() & finite)
    return found.select(F.col(f"`{id_column}`").cast("long").alias("id"), scaled.alias("v")).withColumn(
        "squares", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))


def top_products(vectors: DataFrame, is_query, *, k: int = 10, scale: float = 1024.0, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of each query row against all other rows.

    ``is_query`` is a condition on ``id``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id; fewer rows
    where fewer candidates exist.  Missing components of a shorter vector
    count as 0.  A score beyond the range of a long is cut to that range.
    """
    table = integer_vectors(vectors, id_column, vector_column, scale)
    count, width = table.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count or not width:
        width = 1
    rotation = singular_directions(table, width)
    seeds = _matrix([r.v for r in table.orderBy(F.desc("squares"), "id").limit(SEEDS).collect()], width)

    # Equal lengths are ordered by a hash, so that blocks hold about the same number of rows.
    order = F.col("squares") + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    blocks = -(-count // VECTOR_BLOCK)
    table = table.withColumn("place", order)
    cuts = table.approxQuantile("place", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("place"))) if cuts else F.lit(0)
    groups = -(-count // QUERY_BLOCK)
    query_groups = max(1, -(-table.where(is_query).count() // QUERY_BLOCK)) if groups > 1 else 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = table.select("id", "v", place.alias("block")).select("*", every(query_groups).alias("part"))
    right = table.where(is_query).select("id", "v", F.pmod(F.xxhash64("id"), F.lit(query_groups)).cast("int").alias("part"))
    right = right.select("*", every(max(1, blocks)).alias("block"))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        return _search(_ids(block), _matrix(block["v"].to_pylist(), width), _ids(queries),
                       _matrix(queries["v"].to_pylist(), width), rotation, seeds, k)

    best = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def singular_directions(table: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, strongest first, from its summed outer products."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0).to_pylist(), width)
            rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1.0)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "x"])

    gram = np.zeros(width * width)
    for cell, x in table.select("v").mapInArrow(products, "cell long, x double").groupBy("cell").sum("x").collect():
        gram[cell] = x
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].to_numpy()


def _matrix(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products, in double precision where that is exact and in Python integers elsewhere."""
    longest = [np.linalg.norm(x, axis=1).max(initial=0.0) for x in (queries, rows)]
    if longest[0] * longest[1] < EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = [np.array([[int(c) for c in r] for r in x], object).reshape(x.shape) for x in (queries, rows)]
    return np.clip(whole[0] @ whole[1].T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def _search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray,
            seeds: np.ndarray, k: int) -> pa.Table:
    lengths, query_lengths = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    floor = np.full(len(queries), -np.inf)
    if len(seeds) > k and len(queries):  # a query may be a seed itself, so one more than k must reach the bound
        floor = np.partition(queries @ seeds.T, -k - 1, axis=1)[:, -k - 1]
        floor -= 1 + 1e-9 * query_lengths * np.linalg.norm(seeds, axis=1).max()
    turned, turned_queries = rows @ rotation, queries @ rotation
    stops = sorted({max(1, rows.shape[1] // 4), max(1, rows.shape[1] // 2)})
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
    for at in range(0, len(rows), STEP):
        part = slice(at, at + STEP)
        slack = 1 + 1e-9 * query_lengths * lengths[at]
        live = np.flatnonzero(query_lengths * lengths[at] + slack >= floor)
        if not len(live):
            break  # all later vectors are shorter still
        open_pairs = None
        for stop in stops:
            rest = np.linalg.norm(turned_queries[live, stop:], axis=1)[:, None] * np.linalg.norm(turned[part, stop:], axis=1)
            reach = turned_queries[live, :stop] @ turned[part, :stop].T + rest
            open_pairs = reach + slack[live, None] >= floor[live, None]
            live, open_pairs = live[open_pairs.any(axis=1)], open_pairs[open_pairs.any(axis=1)]
        if not len(live):
            continue
        columns = np.flatnonzero(open_pairs.any(axis=0))
        scores = _scores(queries[live], rows[part][columns])
        for i, q in enumerate(live):
            take = open_pairs[i, columns] & (ids[part][columns] != query_ids[q]) & (scores[i] >= floor[q])
            found = np.concatenate([best[q][0], scores[i][take]]), np.concatenate([best[q][1], ids[part][columns][take]])
            first = np.lexsort((found[1], ~found[0]))[:k]
            best[q] = found[0][first], found[1][first]
            if len(first) == k:
                floor[q] = max(floor[q], best[q][0][-1])
    counts = [len(x[0]) for x in best]
    join = lambda i: np.concatenate([x[i] for x in best]) if best else np.zeros(0, np.int64)
    return pa.table({"query_id": np.repeat(query_ids.astype(np.int64), counts), "vec_id": join(1), "score": join(0)})
