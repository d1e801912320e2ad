"""Ranked keyword search: the best documents for each of many items.

A document is reduced to the terms that some item asks for, the most frequent
term first, with their counts.  Documents that start with the same terms share a
path in a tree.  Every branch knows the largest count of each term and the
smallest length allowance among its documents, and so the most that any of them
can score.  For each item the tree is walked depth first, the most promising
branch first, and branches that can't reach the item's k-th best score are cut.

Each task builds the trees of its own documents and hands on its best ``k`` per
item, so documents never travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import flat_lists, gather_runs, segment_sums, text_bytes, text_slices
from zonelytics.llm.storage import written

#: Terms of items searched at once, counted per item; more items are searched in further passes.
BLOCK_TERMS = 400_000
SLICE_BYTES = 4 << 20
#: Documents of one tree, and those at which a branch is not split further.
TREE_DOCS, LEAF_DOCS = 8_192, 32
#: Letters A-Z in lower case; all other ASCII characters but letters and digits separate terms.
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
NO_ID = np.iinfo(np.int64).min


def rank_documents(docs: DataFrame, items: DataFrame, *, k: int = 20, id_column: str = "doc_id", item_column: str = "item_id",
                   text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: the item's id, ``rank`` (from 1), the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``, and a
    document scores ``weight * (10^9 tf div (1000 tf + 12 m))`` for each term of
    the item, repeats included, where ``m`` grows with the document's length.

    Only scores above 0 count, and equal scores go by ascending id.  Documents
    without terms (null, empty) are never found and don't count.  Repeated
    documents each take a rank.  Items that share an id form one item with the
    terms of all their different texts.  Document ids are whole numbers; a null
    id comes first.  Items without terms get no rows.
    """
    named = items.select(F.col(f"`{item_column}`").alias("item"), F.col(f"`{text_column}`").alias("text")).distinct()
    terms = named.mapInArrow(_term_rows, f"item {named.schema['item'].dataType.simpleString()}, term string, times long")
    terms = written(terms.groupBy("item", "term").agg(F.sum("times").alias("times")), "item-terms")
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    best = reduce(DataFrame.union, [_search_block(texts, terms.where(block == i), k) for i in range(blocks)])
    turn = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(turn)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search_block(texts: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``item``, ``id`` and ``score`` of the best documents that each task found."""
    spark = texts.sparkSession
    wanted = terms.groupBy("item").agg(F.collect_list("term").alias("terms"), F.collect_list("times").alias("times")).toArrow()
    vocabulary = pc.unique(wanted["terms"].combine_chunks().flatten())
    vectors = written(texts.mapInArrow(_vectors(vocabulary), "id long, n long, terms array<int>, counts array<int>"), "term-vectors")
    documents, length = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    turns = np.empty(len(held), np.int32)  # most frequent first
    turns[np.argsort(-held, kind="stable")] = np.arange(len(held), dtype=np.int32)
    queries = [(turns[pc.index_in(pa.array(t), value_set=vocabulary).to_numpy()], np.array(n, np.int64))
               for t, n in zip(wanted["terms"].to_pylist(), wanted["times"].to_pylist())]
    by_turn = np.zeros(len(held), np.int64)
    by_turn[turns] = weights

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                tree = _Tree(batch.slice(at, TREE_DOCS), turns, by_turn, documents, length)
                for found, (own, times) in zip(best, queries):
                    tree.search(own, times, found)
        sizes = [len(b.scores) for b in best]
        if sum(sizes):
            ids = np.concatenate([b.ids for b in best])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=ids == NO_ID),
                pa.array(np.concatenate([b.scores for b in best]))], names=["number", "id", "score"])

    names = spark.createDataFrame(pa.table({"number": pa.array(range(len(queries)), pa.int64()), "item": wanted["item"]}))
    found = vectors.where(F.size("terms") > 0).mapInArrow(search, "number long, id long, score long")
    return found.join(F.broadcast(names), "number").select("item", "id", "score")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts end to end, and the number of the text that each is from."""
    data, offsets = text_bytes(texts)
    clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data.translate(LOWERED)))
    words, ends = flat_lists(pc.ascii_split_whitespace(clean))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    return words.filter(pa.array(full)), owner[full]


def _term_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each item with their numbers."""
    for batch, texts in text_slices(batches, "text", SLICE_BYTES):
        words, owner = _words(texts)
        coded = words.dictionary_encode()
        size = max(1, len(coded.dictionary))
        pairs, times = np.unique(owner * size + coded.indices.to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([
            batch.column("item").take(pa.array(pairs // size)), coded.dictionary.take(pa.array(pairs % size)).cast(pa.string()),
            pa.array(times)], names=["item", "term", "times"])


def _vectors(vocabulary: pa.Array):
    """A function that counts the vocabulary's terms, and all terms, in each document."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, size = vocabulary.cast(pa.large_string()), max(1, len(vocabulary))
        for batch, texts in text_slices(batches, "text", SLICE_BYTES):
            words, owner = _words(texts)
            terms = pc.fill_null(pc.index_in(words, value_set=wanted), -1).to_numpy(zero_copy_only=False)
            pairs, counts = np.unique(owner[terms >= 0] * size + terms[terms >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * size).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.bincount(owner, minlength=len(texts))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % size).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))], names=["id", "n", "terms", "counts"])

    return count


class _Best:
    """The best scores of one item so far; ``floor`` is what a document needs to join them."""

    def __init__(self, k: int):
        self.k, self.floor = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        take = scores >= self.floor
        if not take.any():
            return
        scores, ids = np.concatenate([self.scores, scores[take]]), np.concatenate([self.ids, ids[take]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.k:
            self.floor = self.scores[-1]


class _Tree:
    """Documents in the order of their paths; ``nodes`` are runs of them, each with its branches."""

    def __init__(self, batch: pa.RecordBatch, turns: np.ndarray, weights: np.ndarray, documents: int, length: int):
        terms, ends = flat_lists(batch.column("terms"))
        terms, counts = turns[terms.to_numpy()], flat_lists(batch.column("counts"))[0].to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        inner = np.lexsort((terms, owner))
        terms, counts = terms[inner], counts[inner]
        paths = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(batch.num_rows), key=lambda i: paths[4 * ends[i]:4 * ends[i + 1]]))
        take = gather_runs(ends[order], np.diff(ends)[order])
        self.terms, self.counts = terms[take], counts[take]
        self.ends = np.concatenate([[0], np.cumsum(np.diff(ends)[order])])
        self.ids = pc.fill_null(batch.column("id"), NO_ID).to_numpy(zero_copy_only=False)[order]
        n = batch.column("n").to_numpy()[order].astype(np.int64)
        self.allowance = 75 + 25 * n * documents // length
        self.weights = weights
        self.values = self._worth(self.terms, self.counts, np.repeat(self.allowance, np.diff(self.ends)))
        self.asked = np.zeros(len(weights), np.int64)
        self._grow()

    def _worth(self, terms: np.ndarray, counts: np.ndarray, allowance: np.ndarray) -> np.ndarray:
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * allowance))

    def _grow(self) -> None:
        """Split runs of documents by their next term, then work out what each can score at most."""
        self.nodes, self.branches = [(0, len(self.ids))], [[]]
        depths = [0]
        for at, (start, stop) in enumerate(self.nodes):  # grows while it is read
            depth = depths[at]
            while stop - start > LEAF_DOCS:
                place = self.ends[start:stop] + depth
                ended = place >= self.ends[start + 1:stop + 1]
                step = np.where(ended, -1, self.terms[np.minimum(place, len(self.terms) - 1)])
                cuts = np.flatnonzero(np.diff(step)) + 1
                if len(cuts):
                    for a, b in _shares(np.concatenate([[0], cuts, [stop - start]])):
                        self.branches[at].append(len(self.nodes))
                        self.nodes.append((start + a, start + b))
                        self.branches.append([])
                        depths.append(depth)
                    break
                if ended.all():
                    break
                depth += 1
        tops = [None] * len(self.nodes)
        for at in range(len(self.nodes) - 1, -1, -1):
            start, stop = self.nodes[at]
            if self.branches[at]:
                parts = [tops[i] for i in self.branches[at]]
                tops[at] = _largest(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            else:
                own = slice(self.ends[start], self.ends[stop])
                tops[at] = _largest(self.terms[own], self.counts[own])
        least = np.array([self.allowance[start:stop].min() for start, stop in self.nodes])
        node = np.repeat(np.arange(len(tops)), [len(t[0]) for t in tops])
        terms, counts = (np.concatenate([t[i] for t in tops]) for i in (0, 1))
        order = np.argsort(terms, kind="stable")
        self.top_nodes, self.top_values = node[order], self._worth(terms, counts, least[node])[order]
        self.top_ends = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))

    def search(self, terms: np.ndarray, times: np.ndarray, best: _Best) -> None:
        """Offer the documents that can be among the best of an item, given by its terms and how often it has them."""
        starts, sizes = self.top_ends[terms], self.top_ends[terms + 1] - self.top_ends[terms]
        rows = gather_runs(starts, sizes)
        most = np.zeros(len(self.nodes), np.int64)
        np.add.at(most, self.top_nodes[rows], self.top_values[rows] * np.repeat(times, sizes))
        most = most.tolist()
        self.asked[terms] = times
        open_nodes = [0]
        while open_nodes:
            at = open_nodes.pop()
            if most[at] < best.floor:
                continue
            if self.branches[at]:
                open_nodes += sorted(self.branches[at], key=most.__getitem__)
                continue
            start, stop = self.nodes[at]
            own = slice(self.ends[start], self.ends[stop])
            scores = segment_sums(self.values[own] * self.asked[self.terms[own]], self.ends[start:stop + 1] - self.ends[start])
            best.add(scores, self.ids[start:stop])
        self.asked[terms] = 0


def _shares(cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs between cuts; small neighbours are taken together, so that branches don't become tiny."""
    start = cuts[0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > LEAF_DOCS:
            if a > start:
                yield int(start), int(a)
            yield int(a), int(b)
            start = b
        elif b - start > LEAF_DOCS:
            yield int(start), int(a)
            start = a
    if cuts[-1] > start:
        yield int(start), int(cuts[-1])


def _largest(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct term with its largest count."""
    if not len(terms):
        return terms, counts
    order = np.argsort(terms, kind="stable")
    terms, counts = terms[order], counts[order]
    first = np.concatenate([[0], np.flatnonzero(np.diff(terms)) + 1])
    return terms[first], np.maximum.reduceat(counts, first)
