"""Near-duplicate documents by weighted MinHash over bags of word shingles (BagMinHash).

A document is the bag of its runs of five words; a run that occurs c times has
weight c.  Each (run, weight interval) has its own Poisson process whose
points carry a time, a position in the signature and a place in the interval.
The intervals (0, 1], (1, 2], (2, 4], (4, 8], ... form a hierarchy, so weight c
needs about log c processes, and points of a partly covered interval count
only where their place is covered.  A signature holds the earliest time at
each position.  Two bags agree at a position with a probability of exactly
their weighted Jaccard similarity.  Points are made in order of time, and a
run is left as soon as it passes the time by which the signature is full, so
long documents cost little more than reading them.

Bands of the signature give candidates; these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import coded_words, text_slices
from zonelytics.llm.similar_groups import similar_groups
from zonelytics.llm.storage import written

WORDS = 5
THRESHOLD = 0.8
#: 28 bands of 4, of which 3 can be spared: by 25, a pair at the threshold is missed once in 500,000.
BANDS, ROWS = 28, 4
#: Bytes of text hashed at once: a dozen arrays of 8 bytes for each word are held meanwhile.
SLICE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each run of words, ignoring case; a shorter text is one run, one without words none."""
    codes, offsets, distinct = coded_words(pc.utf8_lower(texts))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in distinct.to_pylist()), np.uint64, len(distinct))
    real = hashes[codes] != 0 if len(codes) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
    flow = hashes[codes][real] if len(codes) else np.zeros(0, np.uint64)
    if not len(flow):
        return owner, flow
    runs, whole = np.zeros(len(flow), np.uint64), np.ones(len(flow), bool)
    for k in range(words):
        runs = mix(runs * _ODD + np.append(flow[k:], np.zeros(min(k, len(flow)), np.uint64))[:len(flow)] *
                   np.append(owner[k:] == owner[:len(owner) - k], np.zeros(min(k, len(flow)), bool))[:len(flow)].astype(np.uint64))
        whole &= np.append(owner[k:] == owner[:len(owner) - k], np.zeros(min(k, len(flow)), bool))[:len(flow)]
    first = np.append(True, owner[1:] != owner[:-1])
    short = np.bincount(owner, minlength=len(texts))[owner] < words
    keep = whole | (first & short)
    return owner[keep], runs[keep]


def bags(owner: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, run, weight) of the distinct runs of each text, in this order."""
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1]))) if len(runs) else np.zeros(0, int)
    return owner[starts], runs[starts], np.diff(np.append(starts, len(runs)))


def signatures(owner: np.ndarray, runs: np.ndarray, weights: np.ndarray, count: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``count`` bags: the earliest time at each position, infinite for empty bags."""
    total = np.bincount(owner, weights=weights, minlength=count)
    result = np.full((count, size), np.inf)
    waiting, slack = total > 0, 3.0
    while waiting.any():
        until = np.where(waiting, size * (np.log(size) + slack) / np.maximum(total, 1), -1.0)
        result[waiting] = np.inf
        top = int(weights.max(initial=1))
        for level in range(top.bit_length() + 1):
            below, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            at = np.flatnonzero((weights > below) & waiting[owner])
            if not len(at):
                continue
            own, cover, last = owner[at], (weights[at] - below) / width, until[owner[at]]
            state, time = mix(runs[at] + np.uint64((level + 1) * int(_ODD) % 2 ** 64)), np.zeros(len(at))
            while len(own):
                state = mix(state + _ODD)
                time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / width
                live = time <= last
                own, cover, last, state, time = own[live], cover[live], last[live], state[live], time[live]
                spot = mix(state ^ _ODD)
                hit = (spot >> np.uint64(32)).astype(float) * 2.0 ** -32 < cover
                np.minimum.at(result.ravel(), own[hit] * size + ((spot[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64), time[hit])
        waiting &= np.isinf(result).any(axis=1)
        slack *= 2
    return result


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of runs, a digest of the bag in two parts, and the keys of its bands."""
    for rows, texts in text_slices(batches, "text", SLICE_BYTES):
        owner, runs, weights = bags(*word_runs(texts))
        n = len(texts)
        sums = []
        for salt in (1, 2):
            parts = mix(runs + np.uint64(salt)) * weights.astype(np.uint64)
            total = np.append(np.zeros(1, np.uint64), np.cumsum(parts))
            edges = np.searchsorted(owner, np.arange(n + 1))
            sums.append((total[edges[1:]] - total[edges[:-1]]).view(np.int64))
        size = np.bincount(owner, weights=weights, minlength=n).astype(np.int64)
        bits = signatures(owner, runs, weights, n).view(np.uint64).reshape(n, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
        for k in range(ROWS):
            keys = mix(keys * _ODD + bits[:, :, k])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(size), *map(pa.array, sums), lists],
                                         names=["id", "size", "d1", "d2", "keys"])


def _elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bags as sets: the i-th occurrence of a run is an element of its own."""
    for rows, texts in text_slices(batches, "text", SLICE_BYTES):
        owner, runs, weights = bags(*word_runs(texts))
        nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        whole = mix(np.repeat(runs, weights) + nth.astype(np.uint64) * _ODD).view(np.int64)
        edges = np.searchsorted(np.repeat(owner, weights), np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(edges), pa.array(whole))],
                                         names=["id", "elements"])


def duplicate_classes(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      threshold: float = THRESHOLD) -> DataFrame:
    """The near-duplicate class of every document: the id column and ``class_id``, its smallest id.

    A class joins documents that are linked by a chain of pairs whose bags of
    five-word runs reach the threshold.  Case and the kind of white space don't
    matter; a text of fewer words is one run.  Null texts and texts without
    words are like no other and form classes of their own.  Rows that repeat
    an id repeat its result.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    marks = written(texts.mapInArrow(_sketches, f"id {kind}, size long, d1 long, d2 long, keys array<long>"), "sketches")
    worded = marks.where("size > 0")
    # Equal bags need no comparison: one document stands for all of them.
    equal = written(worded.groupBy("d1", "d2", "size").agg(F.min("id").alias("id"), F.first("keys").alias("keys")), "distinct-bags")

    def contents(ids: DataFrame) -> DataFrame:
        return texts.join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_elements, f"id {kind}, elements array<long>")

    groups = similar_groups(equal.select("id", "size", "keys"), contents, threshold)
    named = equal.join(groups, "id", "left").select("d1", "d2", "size", F.coalesce("component", "id").alias("class_id"))
    classes = marks.select("id", "d1", "d2", "size").join(named, ["d1", "d2", "size"], "left")
    classes = classes.groupBy("id").agg(F.min("class_id").alias("class_id"))
    return marks.select("id").join(classes, "id").select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))
