"""Documents that contain benchmark passages, also reworded ones, by latent semantic retrieval.

Documents are cut into overlapping passages.  Words of the benchmark are
weighted by how rare they are among all passages, and a randomised singular
value decomposition turns the weighted benchmark passages into small latent
spaces, each with as many directions as it has items, so that no item loses
any of its length.  Each passage of a document is projected there and compared
with every benchmark item: by cosine, and by how much of the item's length it
holds, which a copy always has.  Words that are common in the documents say
little and are left out, except for items that have hardly any others: these
get spaces of their own, where all words count.  Pairs that come close are settled on the words
themselves: the longest common subsequence must cover most of the item, or
half of it together with nearly all of the item's rarest words, which carry
its answer.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import coded_words, gather_runs, segment_sums, text_slices

#: Words in a passage; passages start at every half.
PASSAGE = 64
#: Least weight of a telling word; words below it are in a twentieth of all passages.
TELLING = 3
#: Items in a latent space, and at most as many directions.
DIMENSIONS = 256
COSINE = 0.35
#: Share of an item's words in common order that proves a copy, and that suffices if the rare words are there too.
COPY, REWORDED, ANSWER = 0.75, 0.5, 0.8
ANSWER_WORDS = 6
#: Benchmark items that are searched for at once; larger benchmarks take several passes.
ITEMS = 2_048
_MARKS = ".,;:!?\"'()[]{}*|#%&$"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words without case and outer punctuation: codes, offsets, distinct words."""
    codes, offsets, words = coded_words(pc.utf8_lower(texts))
    plain = pc.utf8_trim(words, _MARKS).dictionary_encode()
    codes = plain.indices.to_numpy()[codes] if len(codes) else codes
    real = np.append(pc.not_equal(plain.dictionary, "").to_numpy(zero_copy_only=False), False)[codes]
    return codes[real], np.append(0, np.cumsum(real))[offsets], plain.dictionary


def passage_counts(documents: DataFrame, terms: list[str]) -> tuple[int, np.ndarray]:
    """Number of half passages in all documents, and in how many of them each term occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number, known = np.zeros(len(terms), np.int64), 0, pa.array(terms, pa.large_string())
        for _, texts in text_slices(batches, "text"):
            codes, offsets, words = _words(texts)
            term = pc.fill_null(pc.index_in(words, known), -1).to_numpy()[codes] if len(codes) else codes
            sizes = np.diff(offsets)
            parts = -(-sizes // (PASSAGE // 2))
            first = np.cumsum(parts) - parts
            part = np.repeat(first, sizes) + (np.arange(len(codes)) - np.repeat(offsets[:-1], sizes)) // (PASSAGE // 2)
            seen = np.unique((part * len(terms) + term)[term >= 0])
            total += np.bincount(seen % len(terms), minlength=len(terms))
            number += int(parts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.append(number, total))], names=["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms) + 1, np.int64)
    out[rows["term"].to_numpy() + 1] = rows["n"].to_numpy()
    return int(out[0]), out[1:]


def latent_space(rows: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of a matrix by randomised range finding with power iterations."""
    size = min(dimensions, *rows.shape)
    basis = rows.T @ np.random.default_rng(0).standard_normal((len(rows), size)).astype(np.float32)
    for _ in range(rounds):
        basis = rows.T @ (rows @ np.linalg.qr(basis)[0])
    basis = np.linalg.qr(basis)[0]
    return (basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T).astype(np.float32)


class Space:
    """Latent space of some items: the weighted direction of each of their terms, and where the items lie."""

    def __init__(self, items: np.ndarray, codes: np.ndarray, offsets: np.ndarray, rarity: np.ndarray):
        sizes = np.diff(offsets)[items]
        at, row = gather_runs(offsets[items], sizes), np.repeat(np.arange(len(items)), sizes)
        telling = rarity[codes[at]] > 0
        self.items, self.terms = items, np.unique(codes[at][telling])
        self.rarity = rarity[self.terms]
        matrix = np.zeros((len(items), len(self.terms)), np.float32)
        place = np.searchsorted(self.terms, codes[at][telling])
        np.add.at(matrix, (row[telling], place), self.rarity[place])
        space = latent_space(matrix) if len(self.terms) else np.zeros((0, 1), np.float32)
        self.weighted = space * self.rarity[:, None]
        lengths = np.linalg.norm(matrix, axis=1)
        self.targets = matrix @ space / np.maximum(lengths, 1e-6)[:, None]
        # A copy runs over so many passages laid end to end, from the better of two starts; one of them holds its share.
        passages = -(-(sizes + PASSAGE // 2 - 1) // PASSAGE)
        self.enough = np.where(lengths > 0, COPY * lengths / np.maximum(passages, 1), np.inf).astype(np.float32)

    def near(self, term: np.ndarray, part: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(half passage, item, cosine) of the pairs to settle; ``part`` is each word's half, ``ends`` each text's last half + 1."""
        place = np.searchsorted(self.terms, term)
        telling = np.flatnonzero(np.append(self.terms, -2)[place] == term)
        used, starts = np.unique(part[telling], return_index=True)
        if not len(used):
            return
        place, edges = place[telling], np.append(starts, len(telling))
        halves = np.empty((len(used), self.weighted.shape[1]), np.float32)
        for at in range(0, len(used), 2048):
            own = edges[at:at + 2049]
            halves[at:at + 2048] = np.add.reduceat(self.weighted[place[own[0]:own[-1]]], own[:-1] - own[0], axis=0)
        squares = np.add.reduceat(self.rarity[place] ** 2, starts)
        owner = np.searchsorted(ends, used, side="right")
        # A passage is a half with the next one; the last half of a text stands alone.
        joined = np.append((used[1:] == used[:-1] + 1) & (owner[1:] == owner[:-1]), False)
        halves[joined] += halves[np.flatnonzero(joined) + 1]
        squares[joined] += squares[np.flatnonzero(joined) + 1]
        lengths = np.sqrt(squares)
        for at in range(0, len(used), 8192):
            held = halves[at:at + 8192] @ self.targets.T
            for k, i in zip(*np.nonzero(held >= np.minimum(COSINE * lengths[at:at + 8192, None], self.enough))):
                yield used[at + k], self.items[i], float(held[k, i] / lengths[at + k])


def _spaces(spark: SparkSession, codes: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> list[Space]:
    """The items' latent spaces, each fitted in a task of its own."""
    telling = np.where(rarity < TELLING, 0, rarity)
    # A copy may lack a quarter of the words; an item must have more telling ones than that to be known by them.
    plain = segment_sums((telling[codes] > 0).astype(np.int64), offsets) <= (1 - COPY) * np.diff(offsets)
    groups = [(own[at:at + DIMENSIONS], weights)
              for own, weights in ((np.flatnonzero(~plain), telling), (np.flatnonzero(plain), np.maximum(rarity, 1)))
              for at in range(0, len(own), DIMENSIONS)]

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                space = pickle.dumps(Space(groups[i][0], codes, offsets, groups[i][1]))
                yield pa.RecordBatch.from_arrays([pa.array([space], pa.binary())], names=["space"])

    fitted = spark.range(0, len(groups), 1, len(groups)).mapInArrow(fit, "space binary").toArrow()
    return [pickle.loads(x) for x in fitted["space"].to_pylist()]


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    free = whole = (1 << len(item)) - 1
    for word in text:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & whole
    return len(item) - free.bit_count()


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ids, ``cosine`` and ``overlap``.

    ``overlap`` is the share of the item's words found in order in one passage.
    Null and empty texts and items hold nothing.  Repeated documents are
    reported each; a pair is reported once, with its best passage.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    items = benchmark.select(F.col(f"`{item_column}`").alias("item"), F.col(f"`{item_text}`").alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // ITEMS))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = None
    for i in range(blocks):
        one = _search(texts, items.where(part == i).toArrow(), items.schema["item"].dataType.simpleString())
        found = one if found is None else found.union(one)
    best = found.groupBy("id", "item").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))
    return best.withColumnsRenamed({"id": id_column, "item": item_column})


def _search(texts: DataFrame, items: pa.Table, kind: str) -> DataFrame:
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item {kind}, cosine double, overlap double"
    codes, offsets, words = _words(items["text"].combine_chunks().cast(pa.large_string()) if len(items) else pa.array([], pa.large_string()))
    terms = words.to_pylist()
    if not len(codes):
        return texts.sparkSession.createDataFrame([], schema)
    number, often = passage_counts(texts, terms)
    rarity = np.log((number + 1) / (often + 1)).astype(np.float32)
    lists = [codes[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    spaces = _spaces(texts.sparkSession, codes, offsets, rarity)
    answers = [set(sorted(set(x), key=lambda w: (-rarity[w], w))[:ANSWER_WORDS]) for x in lists]
    names, item_type = items["item"].to_pylist(), items["item"].type

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.large_string())
        half = PASSAGE // 2
        for rows, content in text_slices(batches, "text", 4 << 20):
            codes, offsets, words = _words(content)
            if not len(codes):
                continue
            term = pc.fill_null(pc.index_in(words, known), -1).to_numpy()[codes]
            sizes = np.diff(offsets)
            parts = -(-sizes // half)
            first = np.cumsum(parts) - parts
            part = np.repeat(first, sizes) + (np.arange(len(codes)) - np.repeat(offsets[:-1], sizes)) // half
            hits = []
            for space in spaces:
                for used, item, cosine in space.near(term, part, first + parts):
                    row = np.searchsorted(first + parts, used, side="right")
                    begin = offsets[row] + (used - first[row]) * half
                    size = len(lists[item])
                    text = term[max(offsets[row], begin - size):min(offsets[row + 1], begin + PASSAGE + size)].tolist()
                    share = common_words(lists[item], text) / size
                    if share >= COPY or share >= REWORDED and len(answers[item] & set(text)) >= ANSWER * len(answers[item]):
                        hits.append((row, names[item], cosine, share))
            if hits:
                row, item, cosine, share = zip(*hits)
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row)), pa.array(item, item_type),
                                                  pa.array(cosine), pa.array(share)], names=["id", "item", "cosine", "overlap"])

    return texts.mapInArrow(search, schema)
