"""Toxicity of documents, scored on text restored from disguised spelling.

A disguised word (``1d.i0t``, ``stuuupid``, ``i d i o t``) is a noisy form of
a plain one.  Its characters span a lattice: digits and signs may stand for
letters, signs and repeated letters may be noise.  A Viterbi search takes the
path that a character language model of the whole corpus finds likeliest.  The
restored words feed a logistic model on words and word beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import coded_words, gather_runs, letter_codes, text_slices

#: Labelled documents that the model learns from, at most.
SAMPLE = 12_000
FEATURES = 1_000
BINS = 1 << 20
#: Letter trigrams that the language model keeps, the most frequent ones.
TRIGRAMS = 100_000
BEGINNINGS = (4, 5, 6, 7)
#: Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Cost of reading a sign as a letter, and of dropping a sign or a repeated letter, in log-likelihood.
READ, DROP = 0.5, 0.7
_OUTER = ".,;:?\"'()[]{}*#%&|!$"
_DISGUISED = r"\p{L}.*[0-9@$!|+*._\-]|[0-9@$!|+*._\-].*\p{L}|" + "|".join(f"{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz")
_SPACED = re.compile(r"(?<!\S)(?:\w[ .\-_*]){3,}\w(?!\S)")


def letter_model(documents: DataFrame) -> dict[tuple[int, int], dict[int, float]]:
    """Log-probability of a letter after two others, counted over all documents' words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text"):
            codes, _, words = coded_words(pc.utf8_lower(texts))
            often = np.bincount(codes, minlength=len(words))
            letters, starts, lengths = letter_codes(words)
            at = gather_runs(starts, lengths + 1)
            wide = np.concatenate([[32], letters]).astype(np.int64)  # two spaces stand before the first word
            grams = wide[at - 1] << 42 | wide[at] << 21 | wide[at + 1]
            grams[(wide[at] == 32)] |= 32 << 42
            found, where = np.unique(grams, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(where, np.repeat(often, lengths + 1)))], names=["gram", "n"])

    counted = documents.select("text").mapInArrow(count, "gram long, n double").groupBy("gram").agg(F.sum("n").alias("n"))
    model: dict[tuple[int, int], dict[int, float]] = {}
    for gram, n in counted.orderBy(F.desc("n"), "gram").limit(TRIGRAMS).collect():
        model.setdefault((gram >> 42, gram >> 21 & 0x1FFFFF), {})[gram & 0x1FFFFF] = n
    return {pair: {c: float(np.log(n / (sum(after.values()) + 1))) for c, n in after.items()} for pair, after in model.items()}


def restore(word: str, model: dict[tuple[int, int], dict[int, float]]) -> str:
    """The likeliest plain word behind a disguised one."""
    paths = {(32, 32): (0.0, "")}
    for char in word:
        choices = [(c, READ) for c in SIGNS.get(char, "")] + ([(char, 0.0)] if char.isalpha() else [])
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            steps = [((b, ord(c)), score + model.get((a, b), {}).get(ord(c), -12.0) - cost, text + c) for c, cost in choices]
            if not char.isalpha() or ord(char) == b:
                steps.append(((a, b), score - DROP, text))
            for state, value, longer in steps:
                if state not in after or value > after[state][0]:
                    after[state] = value, longer
        paths = after
    return max((score + model.get(state, {}).get(32, -12.0), text) for state, (score, text) in paths.items())[1]


def plain_words(texts: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Restored words of a slice of texts: codes, offsets, distinct words."""
    texts = pc.utf8_lower(texts)
    spaced = pc.match_substring_regex(texts, r"(^|\s)(\w[ .\-_*]){3,}\w(\s|$)")
    if pc.any(spaced).as_py():  # letters set apart are read as one more word
        texts = pa.array([t + " " + " ".join(re.sub(r"[ .\-_*]", "", x) for x in _SPACED.findall(t)) if s else t
                          for t, s in zip(texts.to_pylist(), spaced.to_pylist())], texts.type)
    codes, offsets, words = coded_words(texts)
    words = pc.utf8_trim(words, _OUTER)
    odd = pc.and_(pc.match_substring_regex(words, _DISGUISED), pc.less(pc.utf8_length(words), 40))
    if pc.any(odd).as_py():
        read = pa.array([restore(w, model) for w in words.filter(odd).to_pylist()], words.type)
        words = pc.replace_with_mask(words, odd, read)
    return codes, offsets, words


def feature_bins(words: pa.Array) -> np.ndarray:
    """A bin for each word and each of its beginnings (-1 where the word is shorter), one column each."""
    letters, starts, lengths = letter_codes(words)
    out = np.full((len(words), len(BEGINNINGS) + 1), -1, np.int64)
    total, whole = np.zeros(len(words), np.uint64), np.minimum(lengths, 30)
    for i in range(int(whole.max(initial=0))):
        live = np.flatnonzero(whole > i)
        total[live] = (total[live] ^ letters[starts[live] + i]) * np.uint64(0x9E3779B97F4A7C15)
        total[live] ^= total[live] >> np.uint64(31)
        if i + 1 in BEGINNINGS:
            out[live, BEGINNINGS.index(i + 1)] = (total[live] % np.uint64(BINS)).astype(np.int64)
    ends = whole > 0
    out[ends, -1] = ((total[ends] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(20)) % np.uint64(BINS)).astype(np.int64)
    return out


def _counts(codes: np.ndarray, offsets: np.ndarray, bins: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How often each chosen feature occurs in each text, as log(1 + n)."""
    width = int(chosen.max()) + 1
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.zeros((len(offsets) - 1) * width)
    for column in bins.T:
        index = np.where(column >= 0, chosen[column], -1)[codes]
        hit = index >= 0
        total += np.bincount(owner[hit] * width + index[hit], minlength=len(total))
    return np.log1p(total).reshape(-1, width)


def fit(texts: pa.Array, labels: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """(feature of each bin or -1, weights with the constant last) of a logistic model."""
    toxic, clean, parts = np.zeros(BINS), np.zeros(BINS), []
    batch = pa.RecordBatch.from_arrays([texts, pa.array(labels)], names=["text", "label"])
    for rows, own in text_slices([batch], "text", 4 << 20):
        codes, offsets, words = plain_words(own, model)
        bins = feature_bins(words)
        y = rows.column(1).to_numpy()
        owner = np.repeat(np.arange(len(own)), np.diff(offsets))
        for column in bins.T:
            of_word = column[codes]
            seen = np.unique((owner * BINS + of_word)[of_word >= 0])
            toxic += np.bincount(seen[y[seen // BINS] == 1] % BINS, minlength=BINS)
            clean += np.bincount(seen[y[seen // BINS] == 0] % BINS, minlength=BINS)
        parts.append((codes.astype(np.int32), offsets, bins.astype(np.int32)))
    share, other = (toxic + 0.5) / max(1, labels.sum()), (clean + 0.5) / max(1, (labels == 0).sum())
    gain = np.where(toxic > 1, toxic * np.log(share / other), -1)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    chosen = np.full(BINS, -1)
    chosen[best] = np.arange(len(best))
    # Rows stay in their slices, in single precision, so that no second copy of them is ever made.
    parts = [np.hstack([_counts(*p, chosen), np.ones((len(p[1]) - 1, 1))]).astype(np.float32) for p in parts]
    weights, ridge = np.zeros(len(best) + 1), np.append(np.full(len(best), 1.0), 1e-6)
    for _ in range(12):  # Newton's method
        slope, curve, at = ridge * weights, np.diag(ridge), 0
        for x in parts:
            for x in np.split(x, range(1000, len(x), 1000)):
                p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                slope += x.T @ (p - labels[at:at + len(x)])
                curve += (x * (p * (1 - p) + 1e-9)[:, None].astype(np.float32)).T @ x
                at += len(x)
        weights -= np.linalg.solve(curve, slope)
    return chosen, weights


def score_documents(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic") -> DataFrame:
    """The id column and ``score``, the probability that a document is toxic.

    ``labels`` holds the rows to learn from (ids and 0 or 1), of which at most
    ``SAMPLE`` are used.  Null texts count as empty.  Without both labels in
    the sample every score is the share of toxic rows, or 0.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("double").alias("label"))
    known = known.where("label in (0, 1)").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    sample = texts.join(F.broadcast(known), "id").select("id", "text", "label")
    kind = texts.schema["id"].dataType.simpleString()
    count, mean = sample.agg(F.count("*"), F.avg("label")).first()
    if not count or mean in (0, 1):
        return texts.select(F.col("id").alias(id_column), F.lit(mean or 0.0).alias("score"))
    letters = letter_model(texts)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if rows.num_rows:
            chosen, weights = fit(pc.fill_null(rows["text"], "").combine_chunks(), rows["label"].to_numpy(), letters)
            bins = np.flatnonzero(chosen >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(bins, -1)), pa.array(weights[np.append(chosen[bins], -1)])], names=["bin", "weight"])

    # The sample is small enough for one task; its texts never reach the driver, only the weights do.
    model = sample.repartition(1).sortWithinPartitions("id").mapInArrow(learn, "bin long, weight double").toArrow()
    bins, weights = model["bin"].to_numpy()[:-1], model["weight"].to_numpy()
    chosen = np.full(BINS, -1)
    chosen[bins] = np.arange(len(bins))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_slices(batches, "text", 8 << 20):
            codes, offsets, words = plain_words(own, letters)
            value = _counts(codes, offsets, feature_bins(words), chosen) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))], names=["id", "score"])

    return texts.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
