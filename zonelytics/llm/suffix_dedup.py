"""Remove every passage that repeats an earlier one, byte for byte, wherever it stands.

A repeat is a string of ``LENGTH`` bytes that also starts earlier in the corpus.
Sorting all suffixes would show the repeats, but needs many times the corpus'
size.  Most suffixes can be ruled out first:

1. Each string of ``LENGTH`` bytes names an anchor, the word of ``GRAM`` bytes in
   it that has the smallest hash.  Neighbouring strings mostly name the same one
   and form a stretch.  Equal strings name equal anchors, so an anchor that
   occurs once has no repeats, and of equal stretches all but the first repeat.
2. Stretches that differ although they share an anchor may overlap in part.
   Their suffixes go to the tasks by anchor, in corpus order.  There each new
   batch gets a suffix array, which is scanned together with those of earlier
   batches for common strings and then becomes an index level of its own;
   levels of about equal size are merged, so each suffix is merged only a few times.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import flat_lists, gather_runs, segment_sums, text_bytes, text_slices
from zonelytics.llm.storage import written

LENGTH, GRAM = 100, 24
#: String starts handled at once while looking for anchors.
STEP = 1 << 19
#: Suffixes of a batch, and about how many a task indexes in all.
BATCH, TASK = 1 << 16, 1 << 20
#: Different stretches of one anchor above which their suffixes are dealt out one by one.
POPULAR = 4_096
NO_ID = np.iinfo(np.int64).min

_RNG = np.random.default_rng(1)
#: A random number for each byte value, and powers of an odd number: both make up the hashes.
_BYTES = _RNG.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(STEP + LENGTH + 1, 0x9E3779B97F4A7C15, np.uint64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the bytes that belong to an earlier string of 100 bytes.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; strings may overlap, and all are judged on the texts as they came in.

    Returns the id, ``n_bytes`` (of the text in UTF-8), ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes, which
    may end inside a character.  Ids are whole numbers; a null id comes first.
    Rows with the same id count as documents in the order of their texts, so of
    repeated rows the first stays.  A null text is empty, and texts under 100
    bytes keep all they have.  Other columns are left out.
    """
    texts = _numbered(docs.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NO_ID)).alias("id"),
                                  F.col(f"`{text_column}`").alias("text")))
    marks = written(_marks(texts), "repeat-marks")
    repeated = marks.where("NOT open").select("id", "twin", "start", "size")
    found = repeated.union(_indexed(texts, marks.where("open")))
    runs = found.groupBy("id", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    cut = texts.join(runs, ["id", "twin"], "left").mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")


def _numbered(texts: DataFrame) -> DataFrame:
    """The texts with ``twin``, which tells rows of the same id apart."""
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        return texts.select("id", F.lit(0).alias("twin"), "text")
    return written(texts.withColumn("twin", F.row_number().over(Window.partitionBy("id").orderBy("text"))), "numbered-texts")


def _marks(texts: DataFrame) -> DataFrame:
    """Stretches that repeat an earlier one, and as ``open`` those that share an anchor with a different one."""
    place = ["id", "twin", "start"]
    stretches = texts.mapInArrow(_stretches, "anchor long, stretch long, id long, twin int, start long, size int, known boolean")
    anchor = Window.partitionBy("anchor")
    seen = F.row_number().over(Window.partitionBy("anchor", "stretch").orderBy(*place))
    several = F.min("stretch").over(anchor) != F.max("stretch").over(anchor)
    ranked = stretches.repartition("anchor").select(
        *place, "size", "anchor", (F.col("known") | (seen > 1)).alias("repeats"), several.alias("several"), F.count("*").over(anchor).alias("n"))
    return ranked.where("repeats OR several").select(
        *place, "size", (~F.col("repeats")).alias("open"), F.when(~F.col("repeats"), F.col("anchor")).alias("anchor"),
        (~F.col("repeats") & (F.col("n") > POPULAR)).alias("popular"))


def _indexed(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Runs of string starts in the marked stretches that repeat an earlier string."""
    suffixes = marks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    lists = marks.groupBy("id", "twin").agg(F.sort_array(F.collect_list(F.struct("start", "size", "anchor", "popular"))).alias("marks"))
    pieces = texts.join(lists, ["id", "twin"]).select(
        "id", "twin", "text", *[F.col(f"marks.{c}").alias(c) for c in ("start", "size", "anchor", "popular")])
    pieces = pieces.mapInArrow(_pieces, "key long, id long, twin int, start long, piece binary")
    dealt = pieces.repartition(-(-suffixes // TASK) + 1, "key").sortWithinPartitions("id", "twin", "start")
    return dealt.mapInArrow(_scan, "id long, twin int, start long, size int")


def _anchored(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string start: where its anchor stands; and sums from which hashes of any run follow, with their factors."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[:len(data)])])
    factors = _POWERS[STEP + LENGTH::-1]
    grams = (sums[GRAM:] - sums[:-GRAM]) * factors[:len(data) - GRAM + 1] * _MIX
    grams ^= grams >> np.uint64(31)
    least = (grams * _MIX) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, step = LENGTH - GRAM + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[:step - width], least[width - step:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), sums, factors


def _runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, start in all data, size, hash of the anchor, hash of the stretch) of all stretches."""
    for low in range(0, len(data) - LENGTH + 1, STEP):
        part = data[low:low + STEP + LENGTH - 1]
        anchors, sums, factors = _anchored(part)
        inside = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + len(part), side="right")] - low
        starts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, inside, np.maximum(inside - LENGTH + 1, 0)]))
        starts = starts[starts < len(anchors)]
        stops = np.append(starts[1:], len(anchors))
        text = np.searchsorted(offsets, starts + low, side="right") - 1
        whole = (starts + low + LENGTH <= offsets[text + 1]) & (stops > starts)
        starts, stops, text = starts[whole], stops[whole], text[whole]
        at = anchors[starts]
        anchor = (sums[at + GRAM] - sums[at]) * factors[at]
        stretch = ((sums[stops + LENGTH - 1] - sums[starts]) * factors[starts] ^ (stops - starts).astype(np.uint64)) * _MIX
        yield text, starts + low, stops - starts, anchor.view(np.int64), stretch.view(np.int64)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts; those that repeat one of the same slice are ``known`` and joined to longer runs."""
    for batch, texts in text_slices(batches, "text"):
        raw, offsets = text_bytes(texts)
        found = list(_runs(np.frombuffer(raw, np.uint8), offsets))
        if not found:
            continue
        text, start, size, anchor, stretch = (np.concatenate(x) for x in zip(*found))
        ids, twins = batch.column("id").to_numpy()[text], batch.column("twin").to_numpy()[text]
        start = start - offsets[text]
        order = np.lexsort((start, twins, ids, stretch, anchor))
        known = np.zeros(len(order), bool)
        known[order[1:]] = (np.diff(anchor[order]) == 0) & (np.diff(stretch[order]) == 0)
        goes_on = np.zeros(len(order), bool)
        goes_on[1:] = known[1:] & known[:-1] & (text[1:] == text[:-1]) & (start[1:] == (start + size)[:-1])
        first = np.flatnonzero(~goes_on)
        if not len(first):
            continue
        size, known, ids, twins, start = np.add.reduceat(size, first), known[first], ids[first], twins[first], start[first]
        # What is settled is spread evenly instead of following its anchor.
        anchor = np.where(known, ids * 0x9E3779B97F4A7C1 + start * 0x2545F4914F6CDD1D, anchor[first])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(np.where(known, 0, stretch[first])), pa.array(ids), pa.array(twins), pa.array(start),
             pa.array(size.astype(np.int32)), pa.array(known)],
            names=["anchor", "stretch", "id", "twin", "start", "size", "known"])


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the marked stretches; those of popular anchors string by string, with a key from the string."""
    for batch, texts in text_slices(batches, "text", 4 << 20):
        raw, offsets = text_bytes(texts)
        data = np.frombuffer(raw, np.uint8)
        starts, ends = flat_lists(batch.column("start"))
        size, key, popular = (flat_lists(batch.column(c))[0].to_numpy(zero_copy_only=False) for c in ("size", "anchor", "popular"))
        text = np.repeat(np.arange(len(texts)), np.diff(ends))
        copies = np.where(popular, size, 1)
        row = np.repeat(np.arange(len(size)), copies)
        start = starts.to_numpy()[row] + gather_runs(np.zeros(len(size), np.int64), copies)
        size, text = np.where(popular, 1, size)[row], text[row]
        for low in range(0, len(row), BATCH):
            part = slice(low, low + BATCH)
            lengths = size[part] + LENGTH - 1
            at = (start + offsets[text])[part]
            own = data[gather_runs(at, lengths)]
            stops = np.concatenate([[0], np.cumsum(lengths)])
            keys = key[row][part].copy()
            single = np.flatnonzero(popular[row][part])
            if len(single):
                strings = own[stops[single][:, None] + np.arange(LENGTH)]
                keys[single] = ((_BYTES[strings] * _POWERS[:LENGTH]).sum(axis=1) * _MIX).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("id").take(pa.array(text[part])), batch.column("twin").take(pa.array(text[part])), pa.array(start[part]),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(own)]).cast(pa.binary())],
                names=["key", "id", "twin", "start", "piece"])


class SuffixLevels:
    """Sorted suffixes, cut to ``LENGTH`` bytes, in levels that grow geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Take in a batch in corpus order; tells which suffixes have an equal one before them."""
        repeats = np.zeros(len(suffixes), bool)
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        again = np.concatenate([[False], ranked[1:] == ranked[:-1]])
        repeats[order[again]] = True
        order, ranked = order[~again], ranked[~again]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, ranked), len(level) - 1)
            met = level[at] == ranked
            repeats[order[met]] = True
            order, ranked = order[~met], ranked[~met]
        if len(ranked):
            self.levels.append(ranked)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))
        return repeats


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that repeat an earlier one of the same task."""
    index = SuffixLevels()
    for batch in batches:
        pieces = batch.column("piece").cast(pa.large_binary())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data, size = np.frombuffer(pieces.buffers()[2], np.uint8), np.diff(ends) - LENGTH + 1
        low = 0
        totals = np.cumsum(size)
        while low < len(size):
            high = max(low + 1, int(np.searchsorted(totals, (totals[low - 1] if low else 0) + BATCH, side="right")))
            own = slice(low, high)
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[gather_runs(ends[:-1][own], size[own])]
            repeats = index.add(np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel())
            row = np.repeat(np.arange(low, high), size[own])
            start = batch.column("start").to_numpy()[row] + gather_runs(np.zeros(high - low, np.int64), size[own])
            at = np.flatnonzero(repeats)
            if len(at):
                first = np.concatenate([[0], np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0)) + 1])
                rows = pa.array(row[at][first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("twin").take(rows), pa.array(start[at][first]),
                     pa.array(np.diff(np.append(first, len(at))).astype(np.int32))], names=["id", "twin", "start", "size"])
            low = high


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the strings that start in the given runs."""
    for batch, texts in text_slices(batches, "text", 4 << 20):
        raw, offsets = text_bytes(texts)
        lists = batch.column("starts")
        starts, ends = flat_lists(lists)
        start = starts.to_numpy() + np.repeat(offsets[:-1], np.diff(ends))
        edges = np.zeros(len(raw) + 1, np.int32)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + flat_lists(batch.column("sizes"))[0].to_numpy() + LENGTH - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = offsets[:-1][offsets[:-1] < len(raw)]
        opens[heads] = gone[heads]
        removed = segment_sums(gone.astype(np.int64), offsets)
        kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
        left = np.frombuffer(raw, np.uint8)[~gone]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(segment_sums(opens.astype(np.int64), offsets)),
             pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(left)]).cast(pa.binary())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
