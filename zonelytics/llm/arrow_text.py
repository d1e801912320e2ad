"""Helpers for operators that read texts as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once in a task; a longer single text forms its own slice.
SLICE_BYTES = 16 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows of at most ``limit`` bytes of text; null texts become empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start), pc.fill_null(texts.slice(start, stop - start), "")
            start = stop


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets at which each starts (one more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or not texts.buffers()[2]:
        return b"", np.zeros(len(texts) + 1, np.int64)
    return texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes(), offsets - offsets[0]


def flat_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of an array of lists, and the offsets at which each list starts (one more than lists)."""
    offsets = lists.offsets.to_numpy()
    return lists.values.slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run ``values[offsets[i]:offsets[i + 1]]``; 0 for empty runs."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many runs laid end to end: ``starts[0]``, ``starts[0] + 1``, ..., ``starts[1]``, ..."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(index of each word, offsets of the texts, distinct words); words lie between white space."""
    words, offsets = flat_lists(pc.utf8_split_whitespace(texts))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), offsets, coded.dictionary


def letter_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words laid end to end with a space around each, and each word's start and length."""
    text = f" {' '.join(words.to_pylist())}  "
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.cumsum(lengths + 1) - lengths, lengths


def trigram_bins(words: pa.Array, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash bin for the letter trigram around each character of each word, and the words' offsets."""
    codes, starts, lengths = letter_codes(words)
    at = gather_runs(starts, lengths)
    mixed = codes.astype(np.uint64)
    grams = mixed[at - 1] * np.uint64(0x9E3779B97F4A7C15) ^ mixed[at] * np.uint64(0xC2B2AE3D27D4EB4F) ^ \
        mixed[at + 1] * np.uint64(0x165667B19E3779F9)
    grams ^= grams >> np.uint64(29)
    return ((grams * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(40)).astype(np.int64) % bins, \
        np.concatenate([[0], np.cumsum(lengths)])
