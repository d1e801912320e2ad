"""SentencePiece encoding, decoding and token counts through a table of distinct chunks.

The library turns every space into a marker and puts one more marker in front
of the text.  In a model whose pieces hold markers only at their start, no
piece can reach over the border between a word and the next marker.  A text
therefore falls into marked words that are segmented alone.  Words repeat, so
each task builds a table of the distinct marked words of a slice of documents,
segments each of them once, and joins the result back by position.

Nothing is shuffled: a document's result depends on its own text only, and the
memory of a task is bounded by the slice, not by the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from zonelytics.llm.arrow_text import flat_lists, gather_runs, segment_sums, text_slices

MARKER = "▁"
_SPACES = re.compile("[ ▁]+")


def load_model(content: bytes) -> SentencePieceProcessor:
    """The processor of a serialised model; fails if its pieces can cross word borders."""
    model = SentencePieceProcessor(model_proto=content)
    inner = re.compile(f"[^{MARKER}]{MARKER}")
    crossing = next((p for p in map(model.id_to_piece, range(model.get_piece_size())) if inner.search(p)), None)
    if crossing or model.encode("a  b") != model.encode("a") + model.encode(f"{MARKER}b"):
        raise ValueError(f"words can't be segmented alone with this model (piece {crossing!r})")
    return model


def _spread(text: str) -> str:
    """Write runs of spaces so that a split at single spaces gives whole marked words.

    The marker that each word gets when it is encoded alone stands for one
    space; the others of a run become explicit markers.
    """
    lead = _SPACES.match(text)
    start = lead.end() if lead else 0
    return MARKER * start + _SPACES.sub(lambda m: " " + MARKER * (len(m[0]) - 1), text[start:])


def marked_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(index of each marked word, offsets of the texts, distinct words) of a slice of texts."""
    odd = pc.match_substring_regex(texts, f"  |^ |{MARKER}")
    if pc.any(odd).as_py():
        texts = pa.array([_spread(t) if o else t for t, o in zip(texts.to_pylist(), odd.to_pylist())], texts.type)
    words, offsets = flat_lists(pc.split_pattern(texts, " "))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), offsets, coded.dictionary.to_pylist()


def segment(model: SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """Ids of each marked word.  An empty word is a marker alone, as after a closing space."""
    ids = model.encode(words, num_threads=1)
    alone = [model.piece_to_id(MARKER)]
    return [x if w else alone for w, x in zip(words, ids)]


def encode_and_decode(documents: DataFrame, model_file: str, *, id_column: str = "doc_id",
                      text_column: str = "text", add_eos: bool = True) -> DataFrame:
    """Encode whole texts and decode the ids again: the id column, ``ids`` and ``decoded``.

    ``model_file`` is read once on the submitting side and travels to the
    tasks, so executors need no copy of it.  Null and empty texts have no ids
    but the end id; rows with equal ids stay apart; other columns are ignored.
    """
    content = _read(model_file)
    source = documents.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content)
        end = [model.eos_id()] if add_eos else []
        for rows, texts in text_slices(batches, "text"):
            codes, offsets, words = marked_words(texts)
            pieces = segment(model, words)
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
            flat = np.fromiter((i for x in pieces for i in x), np.int32, int(lengths.sum()))
            starts = np.cumsum(lengths) - lengths
            empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            ids, decoded = [], []
            for k in range(len(texts)):
                own = codes[offsets[k]:offsets[k + 1]]
                one = [] if empty[k] else flat[gather_runs(starts[own], lengths[own])].tolist()
                ids.append(np.array(one + end, np.int32))
                decoded.append(model.decode(one + end))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                names=["id", "ids", "decoded"])

    out = source.mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_column)


def count_tokens(documents: DataFrame, model_file: str, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokens of whole texts, without end id: the id column, ``n_bytes`` and ``n_tokens``.

    The pieces of each distinct word are counted once; a document's total is
    the sum of these counts over its words, so no ids are built.  Null and
    empty texts have 0 bytes and 0 tokens.
    """
    content = _read(model_file)
    source = documents.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content)
        for rows, texts in text_slices(batches, "text"):
            codes, offsets, words = marked_words(texts)
            counts = np.fromiter(map(len, segment(model, words)), np.int64, len(words))
            size = pc.cast(pc.binary_length(texts), pa.int64())
            totals = np.where(size.to_numpy(zero_copy_only=False) == 0, 0, segment_sums(counts[codes], offsets))
            yield pa.RecordBatch.from_arrays([rows.column(0), size, pa.array(totals)],
                                             names=["id", "n_bytes", "n_tokens"])

    out = source.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return out.withColumnRenamed("id", id_column)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
