"""Encoding, decoding and counts must equal the sentencepiece library on every text."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from zonelytics.llm.pieces import count_tokens, encode_and_decode


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def odd_texts():
    """Texts made up for the test: spaces in every place, markers, control characters, long words."""
    rng = random.Random(3)
    parts = [" ", "  ", "   ", "▁", "\n", "\t", "a", "the", "word", "é", "中文", "</s>", "<0x0A>",
             "<unk>", "\u0000", "\U0001f600", "...", "1234", " ", "　", "é", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(600)]
    return [None, "", " ", "  ", "a ", " a", "a  ", "x" * 30_000, "word " * 20_000] + texts + texts[:20]


def test_equals_the_library(spark, model_file):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    model = SentencePieceProcessor(model_file=model_file)
    found = {r.doc_id: r for r in encode_and_decode(docs, model_file).collect()}
    counts = {r.doc_id: r for r in count_tokens(docs, model_file).collect()}
    assert len(found) == len(counts) == len(texts)
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_eos=True)
        assert found[i].ids == ids, repr(text)
        assert found[i].decoded == model.decode(ids), repr(text)
        assert (counts[i].n_tokens, counts[i].n_bytes) == (len(ids) - 1, len((text or "").encode())), repr(text)


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_and_decode(docs, model_file).count() == count_tokens(docs, model_file).count() == 0
