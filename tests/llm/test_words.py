"""Tests for word splitting and text chunking. The invalid UTF-8 input is synthetic."""

import pyarrow as pa

from settlemill.llm.words import (
    split_words,
    iter_text_chunks,
    sanitize_utf8,
    word_count,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of


def test_word_splitting_is_consistent_between_spark_and_arrow(spark):
    texts = [*EDGE_CASE_TEXTS, "x".join(map(chr, range(0x3100)))]
    words, offsets = split_words(
        pa.array(["left out", *(text or "" for text in texts)])[1:]
    )
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [words_of(text) for text in texts]
    counts_df = documents(spark, texts).select("doc_id", word_count("text"))
    assert sorted(counts_df.collect()) == list(enumerate(map(len, actual)))


def test_chunks_span_batches_without_splitting_texts():
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["ab", ""], ["cd", "e" * 50, "f"], ["g"])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in iter_text_chunks(batches, 6)]
    assert chunks == [["ab", "", "cd"], ["e" * 50], ["f", "g"]]


def test_replaces_invalid_utf8_bytes():
    texts = pa.array([b"caf\xe9 ok", "caf\u00e9".encode()]).view(pa.string())
    assert sanitize_utf8(texts).to_pylist() == ["caf\ufffd ok", "caf\u00e9"]
