"""Word counting and vocabulary lookup for token blocks (``ngram_blocks``).

The vocabulary grows with the corpus, so lookups use a shuffle keyed on each word's hash ``bucket``. The overhead
of one row per word would far exceed the payload, so each block's words are packed into one row per bucket.
Frequent words do not cause skew, since each block emits a word only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from settlemill.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    run_start_mask,
    hash_rows,
    sizes_to_offsets,
    owners,
    iter_single_row_batches,
    argsort_rows,
)
from settlemill.llm.varint import decode_runs, encode_runs
from settlemill.llm.words import iter_text_chunks

_WORDS_PER_BUCKET = 400_000
_VOCABULARY_CHUNK_BYTES = 4 << 20
_WORD_BATCH_SCHEMA = (
    "bucket int, size long, words binary, word_sizes binary, numbers binary"
)


def bucket_count(words: int) -> int:
    """Return the number of buckets needed for ``words`` words so that each bucket fits in one task."""
    return words // _WORDS_PER_BUCKET + 1


def word_counts(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Return each ``word`` with a positive total ``count`` across blocks, including the boundary token."""

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            yield pa.record_batch(
                _partition_words(
                    _extract_words(block), num_buckets, decode_runs(block["counts"])
                )
            )

    def sum_counts(word_batches: pa.Table) -> pa.Table:
        words = _extract_words(word_batches).dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), decode_runs(word_batches["numbers"])
        ).astype(np.int64)
        return pa.table({"word": words.dictionary, "count": counts}).filter(counts > 0)

    partial_counts = blocks.select("words", "word_sizes", "counts").mapInArrow(
        partition_counts, _WORD_BATCH_SCHEMA
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "word binary, count long"
    )
    return total_counts.selectExpr("string(word) AS word", "count")


def partition_vocabulary(vocabulary: DataFrame, num_buckets: int) -> DataFrame:
    """Pack a table of ``word`` and ``word_id`` into the hash buckets that ``encode_blocks`` expects."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _VOCABULARY_CHUNK_BYTES):
            yield pa.record_batch(
                _partition_words(
                    chunk["text"], num_buckets, chunk["word_id"].to_numpy()
                )
            )

    return vocabulary.selectExpr("word AS text", "word_id").mapInArrow(
        partition_batches, _WORD_BATCH_SCHEMA
    )


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, num_buckets: int
) -> DataFrame:
    """Replace each word in ``blocks`` with its ``word_id``, or 0 if it is out of vocabulary.

    ``vocabulary`` is the output of ``partition_vocabulary``.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            words = _extract_words(block)
            requests = _partition_words(
                words, num_buckets, np.arange(len(words), dtype=np.int32)
            )
            yield pa.record_batch(
                requests
                | {"asker": np.full(len(requests["bucket"]), block["block"][0].as_py())}
            )

    def lookup_word_ids(requests: pa.Table, vocab_bucket: pa.Table) -> pa.Table:
        indices = (
            pc.index_in(_extract_words(requests), _extract_words(vocab_bucket))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = encode_runs(
            np.append(decode_runs(vocab_bucket["numbers"]), 0)[indices],
            sizes_to_offsets(requests["size"].to_numpy()),
        )
        return pa.table(
            {
                "asker": requests["asker"],
                "places": requests["numbers"],
                "word_id": word_ids,
            }
        )

    def append_word_ids(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        word_ids = np.empty(block["distinct_words"][0].as_py(), np.int64)
        word_ids[decode_runs(lookup_results["places"], np.int32)] = decode_runs(
            lookup_results["word_id"]
        )
        return block.append_column(
            "word_id", encode_runs(word_ids, sizes_to_offsets([len(word_ids)]))
        )

    lookup_results = (
        blocks.select("block", "words", "word_sizes")
        .mapInArrow(build_requests, f"{_WORD_BATCH_SCHEMA}, asker long")
        .groupBy("bucket")
        .cogroup(vocabulary.groupBy("bucket"))
        .applyInArrow(lookup_word_ids, "asker long, places binary, word_id binary")
    )
    streams = blocks.drop("words", "word_sizes", "counts")
    schema = ", ".join([*map(" ".join, streams.dtypes), "word_id binary"])
    return (
        streams.groupBy("block")
        .cogroup(lookup_results.groupBy("asker"))
        .applyInArrow(append_word_ids, schema)
    )


def _partition_words(
    words: pa.Array, num_buckets: int, numbers: np.ndarray
) -> dict[str, pa.Array]:
    """Hash-partition words into one row per ``bucket``: the word count (``size``), bytes and one number per word."""
    bucket_ids = _hash_words(words) % np.uint64(num_buckets)
    order = argsort_rows([bucket_ids])
    bucket_ids = bucket_ids.take(order).astype(np.int32)
    bucket_offsets = np.append(
        np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
    )
    data, word_offsets = to_bytes_and_offsets(words.take(order))
    return {
        "bucket": pa.array(bucket_ids[bucket_offsets[:-1]]),
        "size": pa.array(np.diff(bucket_offsets)),
        "words": to_binary_array(data, word_offsets[bucket_offsets]),
        "word_sizes": encode_runs(np.diff(word_offsets), bucket_offsets),
        "numbers": encode_runs(numbers.take(order), bucket_offsets),
    }


def _extract_words(rows: pa.Table | pa.RecordBatch) -> pa.Array:
    """Unpack the words of blocks or word batches into a binary array."""
    return to_binary_array(
        to_bytes_and_offsets(rows["words"])[0],
        sizes_to_offsets(decode_runs(rows["word_sizes"], np.int32)),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word in 8-byte chunks, mixing in each chunk's offset within the word."""
    data, word_offsets = to_bytes_and_offsets(words)
    sizes = np.diff(word_offsets)
    chunk_offsets = sizes_to_offsets((sizes >> 3) + 1)
    word_indices = owners(chunk_offsets)
    byte_offsets = 8 * (np.arange(len(word_indices)) - chunk_offsets[word_indices])
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    excess_bits = (64 - 8 * np.minimum(sizes[word_indices] - byte_offsets, 8)).view(
        np.uint64
    )
    hashes = hash_rows(
        uint64_view[word_offsets[word_indices] + byte_offsets]
        << excess_bits
        >> excess_bits,
        byte_offsets,
    )
    return np.diff(sizes_to_offsets(hashes.view(np.int64))[chunk_offsets]).view(
        np.uint64
    )
