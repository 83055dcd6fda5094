"""Encode texts as blocks of word ids and build the messages that route their n-grams to model shards.

A block is a single row holding many complete texts as one token stream, with a boundary token before the first text
and after each text. The boundary means "start" as a context and "end" as a prediction. Blocks provide map-side
pre-aggregation: every word, and nearly every n-gram, is emitted once per block regardless of its frequency.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from settlemill.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    run_start_mask,
    to_list_array,
    hash_rows,
    sizes_to_offsets,
    argsort_rows,
)
from settlemill.llm.columns import get_column_type
from settlemill.llm.varint import decode_runs, encode_runs
from settlemill.llm.words import split_words, iter_text_chunks, text_or_empty

# Prime, so block ids stay evenly distributed under a modulo even when partitions have few blocks.
_BLOCKS_PER_PARTITION = 1_000_003
_CACHE_CHUNK_ROWS = 1 << 15


def build_token_blocks(
    docs: DataFrame,
    doc_id: Column,
    text_column: str,
    held_out: Column,
    block_bytes: int,
) -> DataFrame:
    """Tokenize ASCII-lowercased texts into one row per ``block``, with their ``ids`` and ``lengths`` in tokens.

    ``words`` concatenates the bytes of the block's ``distinct_words``, described by ``word_sizes`` and ``counts``.
    The first entry is the boundary token, an empty word. ``tokens`` are indices into this dictionary. ``held_out``
    texts are sorted last, and only the ``train_tokens`` preceding them contribute to ``counts``.
    """
    texts = docs.select(
        doc_id.alias("id"),
        text_or_empty(text_column).alias("text"),
        held_out.alias("held_out"),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
        for block_id, chunk in enumerate(
            iter_text_chunks(batches, block_bytes), first_block_id
        ):
            chunk = chunk.sort_by("held_out")
            words, offsets = split_words(pc.ascii_lower(chunk["text"]))
            words = words.dictionary_encode()
            tokens = np.insert(words.indices.to_numpy() + 1, offsets, 0)
            word_bytes, word_offsets = to_bytes_and_offsets(words.dictionary)
            list_columns = {"ids": chunk["id"], "lengths": np.diff(offsets) + 1}
            train_tokens = list_columns["lengths"][
                : chunk["held_out"].false_count
            ].sum()
            counts = np.bincount(
                tokens[1 : train_tokens + 1], minlength=len(word_offsets)
            )
            varint_columns = {
                "word_sizes": np.diff(word_offsets, prepend=0),
                "counts": counts,
                "tokens": tokens,
            }
            row = {
                name: to_list_array(values, sizes_to_offsets([len(values)]))
                for name, values in list_columns.items()
            }
            row["words"] = to_binary_array(
                word_bytes, sizes_to_offsets([len(word_bytes)])
            )
            row |= {
                name: encode_runs(values, sizes_to_offsets([len(values)]))
                for name, values in varint_columns.items()
            }
            header = {
                "block": [block_id],
                "distinct_words": [len(word_offsets)],
                "train_tokens": [train_tokens],
            }
            yield pa.record_batch(header | row)

    return texts.mapInArrow(
        tokenize_partition,
        f"block long, distinct_words long, train_tokens long, ids array<{get_column_type(texts, 'id')}>, "
        "lengths array<long>, words binary, word_sizes binary, counts binary, tokens binary",
    )


class BlockNgrams:
    """The ``words`` and ``shards`` of the n-grams starting at each token but the last, for a block with word ids."""

    def __init__(
        self,
        block: pa.Table | pa.RecordBatch,
        order: int,
        num_shards: int,
        id_type: type,
    ):
        self.tokens = decode_runs(block["tokens"], np.int32).astype(np.intp)
        self.word_ids = decode_runs(block["word_id"], id_type)
        self.words = _ngram_windows(
            self.word_ids.take(self.tokens),
            block["lengths"][0].values.to_numpy(),
            order,
        )
        self.shards = hash_to_shards(self.words[:2], num_shards)


class ShardedNgrams:
    """N-grams sorted by shard. ``order`` is the sort permutation; ``is_new`` marks the start of each run of duplicates.

    Within a shard, n-grams are ordered by a hash short enough for a single-pass sort. On a rare hash collision they
    may interleave and be emitted more than once, but distinct n-grams are never merged.
    """

    def __init__(self, shard_ids: np.ndarray, ngrams: Sequence[np.ndarray]):
        hashes = np.zeros(len(shard_ids), np.uint32)
        for words in ngrams:
            hashes ^= words.astype(np.uint32)
            hashes *= np.uint32(0x9E3779B1)
        hashes >>= min(
            max(
                int(shard_ids.max(initial=0)).bit_length()
                + len(shard_ids).bit_length()
                - 32,
                0,
            ),
            16,
        )
        self.order = argsort_rows([shard_ids, hashes])
        self._shards, self._ngrams = shard_ids, [
            words.take(self.order) for words in ngrams
        ]
        self.is_new = run_start_mask(*self._ngrams)

    def messages(self, counted: bool = False) -> dict[str, pa.Array]:
        """Build ``messages`` for the deduplicated n-grams, including their ``counts`` if ``counted`` is set."""
        run_starts = np.flatnonzero(self.is_new)
        extra_columns = (
            {"counts": np.diff(run_starts, append=len(self.order)).astype(np.int32)}
            if counted
            else {}
        )
        shard_sizes = np.diff(
            np.searchsorted(run_starts, sizes_to_offsets(np.bincount(self._shards)))
        )
        shard_ids = np.repeat(np.arange(len(shard_sizes), dtype=np.int32), shard_sizes)
        return messages(
            shard_ids,
            [words.take(run_starts) for words in self._ngrams],
            **extra_columns,
        )


def hash_to_shards(words: Sequence[np.ndarray], num_shards: int) -> np.ndarray:
    """Hash each row of word ids to a shard id."""
    shard_ids = np.empty(len(words[0]), np.int32)
    for start in range(0, len(shard_ids), _CACHE_CHUNK_ROWS):
        hashes = hash_rows(
            *(values[start : start + _CACHE_CHUNK_ROWS] for values in words)
        ).astype(np.uint32)
        shard_ids[start : start + _CACHE_CHUNK_ROWS] = (
            hashes - hashes // num_shards * num_shards
        )
    return shard_ids


def messages(
    shard_ids: np.ndarray, ngrams: Sequence[np.ndarray], **extra_columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build one message per shard, with its ``size`` in n-grams and encoded columns. ``shard_ids`` must be sorted."""
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    columns = dict(zip(word_columns(len(ngrams)), ngrams)) | extra_columns
    headers = {
        "shard": pa.array(shard_ids[offsets[:-1]]),
        "size": pa.array(np.diff(offsets)),
    }
    return headers | {
        name: encode_runs(values, offsets) for name, values in columns.items()
    }


def build_word_messages(
    word_ids: np.ndarray, num_shards: int, **extra_columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build unigram ``messages``. Each id is routed to shard ``id % num_shards`` and sent as ``id // num_shards``."""
    local_ids, shard_ids = np.divmod(word_ids, num_shards)
    sort_order = argsort_rows([shard_ids])
    extra_columns = {name: values[sort_order] for name, values in extra_columns.items()}
    return messages(
        shard_ids[sort_order].astype(np.int32), [local_ids[sort_order]], **extra_columns
    )


def message_schema(order: int, *extra_columns: str) -> str:
    """Return the DDL schema of ``messages``."""
    return ", ".join(
        [
            "shard int",
            "size long",
            *(f"{name} binary" for name in [*word_columns(order), *extra_columns]),
        ]
    )


def word_columns(order: int) -> list[str]:
    """Return the message column name for each word position of an n-gram."""
    return [f"word{k}" for k in range(order)]


def _ngram_windows(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the columns of the n-grams starting at each token but the last, zero-padded past the end of each text."""
    columns = [tokens[:-1], tokens[1:]]
    starts = sizes_to_offsets(lengths)[1:]
    while len(columns) < order:
        columns.append(np.roll(columns[-1], -1))
        columns[-1][starts - 1] = 0
    return columns
