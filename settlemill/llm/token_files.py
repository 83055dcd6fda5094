"""Read and write a tokenized corpus as binary files of patched frame-of-reference blocks (``pfor``).

Documents are range-partitioned and sorted by id. Each task tokenizes its partition and streams it into size-limited
files. The output folder holds those files and a ``manifest`` table, which is written last and lists them in order.
The file layout is

    blocks      the concatenated token ids of all documents
    index       64-bit offsets of the start of each block and the end of the last
    documents   an Arrow stream of each document's ``id`` and ``n_tokens``
    footer      64-bit offsets of the index and documents sections, followed by ``MAGIC``

so any token range can be read by unpacking only the blocks it overlaps.
"""

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from settlemill.llm.arrays import to_binary_array, to_list_array, sizes_to_offsets
from settlemill.llm.columns import column, get_column_type
from settlemill.llm.files import map_file, published
from settlemill.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from settlemill.llm.tokenizing import TextEncoder
from settlemill.llm.words import iter_text_chunks, sanitize_utf8, text_or_empty
from settlemill.storage import create_empty_folder, qualified

MAGIC = b"PFORIDS1"
_FOOTER_FORMAT = "<qq8s"
_CHUNK_BYTES = 12 << 20
_ID_BATCH_SIZE = 2048 * BLOCK_SIZE


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    special_as_text: bool = True,
    percentile: float = 90,
    file_ids: int = 1 << 26,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and write them to ``folder`` in ascending id order.

    ``folder`` must be new or empty. The tokenizer file is read once on the driver and broadcast. With
    ``special_as_text``, special tokens that appear in a text are encoded as ordinary text. Each block is packed at
    the bit width that fits ``percentile`` percent of its token ids. Files roll over at a document boundary shortly
    after reaching ``file_ids`` tokens.

    Returns the manifest: one row per ``file`` with ``first_id``, ``n_docs``, ``n_tokens``, ``n_bytes`` and
    ``start``, the total token count of all preceding files.

    Null text is treated as empty and produces only ``eos_token_id``. Null ids sort first. Rows with duplicate ids
    are all written, ordered by text. Other columns are ignored, and empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    folder = create_empty_folder(spark, folder)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunk in iter_text_chunks(batches, min(_CHUNK_BYTES, file_ids)):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value, special_as_text)
            token_ids, offsets = encoder.encode(sanitize_utf8(chunk["text"]))
            token_counts = np.diff(offsets).astype(np.int64) + 1
            yield pa.record_batch(
                {"id": chunk["id"], "n_tokens": token_counts}
            ), np.insert(token_ids, offsets[1:], eos_token_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = tokenize_batches(batches)
        for file_index, first_chunk in enumerate(chunks):
            file_name = (
                f"part-{TaskContext.get().partitionId():08}-{file_index:06}.pfor"
            )
            documents, file_size = _write_file(
                f"{folder}/{file_name}",
                chain([first_chunk], chunks),
                percentile,
                file_ids,
            )
            totals = {
                "n_docs": [len(documents)],
                "n_tokens": [documents["n_tokens"].to_numpy().sum()],
            }
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_id": documents["id"][:1],
                    **totals,
                    "n_bytes": [file_size],
                }
            )

    texts_df = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = f"file string, first_id {get_column_type(texts_df, 'id')}, n_docs long, n_tokens long, n_bytes long"
    files_df = (
        texts_df.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write_partition, schema)
    )
    files_df.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, id_column: str = "doc_id", as_bytes: bool = False
) -> DataFrame:
    """Read each document's id, ``start`` (its token offset in the corpus), ``n_tokens`` and token ``ids``.

    Token ids are returned as an array, or as little-endian uint32 bytes if ``as_bytes`` is set.
    """
    folder = qualified(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile(f"{folder}/{entry['file']}")
            batch_starts = np.flatnonzero(
                np.diff(file.offsets[:-1] // _ID_BATCH_SIZE, prepend=-1)
            )
            for start, stop in zip(
                batch_starts, [*batch_starts[1:], len(file.doc_ids)]
            ):
                offsets = file.offsets[start : stop + 1]
                token_ids = file.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                batch_offsets = offsets - offsets[0]
                token_ids = (
                    to_binary_array(token_ids.view(np.uint8), 4 * batch_offsets)
                    if as_bytes
                    else to_list_array(token_ids.view("<i4"), batch_offsets)
                )
                token_spans = {
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"id": file.doc_ids[start:stop], **token_spans, "ids": token_ids}
                )

    ids_type = "binary" if as_bytes else "array<int>"
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (manifest_df.selectExpr("sum(n_bytes)").first()[0] or 0) >> 25,
    )
    return (
        manifest_df.select("file", "start")
        .repartition(num_partitions)
        .mapInArrow(
            read_partition,
            f"id {get_column_type(manifest_df, 'first_id')}, start long, n_tokens long, ids {ids_type}",
        )
        .withColumnRenamed("id", id_column)
    )


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` has the tokens ``ids(offsets[i], offsets[i + 1])``."""

    def __init__(self, path: str):
        data = map_file(path)
        footer_offset = len(data) - struct.calcsize(_FOOTER_FORMAT)
        if footer_offset < 0 or data[len(data) - len(MAGIC) :].to_pybytes() != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        index_offset, documents_offset, _ = struct.unpack_from(
            _FOOTER_FORMAT, data, footer_offset
        )
        documents = pa.ipc.open_stream(
            data[documents_offset:footer_offset]
        ).read_next_batch()
        self.doc_ids = documents["id"]
        self.offsets = sizes_to_offsets(documents["n_tokens"].to_numpy())
        self._blocks = np.frombuffer(data[:index_offset], np.uint8)
        self._index = np.frombuffer(data[index_offset:documents_offset], "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this file."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(
                f"no ids from {start} up to {stop} among {self.offsets[-1]}"
            )
        block_offsets = self._index[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        token_ids = unpack_blocks(
            self._blocks[block_offsets[0] : block_offsets[-1]],
            block_offsets[:-1] - block_offsets[0],
        )
        return token_ids[start % BLOCK_SIZE :][: stop - start]


def _write_file(
    path: str,
    chunks: Iterable[tuple[pa.RecordBatch, np.ndarray]],
    percentile: float,
    file_ids: int,
) -> tuple[pa.RecordBatch, int]:
    """Write chunks until the file is full or the input ends. Return the document metadata and file size in bytes."""
    documents = []
    block_sizes = []
    buffered_ids = np.zeros(0, np.uint32)
    with published(path) as file:

        def write_blocks(token_ids: np.ndarray) -> None:
            for start in range(0, len(token_ids), _ID_BATCH_SIZE):
                data, sizes = pack_blocks(
                    token_ids[start : start + _ID_BATCH_SIZE], percentile
                )
                file.write(data)
                block_sizes.append(sizes)

        for chunk_documents, token_ids in chunks:
            documents.append(chunk_documents)
            file_ids -= len(token_ids)
            token_ids = np.concatenate([buffered_ids, token_ids])
            aligned_length = len(token_ids) - len(token_ids) % BLOCK_SIZE
            write_blocks(token_ids[:aligned_length])
            buffered_ids = token_ids[aligned_length:].copy()
            if file_ids <= 0:
                break
        write_blocks(buffered_ids)

        file.write(bytes(-file.tell() % 8))
        index_offset = file.tell()
        file.write(sizes_to_offsets(np.concatenate(block_sizes)).astype("<i8"))
        documents_offset, documents = file.tell(), pa.concat_batches(documents)
        with pa.ipc.new_stream(file, documents.schema) as writer:
            writer.write_batch(documents)
        file.write(struct.pack(_FOOTER_FORMAT, index_offset, documents_offset, MAGIC))
        return documents, file.tell()
