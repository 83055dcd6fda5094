"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Charikar, 2002; Manku et al., 2007).

If two fingerprints differ in at most k bits and the bits are split into k + 1 blocks, at least one block matches
exactly. Fingerprints are therefore deduplicated and bucketed by each block's value, and Hamming distance is only
verified within a bucket.

A large corpus or a heavily duplicated text can produce oversized buckets. These are neither truncated nor
collected: the bits that still vary within the bucket are recursively split into k + 1 blocks, which preserves the
guarantee, until every bucket is within the size limit. Each bucket then emits a spanning forest of its
near-duplicate pairs instead of every pair.

The size limit is in the tens of thousands because splitting is expensive. Shuffling a row costs as much as a
thousand comparisons, and each split replicates a row k + 1 times, while near-duplicates share most of their bits
and tend to stay in the same bucket.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.llm.arrays import to_bytes_and_offsets, sizes_to_offsets, owners
from settlemill.llm.columns import (
    wrap_input_columns,
    column,
    deterministic_uniform,
    get_column_type,
    unwrap_input_columns,
)
from settlemill.llm.skew import KeySalter
from settlemill.llm.words import split_words, iter_text_chunks, text_or_empty
from settlemill.operators.components import find_component_roots
from settlemill.storage import Scratch, materialize

HASH_SEED = 42
BUCKET_SIZE = 32_768
_CHUNK_BYTES = 1 << 20
_COMPARISON_BATCH_SIZE = 1 << 18


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a 64-bit long) and ``component_id``, the minimum id in its component.

    Documents are connected, directly or transitively, by fingerprints within Hamming distance ``max_distance``.
    ``bucket_size`` limits how many fingerprints are compared pairwise; it does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with
    a null id adds no edges and takes the component of an identical fingerprint, or null if there is none. Other
    columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 15 bits"
        )
    fingerprint = simhash(text_or_empty(text_column), shingle_words)
    with Scratch(docs.sparkSession) as scratch:
        hashed_df = scratch.keep(
            docs.select(column(id_column).alias("id"), fingerprint.alias("fingerprint"))
        )
        distinct_df = scratch.keep(
            hashed_df.groupBy("fingerprint").agg(
                *to_aliased_columns(node="min(id)", rows="count(*)")
            )
        )
        nodes_df = distinct_df.filter("node IS NOT NULL")
        roots_df = find_component_roots(
            find_near_duplicate_edges(nodes_df, max_distance, bucket_size, scratch)
        )
        components_df = scratch.keep(
            with_columns(
                distinct_df.join(roots_df, "node", "left"),
                component_id="coalesce(root, node)",
            )
        )
        labelled_df = KeySalter(components_df, "fingerprint").attach(
            hashed_df, deterministic_uniform(0, "id")
        )
        return materialize(
            labelled_df.select(
                F.col("id").alias(id_column), "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate component, preserving all columns.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts first is kept.
    """
    components_df = simhash_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_ids_df = components_df.filter(
        column(id_column) == F.col("component_id")
    ).selectExpr("component_id AS id")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text_column])
    )
    canonical_df = wrap_input_columns(docs, id=column(id_column)).join(
        canonical_ids_df, "id", "left_semi"
    )
    return unwrap_input_columns(
        canonical_df.withColumn("place", row_number).filter("place = 1")
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text. A bit is set if over half of the shingles' XXH64 hashes have it set.

    A shingle is ``shingle_words`` consecutive words (all words for shorter texts), joined by spaces and
    ASCII-lowercased. Every occurrence of a shingle is counted.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0, np.int64),
                    *(_compute_fingerprints(c["text"], shingle_words) for c in chunks),
                ]
            )
        )

    return fingerprint(text)


def find_near_duplicate_edges(
    nodes_df: DataFrame, max_distance: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return (``node``, ``lesser``) edges with the same connected components as the full near-duplicate graph."""
    return _verify_candidates(
        assign_buckets(nodes_df, max_distance, bucket_size, scratch), max_distance
    )


def assign_buckets(
    nodes_df: DataFrame, max_distance: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``node`` and ``fingerprint`` to size-limited buckets so near-duplicate pairs share a ``bucket``.

    Fingerprints must be distinct. A bucket with more than 2 ** max_distance of them then has at least one varying
    bit per block, so each split reduces the number of varying bits and the loop terminates.
    """
    num_blocks = max_distance + 1
    max_bucket_size = max(bucket_size, 2**max_distance)
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    oversized_df = with_columns(nodes_df, bucket="0L").withColumn(
        "masks", F.lit(masks.view(np.int64))
    )
    completed_dfs = []
    salt_fraction = deterministic_uniform(0, "fingerprint")
    while True:
        members_df = oversized_df.selectExpr(
            "node", "fingerprint", "bucket", "explode(masks) AS mask"
        )
        members_df = members_df.selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
            "node",
            "fingerprint",
        )
        to_split_df = scratch.keep(
            members_df.groupBy("bucket")
            .agg(*to_aliased_columns(rows="count(*)"))
            .filter(f"rows > {max_bucket_size}")
        )
        if to_split_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, members_df)
        members_df = scratch.keep(
            KeySalter(with_columns(to_split_df, is_crowded="true"), "bucket").attach(
                members_df, salt_fraction
            )
        )
        completed_dfs.append(members_df.filter("is_crowded IS NULL").drop("is_crowded"))
        oversized_df = members_df.filter("is_crowded")
        oversized_df = KeySalter(
            scratch.keep(_balanced_block_masks(oversized_df, num_blocks)), "bucket"
        ).attach(oversized_df, salt_fraction)


def _balanced_block_masks(members_df: DataFrame, num_blocks: int) -> DataFrame:
    """Return each ``bucket`` with its ``rows`` count and block ``masks`` of roughly equal selectivity.

    Near-duplicates differ often in a few bits and rarely in the rest. A block of only low-variance bits would
    barely split the bucket, so bits are assigned to blocks round-robin, in descending order of minority count.
    """
    bit_sums_sql = ", ".join(
        f"sum(bit_get(fingerprint, {position}))" for position in range(64)
    )
    counts_df = members_df.groupBy("bucket").agg(
        *to_aliased_columns(rows="count(*)", ones=f"array({bit_sums_sql})")
    )
    bit_stats_sql = "transform(ones, (n, place) -> struct(least(n, rows - n) AS minority, shiftleft(1L, place) AS bit))"
    ranked_bits_sql = (
        f"sort_array(filter({bit_stats_sql}, one -> one.minority > 0), false).bit"
    )
    block_bits_sql = (
        f"filter({ranked_bits_sql}, (bit, turn) -> turn % {num_blocks} = block)"
    )
    masks_sql = f"transform(sequence(0, {num_blocks - 1}), block -> aggregate({block_bits_sql}, 0L, (mask, bit) -> mask | bit))"
    return counts_df.select("bucket", "rows", *to_aliased_columns(masks=masks_sql))


def _verify_candidates(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Check Hamming distances within each bucket and link each node to the minimum node of its local component."""

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            roots = np.arange(len(batch))
            bucket_starts = np.unique(batch["bucket"].to_numpy(), return_index=True)[1]
            for start, stop in pairwise([*bucket_starts.tolist(), len(batch)]):
                if stop - start > 1:
                    roots[start:stop] = start + _bucket_roots(
                        fingerprints[start:stop], max_distance
                    )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(non_roots),
                    "lesser": batch["node"].take(roots[non_roots]),
                }
            )

    sorted_df = members_df.repartition("bucket").sortWithinPartitions("bucket", "node")
    id_type = get_column_type(members_df, "node")
    return sorted_df.mapInArrow(
        build_spanning_forest, f"node {id_type}, lesser {id_type}"
    ).filter("node != lesser")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``bucket`` so that no bucket spans multiple batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield batch[:last_bucket_start]
        carryover = [batch[last_bucket_start:]]
    yield from carryover


def _bucket_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the minimum index in each fingerprint's connected component.

    Each batch of fingerprints is compared with itself and all earlier ones. Every pass unions one match per
    fingerprint and discards matches within the same component, so dense buckets add little cost.
    """
    roots = np.arange(len(fingerprints), dtype=np.int32)
    batch_size = _COMPARISON_BATCH_SIZE // len(fingerprints) + 1
    for start in range(0, len(fingerprints), batch_size):
        stop = min(start + batch_size, len(fingerprints))
        indices = np.arange(start, stop)
        prefix_roots = roots[:stop]
        is_match = (
            np.bitwise_count(fingerprints[start:stop, None] ^ fingerprints[:stop])
            <= max_distance
        )
        is_match[indices - start, indices] = False
        while (has_match := is_match.any(axis=1)).any():
            indices = indices[has_match]
            is_match = is_match[has_match]
            _union_components(prefix_roots, indices, is_match.argmax(axis=1))
            is_match &= prefix_roots[indices, None] != prefix_roots
    return roots


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each index pair in place. On entry and exit, ``roots`` maps every index to its component's minimum."""
    while (roots[left] != roots[right]).any():
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots != (grandparents := roots.take(roots))).any():
            roots[:] = grandparents


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. Appending a space to every word makes each shingle a slice of one buffer."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, byte_offsets = to_bytes_and_offsets(words)
    buffer = np.insert(word_bytes, byte_offsets[1:], ord(" ")).tobytes()
    byte_offsets = byte_offsets + np.arange(len(byte_offsets))

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    text_indices = owners(shingle_offsets)
    shingle_starts = (
        np.arange(shingle_offsets[-1]) + (word_offsets - shingle_offsets)[text_indices]
    )
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, word_offsets[1:][text_indices]
    )
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_stops] - 1),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[start:stop], HASH_SEED) for start, stop in spans),
        np.uint64,
        len(shingle_starts),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_indices = np.flatnonzero(shingle_counts)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            hashes >> bit & np.uint64(1), shingle_offsets[nonempty_indices]
        )
        fingerprints[nonempty_indices] |= (
            2 * bit_counts > shingle_counts[nonempty_indices]
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
