"""Pack documents into training sequences of several allowed lengths using variable-sized best-fit bin packing.

Only documents that exceed the maximum sequence length are split. Pieces are hash-partitioned into shards of bounded
size, so each shard reflects the corpus length distribution and no source or group of duplicates can cause skew. Each
shard places its pieces longest first into the open sequence with the tightest fit. If none has room, it opens the
length with the lowest cost per usable token. Finally, each sequence is resized to the cheapest length that fits it.
See Friesen and Langston, "Variable Sized Bin Packing" (1986), and Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.llm.columns import column, get_column_type
from settlemill.storage import materialize

# Training cost per sequence, in tokens: fixed overhead, a linear token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

_PIECE_COLUMNS = ("size", "copy", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "capacity")


def pack_best_fit(
    docs: DataFrame,
    size: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    id_column: str = "doc_id",
    shard_pieces: int = 8192,
) -> DataFrame:
    """Build a packing plan for all documents. ``costs`` maps each allowed sequence length to its cost.

    Returns one row per piece: the document's id, ``size`` and ``copy``; the piece's ``start`` in the document and
    its ``length``; its ``sequence_id``, its ``offset`` in that sequence, and the sequence's ``capacity``.

    Rows with the same id and size are all packed, as copies 0, 1, ... Null ids are treated like any other id. A
    document with a null or non-positive size yields one row of length 0 with no sequence. Ties are broken by a hash
    of the piece, so reruns are deterministic. Other columns are ignored, and empty input yields no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length, costs = max(costs), dict(costs)
    sizes = docs.select(
        column(id_column).alias("id"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    sizes = materialize(sizes.groupBy("id", "size").count())
    piece_count = (
        sizes.selectExpr(
            f"sum(count * greatest(1, ceil(size / {max_length})))"
        ).first()[0]
        or 1
    )

    pieces = with_columns(sizes, copy="explode(sequence(0, count - 1))")
    pieces = with_columns(
        pieces, start=f"explode(sequence(0, greatest(size - 1, 0), {max_length}))"
    )
    pieces = with_columns(
        pieces,
        length=f"least(size - start, {max_length})",
        draw="xxhash64(id, size, copy, start)",
    )
    pieces = with_columns(
        pieces, shard=f"pmod(draw, {math.ceil(piece_count / shard_pieces)})"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        lengths = shard["length"].to_numpy()
        placements = np.zeros((3, len(shard)), np.int64)
        placements[:, lengths > 0] = best_fit(lengths[lengths > 0].tolist(), costs)
        placements[0] += shard["shard"][0].as_py() << 32
        placement_arrays = {
            name: pa.array(values, mask=lengths == 0)
            for name, values in zip(_PLACEMENT_COLUMNS, placements)
        }
        return pa.table(
            {name: shard[name] for name in ("id", *_PIECE_COLUMNS)} | placement_arrays
        )

    schema = ", ".join(
        [
            f"id {get_column_type(docs, id_column)}",
            *(f"{name} long" for name in _PIECE_COLUMNS + _PLACEMENT_COLUMNS),
        ]
    )
    return (
        pieces.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .withColumnRenamed("id", id_column)
    )


def fill_sequences(
    plan: DataFrame, docs: DataFrame, tokens: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Assemble sequences from a ``plan`` that ``pack_best_fit`` built from the sizes of the ``tokens`` arrays.

    Returns one row per sequence: its ``sequence_id`` and ``capacity``, its unpadded ``tokens``, and its ordered
    ``pieces``, each with ``offset``, ``length``, and the document's ``id``, ``copy`` and ``start``. Tokens are
    shuffled twice, and no aggregation group is larger than one sequence.

    Rows with the same id and size get copy numbers in token hash order, and null ids are treated like any other id.
    Null and empty arrays are skipped. Other columns are ignored, and empty input yields no rows.
    """
    doc_tokens = docs.select(column(id_column).alias("id"), tokens.alias("tokens"))
    doc_tokens = doc_tokens.selectExpr(
        "struct(id, size(tokens) AS size, xxhash64(tokens) AS digest) AS key", "tokens"
    )
    copies = with_columns(
        doc_tokens.select("key"),
        number="row_number() OVER (PARTITION BY key.id, key.size ORDER BY key.digest)",
    )
    pieces = plan.select(
        column(id_column).alias("id"), *_PIECE_COLUMNS, *_PLACEMENT_COLUMNS
    ).filter("length > 0")
    pieces = pieces.join(
        copies, F.expr("id <=> key.id AND size = key.size AND copy = number - 1")
    )
    part_expr = "struct(struct(offset, length, id, copy, start) AS piece, slice(tokens, int(start) + 1, int(length)) AS own)"
    return (
        pieces.join(doc_tokens.dropDuplicates(["key"]), "key")
        .groupBy("sequence_id", "capacity")
        .agg(*to_aliased_columns(parts=f"sort_array(collect_list({part_expr}))"))
        .select(
            "sequence_id",
            "capacity",
            *to_aliased_columns(tokens="flatten(parts.own)", pieces="parts.piece"),
        )
    )


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order. Return each piece's bin id, its offset, and the bin's final capacity."""
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = min(
                (c for c in costs if c >= length),
                key=lambda c: (costs[c] / min(c, remaining_tokens), c),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min((c for c in costs if c >= load), key=lambda c: (costs[c], c))
        for load in bin_loads
    ]
    return bin_ids, offsets, [capacities[bin_id] for bin_id in bin_ids]
