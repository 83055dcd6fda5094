"""Exact top-k vector search with one KD-tree per shard (``kd_tree``).

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Queries are
partitioned into blocks in the same way. Trees and blocks are files in shared storage; each task memory-maps one
block and a few trees, so neither side is broadcast or shuffled more than once per wave.

Shards are searched in waves that grow by a factor of 8. Each query's current kth match is carried between trees
within a task and between waves across tasks. It is the threshold for pruning bounding boxes, and tasks emit only
better matches, so a query produces about 7 * k candidates per wave rather than k per shard. Pruning works well on
low-dimensional or tightly clustered data; otherwise the search is still exact but scans most leaves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from settlemill.functions.sql import with_columns
from settlemill.llm.columns import column
from settlemill.llm.files import map_arrays, write_arrays
from settlemill.llm.kd_tree import METRICS, TopKSearch, build_tree
from settlemill.storage import Scratch, materialize, create_empty_folder

_WAVE_GROWTH = 8
_TREES_PER_TASK = 4
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class _SearchConfig:
    """Search parameters shared by all tasks."""

    folder: str
    dimensions: int
    largest: float
    is_integral: bool
    metric: str
    k: int

    @property
    def arithmetic(self) -> type:
        """The float dtype used for scoring, chosen to keep integer scores exact."""
        needs_extended_precision = (
            self.is_integral and self.dimensions * (2 * self.largest) ** 2 >= 2**53
        )
        return np.longdouble if needs_extended_precision else np.float64

    def matrix(self, table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Deduplicate by id and return the remaining rows with their vectors as a zero-padded matrix."""
        table = table.filter(table["id"].is_valid()).sort_by(
            [("id", "ascending"), ("variant", "ascending")]
        )
        table = table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])
        vectors = table["vector"].combine_chunks()
        values = vectors.flatten().to_numpy()
        storage_dtype = (
            np.min_scalar_type(-min(int(self.largest) + 1, 2**63))
            if self.is_integral
            else values.dtype
        )
        matrix = np.zeros((len(table), self.dimensions), storage_dtype)
        matrix[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = values
        return table, matrix


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_size: int = 16_384,
    block_size: int = 512,
    leaf_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, 1-based ``rank``, the matched id and ``score``.

    Both inputs need integer ids and numeric arrays. The score is the inner product, or the negative squared distance
    for ``euclidean``. Integer vectors produce exact scores, clamped to the long range; other vectors produce doubles,
    exact up to rounding. Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id or vector, or a null or non-finite element, are dropped. Shorter vectors are zero-padded.
    Rows are deterministically deduplicated by id. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if metric not in METRICS or k < 1 or leaf_size < 2:
        raise ValueError(
            f"the metric must be one of {METRICS}, k at least 1, and the leaf size at least 2"
        )
    spark = vectors.sparkSession
    element_types = [
        df.select(column(vector_column)).schema[0].dataType.elementType
        for df in (vectors, queries)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    numeric_type = "long" if is_integral else "double"
    schema = f"query_id long, id long, score {numeric_type}"

    with Scratch(spark) as scratch:
        vectors = scratch.keep(
            _filter_valid_vectors(vectors, id_column, vector_column, numeric_type)
        )
        queries = scratch.keep(
            _filter_valid_vectors(queries, id_column, vector_column, numeric_type)
        )
        counts, dimensions, magnitudes = zip(
            _compute_vector_stats(vectors), _compute_vector_stats(queries)
        )
        config = _SearchConfig(
            create_empty_folder(spark, scratch.new_path()),
            max(dimensions),
            max(magnitudes),
            is_integral,
            metric,
            k,
        )
        num_shards = counts[0] // shard_size + 1
        num_blocks = counts[1] // block_size + 1
        sharded_df = with_columns(vectors, shard=f"pmod(xxhash64(id), {num_shards})")
        sharded_df = sharded_df.unionByName(
            spark.range(0, num_shards, 1, 1).toDF("shard"), allowMissingColumns=True
        )
        sharded_df.groupBy("shard").applyInArrow(
            lambda table: _write_tree(config, leaf_size, table), "shard long"
        ).count()

        queries = with_columns(queries, block=f"pmod(xxhash64(id), {num_blocks})")
        top_k_df = spark.range(0).selectExpr(
            "id AS query_id", "0 AS rank", "id", f"cast(0 AS {numeric_type}) AS score"
        )
        max_partitions = 64 * spark.sparkContext.defaultParallelism
        for wave in _iter_shard_waves(num_shards):
            thresholds_df = top_k_df.filter(f"rank = {k}").selectExpr(
                "query_id AS id", "id AS kth_id", "score AS kth_score"
            )
            query_blocks = queries.join(thresholds_df, "id", "left").groupBy("block")
            files_df = query_blocks.applyInArrow(
                lambda table: _write_block(config, wave.start, table), "file string"
            )
            tasks = with_columns(
                files_df,
                first=f"explode(sequence({wave.start}, {wave.stop - 1}, {_TREES_PER_TASK}))",
            )
            tasks = tasks.repartition(
                min(num_blocks * math.ceil(len(wave) / _TREES_PER_TASK), max_partitions)
            )
            candidates_df = tasks.mapInArrow(
                partial(_search, config, wave.stop), schema
            )
            rank_sql = (
                "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"
            )
            top_k_df = scratch.keep(
                with_columns(
                    candidates_df.unionByName(top_k_df.drop("rank")), rank=rank_sql
                ).filter(f"rank <= {k}")
            )
        return materialize(
            top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    vector = column(vector_column).cast(f"array<{numeric_type}>")
    df = df.select(column(id_column).cast("long").alias("id"), vector.alias("vector"))
    is_finite_sql = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return with_columns(
        df.filter(f"id IS NOT NULL AND {is_finite_sql}"), variant="xxhash64(vector)"
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum absolute element value."""
    magnitude_sql = "greatest(double(array_max(vector)), -double(array_min(vector)))"
    return df.selectExpr(
        "count(*)",
        "greatest(max(size(vector)), 1)",
        f"coalesce(max({magnitude_sql}), 0)",
    ).first()


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    start, stop = 0, 1
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * _WAVE_GROWTH


def _write_tree(space: _SearchConfig, leaf_size: int, shard: pa.Table) -> pa.Table:
    table, points = space.matrix(shard)
    write_arrays(
        f"{space.folder}/tree-{shard['shard'][0]}",
        build_tree(table["id"].to_numpy(), points, leaf_size),
    )
    return shard.select(["shard"])[:1]


def _write_block(space: _SearchConfig, wave_start: int, block: pa.Table) -> pa.Table:
    table, points = space.matrix(block)
    path = f"{space.folder}/queries-{wave_start}-{block['block'][0]}"
    arrays = {
        name: table[name].fill_null(0).to_numpy()
        for name in ("id", "kth_id", "kth_score")
    }
    has_k = table["kth_id"].is_valid().to_numpy().view(np.uint8)
    write_arrays(path, arrays | {"has_k": has_k, "points": points.ravel()})
    return pa.table({"file": [path]})


def _search(
    space: _SearchConfig, last_shard: int, tasks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task in chain.from_iterable(batch.to_pylist() for batch in tasks):
        block = map_arrays(task["file"])
        queries = block["points"].reshape(-1, space.dimensions).astype(space.arithmetic)
        kth_scores = np.where(
            block["has_k"], block["kth_score"].astype(space.arithmetic), -np.inf
        )
        search = TopKSearch(
            block["id"], queries, (kth_scores, block["kth_id"]), space.k, space.metric
        )
        for shard in range(
            task["first"], min(task["first"] + _TREES_PER_TASK, last_shard)
        ):
            search.visit(map_arrays(f"{space.folder}/tree-{shard}"))

        is_placeholder = (search.scores == kth_scores[:, None]) & (
            search.ids == block["kth_id"][:, None]
        )
        query_indices, match_indices = np.nonzero(
            (search.scores > -np.inf) & ~is_placeholder
        )
        scores = search.scores[query_indices, match_indices]
        scores = (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if space.is_integral
            else scores
        )
        yield pa.record_batch(
            {
                "query_id": block["id"][query_indices],
                "id": search.ids[query_indices, match_indices],
                "score": scores,
            }
        )
