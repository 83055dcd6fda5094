"""Helpers for starting checkpointed streaming queries and replaying tables through them."""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlemill.settings import overridden
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_table_stream

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def get_small_state_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings for state much smaller than its input: few partitions, since each writes files every batch."""
    return {
        _SHUFFLE_PARTITIONS_SETTING: max(
            2, math.isqrt(spark.sparkContext.defaultParallelism)
        )
    }


def get_large_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings for unbounded state: a RocksDB state store on executor disks, with changelog checkpointing.

    Uses one partition per core unless the session sets a count. The count is fixed when the query first starts.
    """
    return {
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism,
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }


def start(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, since the last batch may be retried.

    A query copies the session config at startup, so ``settings`` apply to this query only.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with overridden(stream_df.sparkSession, settings or {}):
        return writer.start(checkpointLocation=checkpoint_dir)


def replay_increments(
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    batches: Iterable[DataFrame],
    table_name: str,
    warehouse: Warehouse,
) -> None:
    """Write each batch to the query's input folder in turn, and run the query until it has caught up.

    Batches already written by an earlier replay into this warehouse are not written again.
    """
    spark = warehouse.spark
    input_dir = f"{warehouse.root}/inbox/{table_name}"
    for index, batch_df in enumerate(batches):
        Table(spark, f"{input_dir}/{index}").seed(batch_df)
        start_query(
            read_table_stream(spark, input_dir, table_name), warehouse
        ).awaitTermination()
