"""Streaming queries that monitor loads for missing control files and bursts of failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlemill import replay
from settlemill.functions.dates import epoch_micros, format_year_month
from settlemill.functions.names import (
    control_file_stem,
    expected_control_stem,
    is_feed_name,
)
from settlemill.functions.sql import with_columns, timestamp_literal, to_aliased_columns
from settlemill.operators.steps import HAS_FAILED, parse_error_text
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import CONTROL_FOLDER, FEED_FOLDER
from settlemill.sources.schemas import TABLE_SCHEMAS, columns_of_type
from settlemill.sources.tables import read_table
from settlemill.storage import Scratch
from settlemill.streaming.runner import (
    replay_increments,
    get_small_state_settings,
    start,
)

# How long before or after its feed file a control file may arrive.
CONTROL_TIMEOUT = "12 hours"

# Maximum gap between consecutive failures in the same burst.
BURST_GAP = "30 minutes"

_BURST_AGGREGATES = {
    "first_at": "min(first_at)",
    "last_at": "max(last_at)",
    "failures": "sum(failures)",
    "first_id": "min(first_id)",
}
_IS_FEED_FILE = f"folder = '{FEED_FOLDER}' AND {is_feed_name('file_name')}"


def start_control_arrival(
    listing: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one outcome per feed file: ``ready`` with its first control file, or ``timed_out`` if none arrives.

    Event time advances with the latest feed or control file arrival, so timeouts fire even if no control files arrive.
    Arrivals are persisted in a table, and late data is never dropped. A feed file listed late gets a full timeout
    starting from the current event time, since its control file may be listed equally late.
    """
    arrivals_table = _arrivals_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (previous_event_time,) = (
            arrivals_table.read().selectExpr("max(arrived_at)").first()
        )
        wait_start_expr = (
            f"greatest(arrived_at, {timestamp_literal(previous_event_time)})"
            if previous_event_time
            else "arrived_at"
        )
        arrivals_table.append_new(
            with_columns(batch_df, waits_from=wait_start_expr), ["folder", "file_name"]
        )
        (current_event_time,) = (
            arrivals_table.read().selectExpr("max(arrived_at)").first()
        )
        if current_event_time:
            _resolve_pending_files(
                warehouse,
                f"waits_from + INTERVAL {CONTROL_TIMEOUT} < {timestamp_literal(current_event_time)}",
            )

    return start(
        listing,
        "append",
        process_batch,
        warehouse.progress_folder("control_waits"),
        every,
    )


def time_out_pending_files(warehouse: Warehouse) -> None:
    """Time out all pending feed files. Call this only once no more files will arrive."""
    _resolve_pending_files(warehouse, "true")


def stream_control_arrival(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the landing folder listing in arrival order and return the outcome for each feed file."""
    warehouse = Warehouse(spark, output)
    listing_df = read_table(spark, data_dir, "landing_files")
    batches = replay.split_by_range(listing_df, epoch_micros("arrived_at"))
    replay_increments(start_control_arrival, batches, "landing_files", warehouse)
    time_out_pending_files(warehouse)
    return _outcomes_table(warehouse).read()


def start_failure_bursts(
    steps: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of failed steps sessionized into bursts per process, so each incident raises one alert.

    Failures in the same tumbling window of length ``BURST_GAP`` always belong to one burst, so the state is one row
    per process and window regardless of failure count. Bursts are rebuilt from the windows after each micro-batch,
    so a late event can extend a burst or merge two. Only the month partitions that changed are overwritten.
    """
    windowed_df = (
        parse_error_text(steps)
        .filter(HAS_FAILED)
        .select(
            "process_name",
            *to_aliased_columns(
                first_at="started_at", last_at="started_at", failures="1", first_id="id"
            ),
        )
        .groupBy("process_name", F.window("first_at", BURST_GAP))
        .agg(*to_aliased_columns(**_BURST_AGGREGATES))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            _bursts_table(warehouse).replace_changed(
                scratch.keep(_merge_partial_bursts(batch_df))
            )

    checkpoint_dir = warehouse.progress_folder("failure_bursts")
    return start(
        windowed_df,
        "complete",
        write_batch,
        checkpoint_dir,
        every,
        get_small_state_settings(warehouse.spark),
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the step results in the order they were reported and return the failure bursts."""
    warehouse = Warehouse(spark, output)
    batches = replay.split_by_range(read_table(spark, data_dir, "step_results"), "id")
    replay_increments(start_failure_bursts, batches, "step_results", warehouse)
    return _bursts_table(warehouse).read()


def _outcomes_table(warehouse: Warehouse) -> Table:
    columns = {
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        **columns_of_type("string", "status", "control_file"),
        "ready_at": "timestamp_ntz",
    }
    return warehouse.table("control_arrivals", columns)


def _arrivals_table(warehouse: Warehouse) -> Table:
    path = f"{warehouse.progress_folder('control_waits')}/arrivals"
    return Table(
        warehouse.spark,
        path,
        {**TABLE_SCHEMAS["landing_files"], "waits_from": "timestamp_ntz"},
    )


def _resolve_pending_files(warehouse: Warehouse, timeout_condition: str) -> None:
    """Append outcomes for matched or timed-out files. Later control files and batch retries never add a second one."""
    arrivals_df = _arrivals_table(warehouse).read()
    outcomes_table = _outcomes_table(warehouse)
    pending_df = arrivals_df.filter(_IS_FEED_FILE).join(
        outcomes_table.read(), "file_name", "left_anti"
    )
    control_df = arrivals_df.filter(f"folder = '{CONTROL_FOLDER}'").select(
        *to_aliased_columns(control_file="file_name", at="arrived_at")
    )
    join_condition = (
        f"{expected_control_stem('file_name')} = {control_file_stem('control_file')} "
        f"AND at >= arrived_at - INTERVAL {CONTROL_TIMEOUT} AND at <= arrived_at + INTERVAL {CONTROL_TIMEOUT}"
    )
    outcomes_table.append(
        pending_df.join(control_df, F.expr(join_condition), "left")
        .groupBy("file_name", "arrived_at", "waits_from")
        .agg(*to_aliased_columns(control="min(struct(at, control_file))"))
        .filter(f"control.at IS NOT NULL OR {timeout_condition}")
        .selectExpr(
            "file_name",
            "arrived_at",
            "if(control.at IS NULL, 'timed_out', 'ready') AS status",
            "control.control_file",
            "if(control.at IS NULL, NULL, greatest(arrived_at, control.at)) AS ready_at",
        )
    )


def _bursts_table(warehouse: Warehouse) -> Table:
    timestamp_cols = columns_of_type("timestamp_ntz", "first_at", "last_at")
    numeric_cols = columns_of_type("bigint", "failures", "first_id")
    return warehouse.table(
        "failure_bursts",
        {"process_name": "string", **timestamp_cols, **numeric_cols},
        month=format_year_month("first_at"),
    )


def _merge_partial_bursts(windowed_df: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY process_name ORDER BY first_at"
    windowed_df = with_columns(
        windowed_df,
        continues=f"first_at <= lag(last_at) OVER ({window_spec}) + INTERVAL {BURST_GAP}",
    )
    return (
        with_columns(
            windowed_df, burst=f"count_if(continues IS NOT TRUE) OVER ({window_spec})"
        )
        .groupBy("process_name", "burst")
        .agg(*to_aliased_columns(**_BURST_AGGREGATES))
        .drop("burst")
    )
