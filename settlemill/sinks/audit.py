"""Audit logging: one row for each table write, rejected file and fatal error in a load.

Rows are flushed incrementally, so a killed run retains the rows for its completed phases. An optional step audit
table gets one row per file per step, written as soon as the step ends.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.sql import with_columns, literal, timestamp_literal
from settlemill.operators.steps import MAX_MESSAGE_LENGTH, NO_ERROR, build_audit_rows
from settlemill.sinks.tables import WriteResult, utc_now
from settlemill.sinks.warehouse import STAGING_LAYER, Warehouse
from settlemill.sources.landing import NoFeedFilesError
from settlemill.sources.schemas import columns_of_type

AUDIT_TABLE = "audit"
STEP_TABLE = "step_audit"

# Error codes raised by the load itself, and their messages.
NO_FIGURES = "1.0"
NOT_LOADED = "2.2"
ABORTED = "3.1"
INPUT_REJECTED = "3.2"
ERROR_MESSAGES = {
    NO_ERROR: "",
    NO_FIGURES: "Figures could not be checked",
    NOT_LOADED: "Rows did not reach their table",
    ABORTED: "The run broke off",
    INPUT_REJECTED: "Input was not accepted",
}
INVALID_FEED_DETAIL = "empty, no dated lot header first, or a line without a number"

# Input errors and failures outside of a write are attributed to this table.
_INPUT_TABLE = f"{STAGING_LAYER}.feed_lines"
_WRITE_COLUMNS = (
    "id bigint, file_name string, db_table string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "row_count bigint, code string, message string, detail string"
)
_STEP_COLUMNS = {
    **columns_of_type("string", "file_name", "step", "record_type"),
    "row_count": "bigint",
    **columns_of_type("string", "error_id", "status", "error_text"),
    **columns_of_type("timestamp_ntz", "run_started_at", "started_at", "ended_at"),
}


def read_audited_steps(warehouse: Warehouse) -> DataFrame:
    """Return all rows written by ``AuditedWarehouse.step``."""
    return warehouse.table(STEP_TABLE, _STEP_COLUMNS).read()


class AuditedWarehouse(Warehouse):
    """A warehouse that audits its writes and any failure in its ``with`` block. ``by_file`` enables ``step``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        process_name: str,
        run_time: datetime | None = None,
        by_file: bool = False,
    ):
        super().__init__(spark, root, run_time)
        self._process_name = process_name
        self._by_file = by_file
        self._flushed, self._step_has_failed = 0, False
        self._one_writer = threading.Lock()

    def __enter__(self) -> "AuditedWarehouse":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error:
            self.report_failure(error)
        self.flush()

    def flush(self) -> None:
        """Append audit rows for the writes since the last flush."""
        with self._one_writer:
            pending_writes = self.writes[self._flushed :]
            records = [
                _build_step_record(*write)
                for write in pending_writes
                if not write[0].endswith((f".{AUDIT_TABLE}", f".{STEP_TABLE}"))
            ]
            if records:
                steps_df = self.spark.createDataFrame(
                    pa.Table.from_pylist(records), _WRITE_COLUMNS
                )
                self.table(AUDIT_TABLE).append(self._audit_rows(steps_df).coalesce(1))
            self._flushed += len(pending_writes)

    @contextmanager
    def step(
        self,
        name: str,
        files: DataFrame,
        outcome: Callable[[], DataFrame],
        record_type: str | None = None,
        fails_if: str = "false",
        fault: str = "",
    ) -> Iterator[None]:
        """Write a step audit row for each of ``files`` when the block exits, whether it succeeds or fails.

        ``outcome`` is called after the block and returns a ``row_count`` per ``file_name``; missing files default to 0.
        If a file's row matches ``fails_if``, the step is marked failed for that file only, with the message ``fault``.
        """
        if not self._by_file:
            yield
            return
        started_at = utc_now()
        files = files.select("file_name")
        error_code = NO_FIGURES if name == "control" else NOT_LOADED
        try:
            yield
        except Exception as error:
            self._step_has_failed = True
            self._store_step(
                name,
                record_type,
                started_at,
                with_columns(files, row_count="0L"),
                "true",
                error_code,
                _format_error(error),
            )
            raise
        counts_df = with_columns(
            files.join(outcome(), "file_name", "left"),
            row_count="coalesce(row_count, 0)",
        )
        self._store_step(
            name, record_type, started_at, counts_df, fails_if, error_code, fault
        )

    def report_failure(self, error: BaseException) -> None:
        """Record a failure, such as a landing folder with no feed files, unless a write or step already recorded it."""
        if not any(result.error is error for _, result in self.writes):
            self.writes.append(
                (_INPUT_TABLE, WriteResult(self.run_time, utc_now(), 0, error))
            )
        if self._by_file and not self._step_has_failed:
            step_name = "read" if isinstance(error, NoFeedFilesError) else "run"
            placeholder_df = self.spark.sql(
                "SELECT string(NULL) AS file_name, 0L AS row_count"
            )
            self._store_step(
                step_name,
                None,
                self.run_time,
                placeholder_df,
                "true",
                _get_error_code(_INPUT_TABLE, error),
                _format_error(error),
            )

    def report_rejected(self, files: DataFrame) -> None:
        """Append an audit row per rejected ``file_name``, skipping files reported by an earlier run."""
        steps_df = with_columns(
            files,
            id="xxhash64(file_name)",
            db_table=literal(_INPUT_TABLE),
            started_at=timestamp_literal(self.run_time),
            ended_at=timestamp_literal(utc_now()),
            row_count="0L",
            code=literal(INPUT_REJECTED),
            message=literal(ERROR_MESSAGES[INPUT_REJECTED]),
            detail=f"concat('{INVALID_FEED_DETAIL}: ', file_name)",
        )
        with self._one_writer:
            self.table(AUDIT_TABLE).append_new(
                self._audit_rows(steps_df), ["id", "file_name"]
            )

    def _store_step(
        self,
        step_name: str,
        record_type: str | None,
        started_at: datetime,
        files: DataFrame,
        failure_condition: str,
        error_code: str,
        fault: str,
    ) -> None:
        steps_df = with_columns(
            files,
            step=literal(step_name),
            record_type=literal(record_type) if record_type else "string(NULL)",
            error_id=f"if({failure_condition}, '{error_code}', '{NO_ERROR}')",
            status=f"if({failure_condition}, 'ERROR', 'OK')",
            error_text=f"if({failure_condition}, {literal(f'{ERROR_MESSAGES[error_code]}-{fault}'[:MAX_MESSAGE_LENGTH])}, '')",
            run_started_at=timestamp_literal(self.run_time),
            started_at=timestamp_literal(started_at),
            ended_at=timestamp_literal(utc_now()),
        )
        with self._one_writer:
            self.table(STEP_TABLE).append(steps_df.select(*_STEP_COLUMNS))

    def _audit_rows(self, steps_df: DataFrame) -> DataFrame:
        return build_audit_rows(
            with_columns(
                steps_df,
                process_name=literal(self._process_name),
                user_name=literal(self.spark.sparkContext.sparkUser()),
                run_started_at=timestamp_literal(self.run_time),
            )
        )


def _get_error_code(db_table: str, error: BaseException | None) -> str:
    if isinstance(error, NoFeedFilesError):
        return INPUT_REJECTED
    if error:
        return ABORTED if db_table == _INPUT_TABLE else NOT_LOADED
    return NO_ERROR


def _format_error(error: BaseException | None) -> str:
    return f"{type(error).__name__}: {error}" if error else ""


def _build_step_record(db_table: str, result: WriteResult) -> dict:
    error_code = _get_error_code(db_table, result.error)
    return {
        "id": int.from_bytes(uuid.uuid4().bytes[:8], signed=True),
        "file_name": None,
        "db_table": db_table,
        "started_at": result.started_at,
        "ended_at": result.ended_at,
        "row_count": result.row_count,
        "code": error_code,
        "message": ERROR_MESSAGES[error_code],
        "detail": _format_error(result.error),
    }
