"""Load ledger that tracks which partitions each file was loaded into and whether the load completed.

A load is recorded before it writes or deletes anything, and marked finished once all its tables contain the files.
The ledger therefore covers every partition that may contain a file's rows. A file with an unfinished load cannot be
trusted, even if the load log shows an earlier successful load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlemill.functions.sql import with_columns, literal, to_aliased_columns
from settlemill.operators.load_log import exclude_loaded_files
from settlemill.sinks.warehouse import BY_RUN_DATE, Warehouse
from settlemill.sources.schemas import columns_of_type
from settlemill.storage import materialize

ALL_TABLES = "all"

# Sentinel table name for copy-only loads. They delete nothing, so their entries never count as unfinished.
COPIED = "copied"

_ENTRY_COLUMNS = {
    **columns_of_type("string", "file_name", "tables"),
    "processed_at": "timestamp_ntz",
}
_LOCATION_COLUMNS = {
    "transfer_date": "date",
    **columns_of_type("string", "transfer_month", "shelf"),
    "run_date": "date",
}


class Ledger:
    """Tracks the load state of one run, which loads either ``ALL_TABLES`` or the single table named by ``tables``."""

    def __init__(
        self, warehouse: Warehouse, tables: str = ALL_TABLES, name: str = "loads"
    ):
        self._warehouse, self._tables = warehouse, tables
        self._started = warehouse.table(
            f"started_{name}", _ENTRY_COLUMNS | _LOCATION_COLUMNS
        )
        self._finished = warehouse.table(f"finished_{name}", _ENTRY_COLUMNS)

    def start(self, files: DataFrame) -> DataFrame | None:
        """Mark each ``file_name`` and ``transfer_date`` as started, and return the files' previous partitions.

        Returns None if all files are new, so the load can skip scanning the history tables.
        """
        previous_partitions_df = (
            materialize(self.places().join(files, "file_name", "left_semi"))
            if self._started.exists()
            else None
        )
        entries_df = self._entries(files.select("file_name", "transfer_date"))
        self._started.append(
            with_columns(entries_df, **self._warehouse.shelves(), **BY_RUN_DATE)
        )
        return (
            None
            if previous_partitions_df is None or previous_partitions_df.isEmpty()
            else previous_partitions_df
        )

    def finish(self, files: DataFrame) -> None:
        """Mark ``files`` as fully loaded."""
        self._finished.append(self._entries(files.select("file_name")))

    def places(self) -> DataFrame:
        """Return each ``file_name`` with every ``transfer_month``, ``shelf`` and ``run_date`` it may have rows in."""
        return self._started.read().select(
            "file_name", "transfer_month", "shelf", "run_date"
        )

    def unfinished(self) -> DataFrame:
        """Return ``file_name`` and ``transfer_date`` for files with an incomplete load and no successful reload."""
        finished_df = self._finished.read().toDF("done_file", "done_tables", "done_at")
        join_condition = f"file_name = done_file AND done_tables IN (tables, '{ALL_TABLES}') AND done_at >= processed_at"
        unfinished_df = (
            self._started.read()
            .filter(f"tables != '{COPIED}'")
            .join(finished_df, F.expr(join_condition), "left_anti")
        )
        return unfinished_df.groupBy("file_name").agg(
            *to_aliased_columns(transfer_date="max_by(transfer_date, processed_at)")
        )

    def pending(self, files: DataFrame, log: DataFrame) -> DataFrame:
        """Return the ``files`` that are not marked as loaded in ``log`` or are ``unfinished``."""
        unfinished_df = files.join(self.unfinished(), "file_name", "left_semi")
        return exclude_loaded_files(files, log).unionByName(unfinished_df).distinct()

    def _entries(self, files: DataFrame) -> DataFrame:
        return self._warehouse.stamped(
            with_columns(files.distinct(), tables=literal(self._tables))
        )
