"""Storage layout of a deployment's tables.

::

    staging/<table>    rows from the latest run, overwritten by the next
    history/<table>    persistent tables: targets, quarantines, logs, master tables, models
    exports/<name>     text files for users and downstream systems
    progress/<stream>  streaming checkpoints
    inbox/<table>      data replayed into the streams

Large history tables are partitioned by transfer month, then by ``shelf``: a shard key made of the run date and one
of a few file name hash buckets. Replacing a file therefore rewrites part of one day's load, never a whole month.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import format_year_month
from settlemill.functions.sql import with_columns, timestamp_literal
from settlemill.sinks.tables import HistoryTable, Table, WriteResult, utc_now
from settlemill.sources.schemas import WAREHOUSE_TABLE_NAMES, TABLE_SCHEMAS, Columns
from settlemill.storage import Scratch

logger = logging.getLogger(__name__)

# Layer codes used in the audit table.
STAGING_LAYER = "lt"
HISTORY_LAYER = "te"

SHARDS_SETTING = "spark.settlemill.shelvesPerDay"
DEFAULT_SHARDS = 4
BUCKETS_SETTING = "spark.settlemill.masterBuckets"
DEFAULT_BUCKETS = 32

BY_TRANSFER_MONTH = {"transfer_month": format_year_month("transfer_date")}
BY_RUN_DATE = {"run_date": "cast(processed_at AS date)"}


class Warehouse:
    """Provides access to the tables under ``root`` for a single job run.

    Without a ``root``, this is a trial run that writes to scratch space, which is deleted when the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_time: datetime | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else Scratch(spark).new_path()
        self.layers = {
            STAGING_LAYER: f"{self.root}/staging",
            HISTORY_LAYER: f"{self.root}/history",
        }
        self.run_time = run_time or utc_now()
        self.writes: list[tuple[str, WriteResult]] = []

    def staging(self, name: str, schema: Columns | None = None) -> Table:
        """Return a staging table, which each run overwrites."""
        path = f"{self.layers[STAGING_LAYER]}/{name}"
        return Table(
            self.spark, path, schema, on_write=self._recorder(STAGING_LAYER, name)
        )

    def table(
        self, name: str, schema: Columns | None = None, **partition: str
    ) -> Table:
        """Return a table that persists across runs."""
        path = f"{self.layers[HISTORY_LAYER]}/{name}"
        return Table(
            self.spark, path, schema, partition, self._recorder(HISTORY_LAYER, name)
        )

    def current(self, name: str, schema: Columns | None = None) -> Table:
        """Return a single-partition table, so ``replace_partitions`` keeps the old rows until the write commits."""
        return self.table(name, schema, edition="'current'")

    def master(self, name: str) -> Table:
        """Return a master table partitioned by ``bucket``, a hash bucket of the employer."""
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return replace(
            self.table(name, bucket=f"int(pmod(xxhash64(employer), {num_buckets}))"),
            rebalance=True,
        )

    def shelves(self, month_column: str = "transfer_month") -> dict[str, str]:
        """Return this run's partition expressions for large history tables. The shard count may change at any time."""
        num_shards = int(self.spark.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))
        shard_expr = f"concat('{self._shelf_prefix}', string(pmod(xxhash64(file_name), {num_shards})))"
        return {month_column: format_year_month("transfer_date"), "shelf": shard_expr}

    def history(
        self,
        name: str,
        schema: Columns | None = None,
        partition: Mapping[str, str] | None = None,
        source: str = "file_name",
    ) -> HistoryTable:
        """Return a table whose rows are added and replaced per source file. ``partition`` defaults to ``shelves``."""
        path = f"{self.layers[HISTORY_LAYER]}/{name}"
        on_write = self._recorder(HISTORY_LAYER, name)
        partition = partition or self.shelves()
        return HistoryTable(
            self.spark,
            path,
            schema,
            partition,
            on_write,
            source,
            rebalance=partition != BY_RUN_DATE,
        )

    def archive(self) -> HistoryTable:
        """Return the table of raw lines from accepted files, partitioned by ``backup_month``."""
        schema = {
            **TABLE_SCHEMAS["feed_lines"],
            "transfer_date": "date",
            "backup_month": "string",
        }
        return self.history(
            WAREHOUSE_TABLE_NAMES["feed_lines"], schema, self.shelves("backup_month")
        )

    def load_log(self) -> Table:
        """Return the log of completed loads, which is shared with other processes."""
        return self.table("load_log", TABLE_SCHEMAS["load_log"])

    def export_folder(self, name: str) -> str:
        """Return the output directory for a text export."""
        return f"{self.root}/exports/{name}"

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return f"{self.root}/progress/{stream_name}"

    def stamped(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``processed_at`` set to this run's start time."""
        return with_columns(df, processed_at=timestamp_literal(self.run_time))

    def of_this_run(self, df: DataFrame) -> DataFrame:
        """Filter to rows processed by this run, pruning partitions by ``shelf`` or ``run_date`` when present."""
        if "shelf" in df.columns:
            df = df.filter(f"startswith(shelf, '{self._shelf_prefix}')")
        if "run_date" in df.columns:
            df = df.filter(f"run_date = DATE '{self.run_time.date()}'")
        return df.filter(f"processed_at = {timestamp_literal(self.run_time)}")

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the staging table ``name`` with ``df`` and read it back."""
        table = self.staging(name)
        table.overwrite(df)
        return table.read()

    def record(
        self,
        name: str,
        files: DataFrame | None,
        df: DataFrame,
        source: str = "file_name",
    ) -> DataFrame:
        """Write this run's per-file results to a table partitioned by run date and read them back.

        Replaces existing rows for ``files``, matched on the ``source`` column. Pass None if there are none to replace.
        """
        table = self.history(name, partition=BY_RUN_DATE, source=source)
        table.replace_files(files, self.stamped(df.hint("rebalance")))
        return self.of_this_run(table.read()).select(df.columns)

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Append a few rows of run metrics to the table ``name`` and log them."""
        table = self.table(name)
        table.append(self.stamped(metrics_df))
        if logger.isEnabledFor(logging.INFO):
            for row in (
                self.of_this_run(table.read()).select(metrics_df.columns).collect()
            ):
                logger.info("%s: %s", name, row.asDict())

    @property
    def _shelf_prefix(self) -> str:
        return f"{self.run_time:%Y%m%d}_"

    def _recorder(self, layer: str, name: str) -> Callable[[WriteResult], None]:
        return lambda result: self.writes.append((f"{layer}.{name}", result))
