"""Parquet tables and their write modes. Only one job may write to a table at a time."""

import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from settlemill import storage
from settlemill.concurrency import run_concurrently
from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.operators.joins import attach
from settlemill.sources.schemas import Columns, to_ddl, create_empty_df


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class WriteResult:
    """The result of a single table write."""

    started_at: datetime = field(default_factory=utc_now)
    ended_at: datetime | None = None
    row_count: int | None = None
    error: Exception | None = None


@dataclass
class Table:
    """A table stored as a directory of Parquet files.

    ``columns`` is the schema, either declared or taken from the last write; when set, a table with no files reads as
    empty. ``partition`` maps each partition column to the SQL expression that derives it if missing from the input.
    ``rebalance`` shuffles rows by partition before writing; otherwise every task writes a file to every partition.
    """

    spark: SparkSession
    path: str
    columns: Columns | None = None
    partition: Mapping[str, str] = field(default_factory=dict)
    on_write: Callable[[WriteResult], None] | None = None
    rebalance: bool = field(default=False, kw_only=True)

    def exists(self) -> bool:
        """Return whether the table has any files."""
        return any(storage.visible_names(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current rows with ``columns`` as the schema. Overwriting any of them invalidates the result."""
        if self.columns is None:
            return self.spark.read.parquet(self.path)
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.columns)
        df = self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)
        return df.drop(*(name for name in self.partition if name not in self.columns))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it does not exist."""
        if not self.exists():
            self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be read from this table."""
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append")

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.exists():
            df = attach(df, self.read().select(*key_columns), key_columns, "left_anti")
        self.append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. They are swapped on commit, so ``df`` may read this table."""
        self._write(df, "overwrite", partitions="dynamic")

    def replace_changed(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``, rewriting only changed partitions. ``df`` is evaluated twice.

        Collects one row per changed partition to the driver. To recover from a partial failure, rerun it.
        """
        combined_df = with_columns(df, is_new="true").unionByName(
            with_columns(self.read(), is_new="false")
        )
        counts_df = combined_df.groupBy(df.columns).agg(
            *to_aliased_columns(new="count_if(is_new)", old="count_if(NOT is_new)")
        )
        changed_partitions = (
            counts_df.groupBy(*to_aliased_columns(**self.partition))
            .agg(
                *to_aliased_columns(differs="any(new != old)", has_rows="any(new > 0)")
            )
            .filter("differs")
            .collect()
        )
        if partitions_to_rewrite := [row for row in changed_partitions if row.has_rows]:
            self.replace_partitions(
                with_columns(df, **self.partition).filter(
                    _partition_predicate([*self.partition], partitions_to_rewrite)
                )
            )
        self.empty_partitions(
            [row for row in changed_partitions if not row.has_rows], self.columns
        )

    def empty_partitions(self, partitions: Iterable[Row], schema: Columns) -> None:
        """Truncate ``partitions``, which ``replace_partitions`` cannot do."""

        def truncate_partition(partition: Row) -> None:
            partition_path = "/".join(
                [self.path, *(f"{name}={partition[name]}" for name in self.partition)]
            )
            create_empty_df(self.spark, schema).drop(*self.partition).write.parquet(
                partition_path, "overwrite"
            )

        run_concurrently(
            self.spark,
            *(partial(truncate_partition, partition) for partition in partitions),
        )

    def _write(self, df: DataFrame, mode: str, partitions: str = "static") -> None:
        df = with_columns(
            df,
            **{
                name: sql
                for name, sql in self.partition.items()
                if name not in df.columns
            },
        )
        if self.rebalance:
            df = df.hint("rebalance", *self.partition)
        result, observation = WriteResult(), Observation()
        try:
            writer = df.observe(
                observation, *to_aliased_columns(row_count="count(*)")
            ).write.partitionBy(*self.partition)
            writer = writer.options(**storage.get_compression_options(self.spark))
            writer.options(
                partitionOverwriteMode=partitions, **_isolated_commit_options()
            ).parquet(self.path, mode)
            result.row_count = observation.get["row_count"]
            self.columns = dict(df.dtypes)
        except Exception as error:
            result.error = error
            raise
        finally:
            result.ended_at = utc_now()
            if self.on_write:
                self.on_write(result)


@dataclass
class HistoryTable(Table):
    """A table of rows from many source files. ``source`` is the column containing each row's source file name.

    Each partition covers many source files, because partitioning by file would create too many small files.
    """

    source: str = "file_name"

    def replace_files(self, files: DataFrame | None, df: DataFrame) -> None:
        """Replace the rows loaded from ``files`` with ``df``, leaving rows from other files unchanged.

        Only partitions with existing rows from these files are rewritten. They are found by scanning the ``source``
        column, pruned by any partition columns present in ``files``. Pass None if there are known to be no existing
        rows. To recover from a partial failure, rerun it.
        """
        self.remove_files(files, like=df)
        self.append(df)

    def remove_files(self, files: DataFrame | None, like: DataFrame) -> None:
        """Delete the rows loaded from ``files`` (the first step of ``replace_files``), using the schema of ``like``.

        Collects one row per affected partition to the driver; partitions are date-based, so their number is bounded.
        """
        if files is None or not self.exists():
            return
        schema = dict(with_columns(like, **self.partition).dtypes)
        existing_df = self.spark.read.schema(to_ddl(schema)).parquet(self.path)
        if pruning_columns := [
            name for name in self.partition if name in files.columns
        ]:
            existing_df = existing_df.filter(
                _partition_predicate(
                    pruning_columns, files.select(pruning_columns).distinct().collect()
                )
            )
        file_names_df = files.select(self.source).distinct()
        affected_partitions = (
            existing_df.select(*self.partition, self.source)
            .distinct()
            .join(with_columns(file_names_df, goes="true"), self.source, "left")
            .groupBy(*self.partition)
            .agg(
                *to_aliased_columns(
                    going="count(goes)", staying="count_if(goes IS NULL)"
                )
            )
            .filter("going > 0")
            .collect()
        )
        if partitions_to_rewrite := [row for row in affected_partitions if row.staying]:
            retained_df = existing_df.filter(
                _partition_predicate([*self.partition], partitions_to_rewrite)
            ).join(file_names_df, self.source, "left_anti")
            self.replace_partitions(retained_df.select(existing_df.columns))
        self.empty_partitions(
            [row for row in affected_partitions if not row.staying], schema
        )


def _partition_predicate(columns: Sequence[str], partitions: Sequence[Row]) -> str:
    partition_keys = (
        "/".join(str(row[name]) for name in columns) for row in partitions
    )
    return is_in(
        f"concat_ws('/', {', '.join(f'string({name})' for name in columns)})",
        partition_keys,
    )


def _isolated_commit_options() -> dict[str, int]:
    """Return writer options that give a write its own temporary directory.

    By default all writes to a path share one, so a write would also commit files left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
