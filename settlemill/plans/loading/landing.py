"""Inspect landed files before loading, and archive them."""

from pyspark.sql import DataFrame, SparkSession

from settlemill import replay
from settlemill.functions.dates import format_year_month
from settlemill.functions.names import (
    archive_name,
    expected_control_stem,
    is_feed_name,
    normal_name,
    stem,
)
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import BANK_HEADER, LAYOUTS, LOT_HEADER
from settlemill.operators.blocks import take_first_lines, join_file_columns
from settlemill.operators.carry import IS_ACCEPTED, extract_file_headers
from settlemill.operators.joins import attach
from settlemill.operators.records import value_of
from settlemill.plans.loading.targets import archive_lines
from settlemill.sinks.ledger import Ledger
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import FEED_FOLDER, NoFeedFilesError, read_feed_files
from settlemill.sources.tables import read_feed, read_table
from settlemill.storage import Scratch, materialize

BY_BACKUP_MONTH = {"backup_month": format_year_month("transfer_date")}

_RECORD_SIZE_AGGREGATES = {
    "null_records": "count_if(resto IS NULL)",
    "characters": "coalesce(sum(length(resto)), 0)",
}


def scan_landing_folder(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Summarize each feed file in a folder by record type. Raise ``NoFeedFilesError`` if there are none."""
    lines = read_feed_files(spark, folder, encoding)
    if lines.isEmpty():
        raise NoFeedFilesError(folder)
    return lines.groupBy("file_name", "tp_mov").agg(
        *to_aliased_columns(
            lines="count(*)",
            first_id="min(id)",
            last_id="max(id)",
            **_RECORD_SIZE_AGGREGATES,
        )
    )


def feed_landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines that can be serialized losslessly into a landing folder, and scan that folder."""
    folder = Scratch(spark).new_path()
    replay.write_feed_files(
        read_table(spark, data_dir, "feed_lines").filter(replay.IS_SERIALIZABLE_LINE),
        folder,
    )
    return scan_landing_folder(spark, folder)


def file_header_summary(
    spark: SparkSession, data_dir: str, prefix: str = "LIQ"
) -> DataFrame:
    """Return each landed file's size, acceptance status, and the dates and names derived from its header."""
    lines = read_table(spark, data_dir, "feed_lines")
    bank_expr = value_of("resto", LAYOUTS[BANK_HEADER]["origin_entity"])
    header_stats = (
        with_columns(
            lines.filter(f"tp_mov IN ('{LOT_HEADER}', '{BANK_HEADER}')"), bank=bank_expr
        )
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                lots=f"count_if(tp_mov = '{LOT_HEADER}')",
                first_bank=f"min_by(bank, if(tp_mov = '{BANK_HEADER}', id, NULL))",
            )
        )
    )
    files = with_columns(
        extract_file_headers(lines).join(header_stats, "file_name", "left"),
        accepted=f"{is_feed_name('file_name')} AND {IS_ACCEPTED}",
    )
    accepted_only_exprs = {
        "transfer_date": "transfer_date",
        "day_seq": "day_seq",
        **BY_BACKUP_MONTH,
        "load_year": f"left({format_year_month('transfer_date')}, 4)",
        "archive_name": archive_name(prefix, "transfer_date"),
        "first_bank": "first_bank",
    }
    return files.select(
        "file_name",
        "lines",
        *to_aliased_columns(
            lots="coalesce(lots, 0)",
            stem=stem("file_name"),
            control_stem=expected_control_stem("file_name"),
        ),
        "accepted",
        *to_aliased_columns(
            **{
                name: f"if(accepted, {expr}, NULL)"
                for name, expr in accepted_only_exprs.items()
            }
        ),
    )


def feed_head_sample(
    spark: SparkSession, data_dir: str, lines_per_file: int = 100
) -> DataFrame:
    """Return the first lines of every feed file as a sample for test runs."""
    return take_first_lines(read_feed(spark, data_dir).lines, lines_per_file)


def landing_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize landed file names, count the files per folder and normalized name, and flag the first to arrive."""
    files = with_columns(
        read_table(spark, data_dir, "landing_files"),
        normal_name=normal_name("file_name"),
        arrival="struct(arrived_at, file_name)",
    )
    key_cols = ["folder", "normal_name"]
    collisions = files.groupBy(key_cols).agg(
        *to_aliased_columns(same_name="count(*)", first_arrival="min(arrival)")
    )
    return attach(files, collisions, key_cols).selectExpr(
        "file_name", *key_cols, "same_name", "arrival = first_arrival AS is_first"
    )


def feed_monthly_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive accepted files' raw lines, partitioned by transfer month, then read back and summarize the archive."""
    feed = read_feed(spark, data_dir)
    files = materialize(feed.files.select("file_name", "transfer_date"))
    warehouse = Warehouse(spark, output)
    ledger = Ledger(warehouse, "archive")
    archive_lines(join_file_columns(feed.lines, files), warehouse, ledger.start(files))
    ledger.finish(files)
    return (
        warehouse.archive()
        .read()
        .groupBy("backup_month")
        .agg(
            *to_aliased_columns(
                files="count(DISTINCT file_name)",
                lines="count(*)",
                **_RECORD_SIZE_AGGREGATES,
                first_date="min(transfer_date)",
                last_date="max(transfer_date)",
            )
        )
    )


def restore_month(warehouse: Warehouse, month: str, landing_dir: str) -> None:
    """Restore the archived files of a transfer month (``yyyy-MM``) to a landing folder for reloading."""
    archive = warehouse.archive().read()
    replay.write_feed_files(
        archive.filter(archive.backup_month == month), f"{landing_dir}/{FEED_FOLDER}"
    )
