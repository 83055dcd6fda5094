"""Query and build rows of the load log, which tracks loaded files by stem and transfer date."""

from datetime import datetime

from pyspark.sql import DataFrame

from settlemill.functions.names import stem
from settlemill.functions.sql import with_columns, timestamp_literal, to_aliased_columns
from settlemill.operators.figures import COUNTED_CASES
from settlemill.operators.joins import attach
from settlemill.sources.schemas import TABLE_SCHEMAS

# Load log codes for this feed's process and for a completed load.
FEED_PROCESS_ID = 20
STATUS_DONE = 1

LOG_KEY = ["nom_archivo", "fec_archivo"]


def filter_completed_loads(log: DataFrame) -> DataFrame:
    """Return the log rows for completed loads of this feed."""
    return log.filter(
        f"cve_tabladm = {FEED_PROCESS_ID} AND cve_estatuscarga = {STATUS_DONE}"
    )


def filter_by_run_time(log: DataFrame, run_time: datetime) -> DataFrame:
    """Return the completed loads logged by the run that started at ``run_time``."""
    return filter_completed_loads(log).filter(
        f"fec_carga_dm = {timestamp_literal(run_time)}"
    )


def with_log_key(files: DataFrame) -> DataFrame:
    """Add the ``LOG_KEY`` columns, derived from ``file_name`` and ``transfer_date``."""
    return with_columns(
        files, nom_archivo=stem("file_name"), fec_archivo="transfer_date"
    )


def exclude_loaded_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Drop the rows of files that the log shows as already loaded."""
    loaded_keys = filter_completed_loads(log).select(LOG_KEY).distinct()
    return attach(with_log_key(files), loaded_keys, LOG_KEY, "left_anti").drop(*LOG_KEY)


def build_log_rows(figures: DataFrame, run_time: datetime) -> DataFrame:
    """Build one log row per file in ``figures``, with its record count. Columns not set here are null."""
    file_counts = figures.groupBy("file_name", "transfer_date").agg(
        *to_aliased_columns(records=f"sum({COUNTED_CASES})")
    )
    values = {
        **{name: name for name in LOG_KEY},
        "fec_carga_dm": timestamp_literal(run_time),
        "cve_tabladm": FEED_PROCESS_ID,
        "cve_estatuscarga": STATUS_DONE,
        **dict.fromkeys(("cve_carga", "cve_origen", "tipo_carga"), 1),
        **dict.fromkeys(("reg_totales", "reg_insertados"), "records"),
        **dict.fromkeys(("reg_actualizados", "reg_borrados", "reg_descartados"), 0),
    }
    return with_log_key(file_counts).selectExpr(
        *(
            f"cast({values.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in TABLE_SCHEMAS["load_log"].items()
        )
    )
