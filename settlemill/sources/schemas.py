"""Schemas of the jobs' input files and tables."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.numbers import AMOUNT_TYPE, RATE_TYPE
from settlemill.layouts import ACCOUNT_AMOUNTS, BRANCHES

Columns = dict[str, str]

# Fields of control files and staged incidence files, in source order.
CONTROL_FIELDS = (
    "tipo_registro",
    "casos",
    "cuatro_ramos",
    "act_recargos",
    "rcv",
    "act_recargos_rcv",
    "status",
)
STAGED_FIELDS = (
    "nss",
    "employer",
    "movement_type",
    "movement_date",
    "transfer_date",
    "bank",
    "folio",
    "leave_folio",
    "days",
    "salary",
)


def columns_of_type(data_type: str, *names: str) -> Columns:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


def to_ddl(columns: Columns) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns, all nullable."""
    null_exprs = (
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


_SETTLEMENT_COLUMNS = columns_of_type("string", "employer", "period", "folio", "bank")
_LOAD_COLUMNS = {
    "transfer_date": "date",
    "day_seq": "string",
    "file_name": "string",
    "processed_at": "timestamp_ntz",
}

TABLE_SCHEMAS: dict[str, Columns] = {
    "feed_lines": {
        "file_name": "string",
        "id": "bigint",
        "tp_mov": "string",
        "resto": "string",
    },
    "control_figures": columns_of_type("string", "control_file", *CONTROL_FIELDS),
    "landing_files": {
        "file_name": "string",
        "folder": "string",
        "arrived_at": "timestamp_ntz",
    },
    "staged_lines": {"staged_file": "string", "line_no": "bigint", "line": "string"},
    "employer_history": {
        **_SETTLEMENT_COLUMNS,
        **columns_of_type(
            "string",
            "tax_id",
            "employer_name",
            "street",
            "town",
            "state",
            "postcode",
            "phone",
        ),
        "risk_premium": RATE_TYPE,
        **columns_of_type("string", "activity", "delegation"),
        "worker_count": "bigint",
        "pay_date": "date",
        **_LOAD_COLUMNS,
    },
    "worker_history": {
        "nss": "string",
        **_SETTLEMENT_COLUMNS,
        **columns_of_type("string", "person_id", "worker_name"),
        "salary": AMOUNT_TYPE,
        **columns_of_type("bigint", "days", "sick_days", "absent_days"),
        **columns_of_type(
            AMOUNT_TYPE,
            *BRANCHES,
            "surcharges",
            "retirement",
            "old_age_employer",
            "old_age_worker",
        ),
        "pay_date": "date",
        **_LOAD_COLUMNS,
    },
    "payment_history": {
        **_SETTLEMENT_COLUMNS,
        "record_type": "string",
        "pay_date": "date",
        **columns_of_type(AMOUNT_TYPE, *ACCOUNT_AMOUNTS),
        **_LOAD_COLUMNS,
    },
    "load_log": {
        "fec_archivo": "date",
        "fec_carga_dm": "timestamp_ntz",
        **columns_of_type("int", "cve_tabladm", "cve_carga"),
        "nom_archivo": "string",
        **columns_of_type(
            "bigint",
            "reg_totales",
            "reg_insertados",
            "reg_actualizados",
            "reg_borrados",
            "reg_descartados",
        ),
        **columns_of_type("int", "cve_estatuscarga", "cve_origen", "tipo_carga"),
        "reg_ignorados": "bigint",
        **columns_of_type("string", *(f"futuro{i}" for i in range(1, 8))),
    },
    "step_results": {
        "id": "bigint",
        **columns_of_type(
            "string", "file_name", "db_table", "process_name", "user_name"
        ),
        **columns_of_type("timestamp_ntz", "run_started_at", "started_at", "ended_at"),
        "row_count": "bigint",
        "error_text": "string",
    },
    "error_codes": columns_of_type("string", "error_id", "message"),
}

# Maps input tables to warehouse tables with compatible schemas, so jobs can also run on loaded data.
WAREHOUSE_TABLE_NAMES = {
    "feed_lines": "feed_archive",
    "control_figures": "control_lines",
    "landing_files": "landed_files",
    "employer_history": "employer_headers",
    "worker_history": "worker_details",
    "payment_history": "payments",
    "load_log": "load_log",
}
