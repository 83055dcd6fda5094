"""Helpers for building small test inputs and comparing results. All names, numbers and amounts are synthetic."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from settlemill import layouts
from settlemill.definitions import load_definition
from settlemill.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}

Line = tuple[str | None, str | None]


def encode(layout: layouts.Layout, length: int, values: Mapping[str, object]) -> str:
    """Encode values as a fixed-width record, padding integers with zeros and everything else with spaces."""
    chars = [" "] * length
    for name, value in values.items():
        field = layout[name]
        padded = (
            str(value).zfill(field.length)
            if isinstance(value, int)
            else value.ljust(field.length)
        )
        assert len(padded) == field.length, f"{value!r} does not fit {name}"
        chars[field.start - 1 : field.start - 1 + field.length] = padded
    return "".join(chars)


def line(record_type: str, **values) -> Line:
    return record_type, encode(
        layouts.LAYOUTS[record_type], layouts.RECORD_LENGTH, values
    )


def make_incidence_line(employer: str, *slots: Mapping[str, object]) -> Line:
    text = employer.ljust(11) + "".join(
        encode(layouts.SLOT_LAYOUT, layouts.SLOT_LENGTH, slot) for slot in slots
    )
    return "04", text.ljust(layouts.RECORD_LENGTH)


def make_settlement(
    employer: str = "A0000001101", folio: int = 7, workers: int = 2, name: str = "ACME"
) -> list[Line]:
    """Build a paid settlement in which each worker owes 10.00 and the first worker has one sick leave."""
    key_fields = {"employer": employer, "period": 202312}
    total = 1000 * workers
    return [
        line("02", **key_fields, folio=folio, employer_name=name),
        *(
            line("03", **key_fields, nss=i, salary=25000, fixed_fee=1000)
            for i in range(workers)
        ),
        make_incidence_line(
            employer,
            {"nss": 0, "movement_type": 12, "movement_date": 20231204, "days": 3},
        ),
        line("05", **key_fields, folio=folio, fixed_fee=total),
        line("06", **key_fields, folio=folio, main_amount=total, due_date=20240117),
        line("07", **key_fields, folio=folio, main_amount=total, pay_date=20240115),
    ]


def make_lot(day: int = 20240116, workers: int = 2, **settlement_kwargs) -> list[Line]:
    """Build a valid lot with one bank and one settlement."""
    totals = {"origin_entity": 802, "r07_count": 1, "r07_main": 1000 * workers}
    return [
        line("00", record_date=day, record_seq=1),
        line("01", origin_entity=802),
        *make_settlement(workers=workers, **settlement_kwargs),
        line("09", pay_date=20240115, **totals),
        line("10", **totals),
        line("11", **totals),
    ]


def make_control_text(workers: int = 2) -> str:
    """Build control file contents that reconcile with the output of ``make_lot``."""
    amount = f"{10 * workers:,.2f}"
    return "".join(
        f"0353{record_type}  ^ {workers if record_type == '03' else 1}^ {amount}^0.00^0.00^0.00^ OK\n"
        for record_type in layouts.RECORD_TYPES
    )


def number_lines(file_name: str, lines: Iterable[Line]) -> list[tuple]:
    return [
        (file_name, number, *feed_line)
        for number, feed_line in enumerate(lines, start=1)
    ]


def write_feed_file(
    landing_dir: Path, name: str, lines: Iterable[Line], encoding: str = "utf-8"
) -> None:
    """Write a feed file to the landing directory."""
    (landing_dir / "feed").mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{number}^{record_type}^{record}\n"
        for _, number, record_type, record in number_lines(name, lines)
    )
    (landing_dir / "feed" / name).write_text(text, encoding)


def write_control_file(landing_dir: Path, name: str, text: str) -> None:
    (landing_dir / "control").mkdir(parents=True, exist_ok=True)
    (landing_dir / "control" / name).write_text(text)


def make_arrow_table(name: str, rows: Sequence[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or mappings. Missing keys become null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Sequence[tuple | Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""

    def normalize(value):
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list):
            return tuple(map(normalize, value))
        return float(f"{value:.13g}") if isinstance(value, float) else value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(map(normalize, table.to_pylist()))


def stored(folder: Path) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    files = sorted(
        file for file in folder.rglob("*.parquet") if "_temporary" not in file.parts
    )
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql_definition(
    job: Callable, data_dir: str, result: DataFrame | pa.Table
) -> None:
    """Assert that the result's columns, types and rows match the job's SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(data_dir, load_definition(job))
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} is defined as {expected_field}"
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"
