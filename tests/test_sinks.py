"""Tests for table sinks, file exports and scratch storage."""

import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from settlemill import storage
from settlemill.concurrency import run_concurrently
from settlemill.plans.reconciliation.figures import reconciliation_report
from settlemill.settings import overridden
from settlemill.sinks.audit import AuditedWarehouse
from settlemill.sinks.delimited import export_per_file, read_export, write_reports
from settlemill.sinks.named_files import write_named_files
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import read_feed_files
from tests.support import (
    to_multiset,
    make_lot,
    number_lines,
    create_session,
    stored,
    write_tables,
)


@pytest.fixture(params=["mounted", "hadoop"])
def folder(request, spark, tmp_path):
    """Yield ``tmp_path`` as a local path or as a ViewFS URI that only Hadoop can resolve."""
    mount = f"m{uuid.uuid4().hex}"
    with overridden(
        spark, {f"fs.viewfs.mounttable.{mount}.link./data": tmp_path.as_uri()}
    ):
        yield str(tmp_path) if request.param == "mounted" else f"viewfs://{mount}/data"


def history_rows(spark, *rows):
    records = [
        {"file_name": name, "transfer_date": date(2024, month, 1), "value": value}
        for name, month, value in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def test_replace_files_preserves_rows_from_other_files(spark, tmp_path):
    history = Warehouse(spark, str(tmp_path)).history("t")
    history.append(
        history_rows(
            spark,
            ("a", 1, 0),
            ("b", 1, 0),
            ("b", 1, 0),
            ("c", 2, 0),
            ("d", 3, 0),
            ("e", 1, 0),
        )
    )
    unaffected_paths = set(tmp_path.glob("history/t/transfer_month=2024-03/*"))
    files_df = history_rows(spark, ("a", 1, 0), ("c", 4, 0), ("e", 1, 0))
    for _ in range(2):
        history.replace_files(files_df, history_rows(spark, ("a", 1, 1), ("c", 4, 1)))
        rows = sorted(history.read().select("file_name", "value").collect())
        assert rows == [("a", 1), ("b", 0), ("b", 0), ("c", 1), ("d", 0)]
    assert set(tmp_path.glob("history/t/transfer_month=2024-03/*")) == unaffected_paths


def test_failed_overwrite_preserves_existing_rows_and_is_audited(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"), AuditedWarehouse(
        spark, str(tmp_path), "test"
    ) as warehouse:
        table = warehouse.current("t")
        table.replace_partitions(spark.range(3))
        table.replace_partitions(
            table.read().filter("raise_error('disk full') IS NULL")
        )
    assert sorted(row["id"] for row in stored(tmp_path / "history/t")) == [0, 1, 2]
    audit_entries = {
        (row["status"], row["row_count"], row["error_class"])
        for row in stored(tmp_path / "history/audit")
    }
    assert audit_entries == {("OK", 3, 0), ("ERROR", None, 2)}


def test_each_load_is_exported_as_one_file_with_all_columns(spark, tmp_path):
    session = create_session(spark, {"spark.sql.files.maxRecordsPerFile": 100})
    df = session.range(1_000_100).selectExpr(
        "if(id < 50, 'small', 'large') AS file_name", "string(id % 9) AS value"
    )
    export_per_file(
        df.limit(1).selectExpr("'earlier' AS file_name", "value"), str(tmp_path)
    )
    export_per_file(df, str(tmp_path))
    files = sorted(tmp_path.glob("*/*.csv"))
    assert [file.parent.name for file in files] == ["load=large", "load=small"]
    assert files[1].read_text().splitlines()[0] == "file_name|value"
    exported_df = read_export(session, str(tmp_path), df.columns)
    assert to_multiset(exported_df.groupBy(df.columns).count()) == to_multiset(
        df.groupBy(df.columns).count()
    )


def test_rerun_clears_stale_reports(spark, tmp_path):
    def generate_reports(*control_stems):
        lines = [
            row
            for name in ("_a.csv", "b.csv")
            for row in number_lines(name, make_lot())
        ]
        control_rows = [
            {"control_file": f"FECH{stem}.TXT", "tipo_registro": "035300", "casos": "1"}
            for stem in control_stems
        ]
        data_dir = write_tables(
            tmp_path / str(len(control_stems)),
            feed_lines=lines,
            control_figures=control_rows,
        )
        reconciliation_report(spark, data_dir, str(tmp_path))
        return [file.read_text() for file in sorted(tmp_path.glob("exports/*/*/*.csv"))]

    expected_line = "00|1|1|0.00||0.00||0.00||0.00|\n"
    assert generate_reports("_a", "b") == [expected_line, expected_line]
    assert generate_reports("b") == [expected_line, ""]


def test_named_file_is_not_split_by_large_or_sparse_line_numbers(
    spark, tmp_path, folder
):
    line_numbers = [1, 124_999, 125_000, 10**6, 10**12]
    lines_df = spark.createDataFrame(
        pa.table({"line_no": line_numbers[::-1]})
    ).repartition(3)
    write_named_files(
        lines_df.selectExpr(
            "'a b.csv' AS name", "line_no", "concat(line_no, '^03^\"x^') AS text"
        ),
        folder,
    )
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["a b.csv"]
    assert (tmp_path / "a b.csv").read_text() == "".join(
        f'{n}^03^"x^\n' for n in line_numbers
    )
    (tmp_path / "done").mkdir()
    (tmp_path / "done/a b.csv").write_text("1^00^not landed\n")
    assert sorted(read_feed_files(spark, folder).collect()) == [
        ("a b.csv", n, "03", '"x^') for n in line_numbers
    ]


def test_unsafe_file_names_round_trip_without_path_traversal(spark, tmp_path, folder):
    names = ["../a.csv", ".csv", "_a +%.csv", "c:/a.csv"]
    lines_df = spark.createDataFrame(pa.table({"name": names})).selectExpr(
        "name", "1 AS line_no", "'1^00^x' AS text"
    )
    write_named_files(lines_df, f"{folder}/in")
    assert {file.parent for file in tmp_path.rglob("*.csv")} == {tmp_path / "in"}
    assert (
        sorted(
            row.file_name for row in read_feed_files(spark, f"{folder}/in").collect()
        )
        == names
    )


def test_named_file_is_sorted_and_never_overwritten(spark, tmp_path, folder):
    (tmp_path / "0.csv").write_text("landed")
    lines_df = spark.range(4).selectExpr(
        "concat(id % 2, '.csv') AS name", "-id AS line_no", "string(id) AS text"
    )
    write_named_files(lines_df, folder)
    contents = {file.name: file.read_text() for file in tmp_path.glob("[!.]*")}
    assert contents == {"0.csv": "landed", "1.csv": "3\n1\n"}


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("t")
    spark.range(5).write.parquet(
        f"{table.path}/_temporary/0/task_202401010000_0001_m_000000"
    )
    table.append(spark.range(5))
    assert table.read().count() == 5


def test_scratch_storage_uses_shared_folder_and_is_cleaned_up(spark):
    with storage.Scratch(spark) as scratch:
        file = Path(
            urlparse(scratch.keep(spark.range(1).coalesce(1)).inputFiles()[0]).path
        )
        assert file.exists() and file.is_relative_to(
            urlparse(storage.get_shared_folder(spark)).path
        )
    assert not file.parent.parent.exists()


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    def materialize_file():
        return Path(
            urlparse(
                storage.materialize(spark.range(1).coalesce(1)).inputFiles()[0]
            ).path
        )

    existing_file = materialize_file()
    with storage.scratch_scope():
        scoped_files = [materialize_file(), *run_concurrently(spark, materialize_file)]
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and materialize_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_overridden_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 1, "spark.sql.files.openCostInBytes": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.getAll == original_conf


def test_report_is_created_as_single_file_and_overwritten_on_rerun(spark, tmp_path):
    names = [
        "a.csv",
        "_ñ:/.csv",
        *(f"b{chr(code)}.csv" for code in range(1, 128) if not chr(code).isalnum()),
    ]

    def generate_reports(*counts):
        lines_df = spark.createDataFrame(
            [(name, count) for name in names for count in counts],
            "file_name string, n int",
        )
        write_reports(lines_df, str(tmp_path), lines_df.limit(0))
        return [
            file.read_text()
            for file in tmp_path.glob("file_name=*/*")
            if file.suffix == ".csv"
        ]

    assert generate_reports(10, 9) == ["9\n10\n"] * len(names)
    assert len(list(tmp_path.glob("*/*"))) == len(names)
    assert generate_reports(3) == ["3\n"] * len(names)
