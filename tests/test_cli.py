"""Tests for CLI commands not already covered by the load and streaming tests."""

import pytest

from settlemill.cli import main
from tests.support import write_feed_file, make_lot, number_lines, stored, write_tables


def test_list(capsys):
    assert main(["list"]) == 0
    assert "reconcile_counts" in capsys.readouterr().out


def test_job_accepts_typed_options(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "job",
                "latest_step_results",
                odd_tables,
                "count=3",
                "--save",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert [row["position"] for row in stored(tmp_path)] == [1, 2, 3]
    with pytest.raises(SystemExit, match="it takes: count"):
        main(["job", "latest_step_results", odd_tables, "rows=3"], spark)


def test_stage_overwrites_table_and_reads_column_names_from_header(spark, tmp_path):
    csv_path = tmp_path / "staged.csv"
    for text in ("old\n1\n", 'code|note\n007| "a" \n\n8|""|surplus\n9\n'):
        csv_path.write_text(text)
        assert main(["stage", str(csv_path), "lt_test", "notes"], spark) == 0
    rows = spark.table("lt_test.notes").select("code", "note").collect()
    assert sorted(rows) == [("007", ' "a" '), ("8", None), ("9", None)]


def test_published_tables_are_queryable_and_reflect_later_loads(
    spark, tmp_path, capsys
):
    for day in (20240116, 20240216):
        data_dir = write_tables(
            tmp_path / str(day), feed_lines=number_lines(f"{day}.csv", make_lot(day))
        )
        main(["job", "load_lot_totals", data_dir, f"output={tmp_path}/out"], spark)
        main(["publish", f"{tmp_path}/out", "test"], spark)
    published_tables = capsys.readouterr().out.split()[-5:]
    history_tables = ["audit", "finished_loads", "lot_totals", "started_loads"]
    assert published_tables == [
        "lt_test.lot_totals",
        *(f"te_test.{table}" for table in history_tables),
    ]
    assert [
        spark.table(f"{layer}_test.lot_totals").count() for layer in ("lt", "te")
    ] == [1, 2]


def test_monthly_archive_is_restored_byte_for_byte(spark, tmp_path):
    lines = number_lines("año 1.csv", make_lot(name="PEÑA")) + number_lines(
        "later.csv", make_lot(20240216)
    )
    main(
        [
            "job",
            "feed_monthly_archive",
            write_tables(tmp_path, feed_lines=lines),
            f"output={tmp_path}/out",
        ],
        spark,
    )
    main(["restore", f"{tmp_path}/out", "2024-01", f"{tmp_path}/again ñ"], spark)
    write_feed_file(tmp_path, "año 1.csv", make_lot(name="PEÑA"))
    (restored,) = tmp_path.glob("again ñ/feed/*")
    assert restored.read_bytes() == (tmp_path / "feed" / restored.name).read_bytes()
