"""Tests for reading landing files with real-world formatting issues. The malformed lines are synthetic."""

import pytest

from settlemill import replay, storage
from settlemill.plans.loading.staged import stage_files
from settlemill.sources.landing import (
    NoFeedFilesError,
    read_control_files,
    read_feed_files,
)
from tests.support import make_arrow_table, create_session


def test_feed_reader_handles_bom_mixed_line_endings_and_encodings(spark, tmp_path):
    content = (
        '\ufeff1^00^"a"^b\\ \r\n\r\n2^^\n3\nx^03^ñ\n'.encode()
        + "4^03^PEÑA".encode("latin-1")
    )
    (tmp_path / "a.csv").write_bytes(content)
    assert read_feed_files(spark, str(tmp_path)).drop("file_name").collect() == [
        (1, "00", '"a"^b\\ '),
        (2, None, None),
        (3, None, None),
        (None, "03", "ñ"),
        (4, "03", "PEÑA"),
    ]


def test_control_reader_handles_missing_and_extra_fields(spark, tmp_path):
    (tmp_path / "FECHa.TXT").write_bytes(b'"TITLE\r\n035300^ 1^2^3^4^5^OK^more\r\n')
    (tmp_path / "FECHa.bak").write_text("035300^9\n")
    assert read_control_files(spark, str(tmp_path)).collect() == [
        ("FECHa.TXT", '"TITLE', *[None] * 6),
        ("FECHa.TXT", "035300", " 1", "2", "3", "4", "5", "OK"),
    ]


@pytest.mark.parametrize("header", ["", "   ", "wrong|names", "1|E"])
def test_staging_treats_only_first_line_as_header(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(f'{header}\n1|E\n\t\n   \n\n1|E\n2|""|surplus\n')
    (tmp_path / "only header.csv").write_text("3|E\n")
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": 8}
    )
    rows = stage_files(
        small_split_session, str(tmp_path), "lt_test", "headers", ["nss", "employer"]
    ).collect()
    assert sorted(rows) == [
        ("a.csv", "\t", None),
        ("a.csv", "1", "E"),
        ("a.csv", "1", "E"),
        ("a.csv", "2", None),
    ]


def test_blank_header_requires_explicit_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n1|E\n")
    with pytest.raises(ValueError, match="columns must be given"):
        stage_files(spark, str(tmp_path), "lt_test", "unnamed")


def test_feed_folder_is_required_and_control_folder_is_optional(spark, tmp_path):
    with pytest.raises(NoFeedFilesError):
        read_feed_files(spark, str(tmp_path / "feed"))
    assert read_control_files(spark, str(tmp_path / "control")).isEmpty()


def test_non_ascii_file_names_are_not_silently_skipped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "has_unicode_names", lambda spark: False)
    lines = [("año.csv", 1, "00", "x")]
    replay.write_feed_files(
        spark.createDataFrame(make_arrow_table("feed_lines", lines)), str(tmp_path)
    )
    assert read_feed_files(spark, str(tmp_path)).collect() == lines
    (tmp_path / "envío.csv").write_text("1^00^x")
    with pytest.raises(OSError, match="UTF-8 locale"):
        read_feed_files(spark, str(tmp_path))
