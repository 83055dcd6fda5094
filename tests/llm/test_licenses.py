"""Tests for license detection. The copyright holders are fictional."""

import hashlib
import re
import textwrap

from settlemill.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from settlemill.llm.licenses import read_license_folder, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns

LICENSE_TEXTS = dict(reversed(list(iter_license_texts())))
MIT = LICENSE_TEXTS["MIT"]


def run_license_scan(spark, texts, *known_licenses):
    return sorted(scan_licenses(documents(spark, texts), *known_licenses).collect())


def test_detects_every_known_license_regardless_of_line_wrapping(spark):
    names, texts = zip(*iter_license_texts())
    for width in (11, 70):
        wrapped = [textwrap.fill(text, width, break_long_words=False) for text in texts]
        assert [row.text_license for row in run_license_scan(spark, wrapped)] == list(
            names
        )


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    variants = [
        MIT,
        MIT.upper().replace("\n", "\r\n"),
        "Copyright (c) 2019-2024 Ada Example <ada@example.org>\n© Example Ltd.\n" + MIT,
        "/* Copyright 2020 Example. All rights reserved.\n"
        + textwrap.indent(MIT, " * ")
        + " */",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS"),
    ]
    assert (
        len(
            {
                (row.digest, row.text_license)
                for row in run_license_scan(spark, variants)
            }
        )
        == 1
    )
    bsd = (
        "BSD 3-Clause License\n\nCopyright (c) <year>, <owner>\nAll rights reserved.\n"
        + LICENSE_TEXTS["BSD-3-Clause"]
    )
    assert [
        (row.text_license, row.licenses) for row in run_license_scan(spark, [bsd])
    ] == [("BSD-3-Clause", ["BSD-3-Clause"])]


def test_changed_added_or_missing_words_prevent_match(spark):
    modified = [
        MIT.replace("without restriction", "with restriction"),
        MIT + "Not for evil.",
        MIT[:-12],
    ]
    modified.append("Not released under the MIT License.")
    assert [
        (row.text_license, row.licenses) for row in run_license_scan(spark, modified)
    ] == [(None, [])] * 4


def test_detects_notices_on_any_line_of_long_text(spark):
    notices = [
        "Licenced under CC BY-NC 4.0",
        "© 2024 Example. All rights reserved.",
        "// SPDX-License-Identifier: MIT",
    ]
    (row,) = run_license_scan(
        spark, ["Some prose.\n" * 100_000 + "\n".join(notices * 2)]
    )
    assert (row.text_license, row.licenses) == (
        None,
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MIT"],
    )


def test_supports_custom_license_catalog(spark, tmp_path):
    for name, text in {
        "Own-1.0.txt": "Do as\nyou like.",
        "Same.txt": "DO AS YOU LIKE",
        "Blank.txt": "...",
    }.items():
        (tmp_path / name).write_text(text)
    rows = run_license_scan(
        spark, ["do as you like!", "", MIT], read_license_folder(spark, str(tmp_path))
    )
    assert [row.text_license for row in rows] == ["Own-1.0", None, None]
    assert rows[0].digest == hashlib.sha256(b"doasyoulike").hexdigest()


def test_handles_edge_case_rows_and_conflicting_columns_without_python_udfs(
    spark, capsys
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, MIT),
        (9, MIT),
        (9, MIT),
        (10, "-" * 2_000_000),
    ]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "id",
        "digest",
        "license",
        "part",
    )
    result_df = scan_licenses(docs)
    assert [row.text_license for row in result_df.orderBy("doc_id").collect()] == [
        "MIT",
        *[None] * 7,
        "MIT",
        None,
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert "HashJoin" in plan and not re.search("Python|Arrow", plan)
    assert scan_licenses(docs.limit(0)).collect() == []
