"""Tests for exporting settlement documents in parts."""

from itertools import groupby

import pyarrow as pa

from settlemill.operators.blocks import BLOCK_LINES_SETTING
from settlemill.plans.loading.enriched import (
    settlement_document_parts,
    settlement_documents,
)
from tests.support import assert_matches_sql_definition, create_session


def test_parts_have_bounded_size_and_merge_into_full_documents(spark, odd_tables):
    parts = settlement_document_parts(
        create_session(spark, {BLOCK_LINES_SETTING: 3}), odd_tables
    )
    table = parts.orderBy("file_name", "id", "part").drop("part").toArrow()
    parts, documents = table.to_pylist(), []
    for _, (document, *remaining_parts) in groupby(
        parts, key=lambda part: (part["file_name"], part["id"])
    ):
        for part in remaining_parts:
            document = document | {
                name: document[name] + part[name]
                for name in ("main_total", "workers", "payments")
            }
        documents.append(document)
    assert (
        max(len(part["workers"]) for part in parts)
        <= 5
        < max(len(doc["workers"]) for doc in documents)
    )
    assert_matches_sql_definition(
        settlement_documents, odd_tables, pa.Table.from_pylist(documents, table.schema)
    )
