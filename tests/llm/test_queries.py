"""Validate job outputs on the sample tables against reference SQL, the tokenizer library and the labels."""

import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from settlemill.llm import queries
from tests.llm.corpus import words_of
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    find_connected_components,
    fingerprint,
)
from tests.llm.test_token_files import encode_with_reference_tokenizer

# DuckDB has no built-in CRC-32, so compute it bit by bit in a macro.
CRC32_MACRO_SQL = """
CREATE MACRO crc32(text) AS xor(4294967295, list_reduce(
    flatten([[ascii(c) >> bit & 1 FOR bit IN range(8)] FOR c IN string_split(text, '')]),
    lambda state, bit: xor(state >> 1, xor(state & 1, bit) * 3988292384), 4294967295
))"""


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pd.read_parquet(folder / "documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def result(job, spark, folder):
    df = job(spark, str(folder))
    return df.orderBy(df.columns[:2]).toArrow().to_pandas()


def assert_matches_sql(actual, query_name, folder):
    with duckdb.connect() as connection:
        connection.execute(CRC32_MACRO_SQL)
        for view in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS SELECT * FROM '{folder}/{view}.parquet'"
            )
        sql = (Path(queries.__file__).parent / "sql" / f"{query_name}.sql").read_text()
        expected = pa.table(
            connection.sql(f"SELECT * FROM ({sql}) ORDER BY 1, 2")
        ).to_pandas()
    pd.testing.assert_frame_equal(
        actual.iloc[:, : expected.shape[1]], expected, rtol=1e-9
    )


def join_labels(df, folder):
    return df.merge(pd.read_parquet(folder / "labels.parquet"), on="doc_id")


def test_quality_verdicts_match_sql_and_labels(spark, folder):
    actual = result(queries.quality_verdicts, spark, folder)
    assert_matches_sql(actual, "quality_statistics", folder)
    labeled = join_labels(actual[~actual.base_failed], folder)
    assert (
        not actual.kept[actual.base_failed].any()
        and (labeled.kept == (labeled.quality == 1)).mean() > 0.99
    )


def test_quality_scores_predict_held_out_labels(spark, folder, texts):
    actual = result(queries.quality_scores, spark, folder)
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts.index
    ]
    held_out = join_labels(actual[actual.held_out], folder)
    assert (actual.predicted == (actual.score >= 0.7)).all() and (
        held_out.predicted == held_out.quality
    ).mean() > 0.97


def test_language_model_scores(spark, folder):
    actual = result(queries.language_model_scores, spark, folder)
    assert_matches_sql(actual, "word_scores", folder)
    assert (
        actual.base_score[actual.held_out].sum()
        < actual.score[actual.held_out].sum()
        < 0
    )


def test_url_verdicts(spark, folder):
    assert_matches_sql(
        result(queries.url_verdicts, spark, folder), "url_rule_matches", folder
    )


def test_nearest_embeddings(spark, folder):
    assert_matches_sql(
        result(queries.nearest_embeddings, spark, folder), "nearest_embeddings", folder
    )


def test_source_mix_meets_every_target(spark, folder, texts):
    actual = result(queries.source_mix, spark, folder)
    sources = actual.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert (
        list(actual["size"]) == [len(words_of(text)) for text in texts]
        and actual.copies.max() <= 3
    )
    assert sources.target.sum() == pytest.approx(actual["size"].sum())
    assert (sources.target - sources.taken).abs().max() < 1


def test_packed_sequences_preserve_word_counts(spark, folder, texts):
    actual = result(queries.packed_sequences, spark, folder)
    assert list(actual.groupby("doc_id").length.sum()) == [
        len(words_of(text)) for text in texts
    ]


def test_document_licenses_are_detected_in_texts_with_notices(spark, folder, texts):
    actual = result(queries.document_licenses, spark, folder)
    assert list(actual.licenses.map(len) > 0) == list(
        texts.str.contains("(?i)licen[cs]e|rights reserved")
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_token_file_digests(spark, folder, texts):
    actual = result(queries.token_file_digests, spark, folder)
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(queries.VOCABULARY, texts)
    ]
    assert list(zip(actual.n_tokens, actual.ids_crc32)) == [
        (len(ids), zlib.crc32(ids.tobytes())) for ids in encoded
    ]
    assert (actual.start == actual.n_tokens.cumsum() - actual.n_tokens).all()


def test_near_duplicate_groups(spark, folder, texts):
    actual = result(queries.near_duplicate_groups, spark, folder)
    hashes = [fingerprint(text) for text in texts]
    assert list(actual.fingerprint) == [f"{value:016x}" for value in hashes]
    assert list(actual.component_id) == list(
        texts.index[
            find_connected_components(
                len(hashes), find_pairs_within_distance(hashes, 4)
            )
        ]
    )
