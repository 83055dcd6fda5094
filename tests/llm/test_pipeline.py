"""End-to-end pipeline tests on a corpus with synthetic spam and duplicates."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset

CONFLICTING_COLUMNS = "kept clean_text score id component_id size copies target length weight place".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(21)
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_prose(rng, 1000) for _ in range(100)] + [
        generate_prose(rng, 50_000, 10**6)
    ]
    texts_by_category = {
        "clean": clean_texts,
        "with menu": ["Home | News | Contact\n" + generate_prose(rng, 200)],
        "odd": EDGE_CASE_TEXTS,
        "menu": [" | ".join(generate_prose(rng, 100).split()) for _ in range(10)],
        "spam": [
            generate_prose(rng, 1000).replace(", ", " cheap pills here, ")
            for _ in range(40)
        ],
        "copy": [
            clean_texts[0],
            clean_texts[1].replace(" ", "  "),
            clean_texts[-1] + " More.",
        ],
    }
    rows = [
        (category, text)
        for category, texts in texts_by_category.items()
        for text in texts
    ]
    docs = [
        (n, text, category, ["a", "b", None][n % 3], len(text or ""))
        for n, (category, text) in enumerate(rows)
    ]
    docs += [docs[5], (None, generate_prose(rng, 100), None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    add_conflicting_columns(
        table(spark, schema, docs), *CONFLICTING_COLUMNS
    ).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (n, int(category not in ("menu", "spam")))
        for n, (category, _) in enumerate(rows)
    ]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )

    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], str(folder)).write.parquet(f"{folder}/{name}")
        tables.append(spark.read.parquet(f"{folder}/{name}"))
    return SimpleNamespace(
        folder=str(folder), tables=tables, rows=[df.collect() for df in tables]
    )


def test_each_filter_removes_only_its_target_categories(corpus):
    category_counts = [
        Counter(row.lang for row in rows if row.doc_id is not None)
        for rows in corpus.rows[1:4]
    ]
    assert category_counts == [
        {"clean": 102, "with menu": 1, "spam": 40, "copy": 3},
        {"clean": 102, "with menu": 1, "copy": 3},
        {"clean": 101, "with menu": 1},
    ]


def test_preserves_schema_and_removes_only_low_quality_lines(corpus):
    assert all(df.schema == corpus.tables[0].schema for df in corpus.tables[:-1])
    originals = {row.doc_id: row for row in corpus.rows[0]}
    (changed,) = [row for row in corpus.rows[3] if row != originals[row.doc_id]]
    assert changed.text == originals[changed.doc_id].text.partition("\n")[
        2
    ] and changed.n_chars == len(changed.text)
    assert set(corpus.rows[4]) <= set(corpus.rows[3])


def test_mix_matches_source_weights_and_every_copy_is_packed(corpus):
    words_by_source = Counter()
    words_by_doc = Counter()
    packed_words_by_doc = Counter()
    for row in corpus.rows[4]:
        words_by_source[row.source] += len(words_of(row.text))
        words_by_doc[row.doc_id] += len(words_of(row.text))
    for piece in corpus.rows[5]:
        packed_words_by_doc[piece.doc_id] += piece.length
    one_sixth = sum(len(words_of(row.text)) for row in corpus.rows[3]) / 6
    assert words_by_source == pytest.approx(
        {"a": one_sixth, "b": 2 * one_sixth, None: 3 * one_sixth}, abs=500
    )
    assert packed_words_by_doc == words_by_doc


def test_full_run_matches_stage_by_stage_run(spark, corpus):
    assert to_multiset(corpus_pipeline.run(spark, corpus.folder)) == to_multiset(
        corpus.tables[-1]
    )


def test_failed_build_resumes_and_outputs_all_mixed_words(
    spark, corpus, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('stopped') IS NULL")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build(spark, corpus.folder, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        name for name, _ in stages[:2]
    }

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, failing_stage) for name, _ in stages[:2]] + stages[2:],
    )
    sequences = corpus_pipeline.build(spark, corpus.folder, str(tmp_path)).collect()
    expected_counts = Counter(
        word for row in corpus.rows[4] for word in words_of(row.text)
    )
    assert Counter(word for row in sequences for word in row.tokens) == expected_counts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    edge_case_df = corpus.tables[0].filter(
        "lang = 'odd' OR doc_id IS NULL OR doc_id = 5"
    )
    assert stage(spark, edge_case_df, corpus.folder).collect()
    assert stage(spark, edge_case_df.limit(0), corpus.folder).collect() == []
