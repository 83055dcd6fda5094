"""Tests for the text classifier, using synthetically corrupted texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from settlemill.llm.classifier import (
    TextClassifier,
    dual_coordinate_descent,
    fit_classifier,
    extract_binary_features,
    log_count_ratios,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, good int"
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " ".join(word for word in words[:9] for _ in range(12)),
    lambda words: " ".join(
        word if i % 7 else "cheap pills" for i, word in enumerate(words)
    ),
]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [generate_prose(rng, rng.randrange(30, 300)) for _ in range(900)]
    labels = [int(rng.random() < 0.7) for _ in texts]
    return [
        text if good else rng.choice(TEXT_CORRUPTIONS)(text.split())
        for text, good in zip(texts, labels)
    ], labels


def scores(model, docs):
    return np.array(
        [row.score for row in model.score(docs).orderBy("doc_id").collect()]
    )


def test_classifies_held_out_texts_accurately(spark, corpus):
    texts, labels = corpus
    docs = documents(spark, texts)
    model = fit_classifier(
        docs, table(spark, LABELS_SCHEMA, enumerate(labels[:600])), "good"
    )
    assert np.mean((scores(model, docs) >= 0.7)[600:] == labels[600:]) > 0.98


def test_save_and_load_preserves_scores(spark, corpus, tmp_path):
    docs = documents(spark, corpus[0][:100])
    model_dir = str(tmp_path / "model")
    model = fit_classifier(
        docs, table(spark, LABELS_SCHEMA, enumerate(corpus[1][:60])), "good"
    )
    model.save(spark, model_dir)
    assert (
        scores(TextClassifier.load(spark, model_dir), docs) == scores(model, docs)
    ).all()


def test_random_labels_give_scores_near_class_prior(spark, corpus):
    rng = random.Random(6)
    docs = documents(spark, corpus[0])
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(rng.random() < 0.8)) for doc_id in range(600)],
    )
    assert scores(fit_classifier(docs, labels, "good"), docs)[600:] == pytest.approx(
        0.8, abs=0.15
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, corpus):
    texts, labels = corpus
    docs, labels = documents(spark, texts), table(
        spark, LABELS_SCHEMA, enumerate(labels)
    )
    first, second = (
        fit_classifier(docs.repartition(n), labels, "good", max_examples=40)
        for n in (1, 5)
    )
    assert (first.weights == second.weights).all() and first.bias == second.bias
    byte_limited = fit_classifier(docs, labels, "good", max_example_bytes=5000)
    assert (
        0
        < np.count_nonzero(byte_limited.ratios)
        < np.count_nonzero(first.ratios)
        < 2000
    )


def test_features_are_binary_and_do_not_cross_document_boundaries():
    def extract_feature_sets(*texts):
        row_indices, feature_ids = extract_binary_features(pa.array(texts))
        return [set(feature_ids[row_indices == i]) for i in range(len(texts))]

    assert extract_feature_sets("a b", "", "b c") == [
        *extract_feature_sets("a b"),
        set(),
        *extract_feature_sets("b c"),
    ]
    assert (
        extract_feature_sets("a b a b a")
        == extract_feature_sets("a b a b a b a")
        != extract_feature_sets("a a b b a")
    )


def test_log_count_ratios_are_smoothed():
    examples = [np.array(features) for features in ([0, 1], [0, 2], [1, 3], [1])]
    ratios = log_count_ratios(examples, np.array([1, 1, -1, -1]))
    assert ratios[:4] == pytest.approx(
        [np.log(3 / 5 / (1 / 4)), np.log(2 / 5 / (3 / 4)), 0, 0]
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(60, 3)).astype(np.float32)
    labels = np.sign(points @ [1, -2, 0.5] + 0.3 + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), p) for p in points], labels, 0.5, 0, 1e-4, 5000
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    assert (
        objective(solution)
        <= min(objective(solution + delta) for delta in rng.normal(0, 0.02, (2000, 4)))
        + 1e-3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(8), 600_000),
        "x" * 3_000_000,
    ]
    docs = table(
        spark,
        "doc_id long, text string",
        [*enumerate(texts), (3, "a"), (None, "no id")],
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (3, 1), (3, 0), (4, None), (5, 7), (6, 0), (7, 1), (None, 1), (99, 1)],
    )
    docs = add_conflicting_columns(docs, "score", "label", "id", "draw", "good")
    labels = add_conflicting_columns(labels, "text", "id")
    rows = fit_classifier(docs, labels, "good").score(docs).drop("text").collect()
    assert len(rows) == 11 and all(
        0 < row.score < 1 and row.label == "mine" for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (0, 1, 2)}) == 1

    untrained = fit_classifier(docs, labels.limit(0), "good")
    assert set(scores(untrained, docs)) == {0.5} and not len(
        scores(untrained, docs.limit(0))
    )
    assert (
        scores(fit_classifier(docs, labels.filter("good = 1"), "good"), docs) > 0.7
    ).all()
