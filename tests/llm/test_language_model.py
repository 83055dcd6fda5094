import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlemill.llm import language_model, vocabulary
from settlemill.llm.arrays import argsort_rows
from settlemill.llm.elias_fano import EliasFano, encode_sorted
from settlemill.llm.language_model import LanguageModel, fit_language_model
from settlemill.llm.ngram_blocks import ShardedNgrams
from settlemill.llm.ngram_trie import (
    build_trie,
    codebook,
    distinct_rows,
    lookup_ngrams,
    quantise,
)
from settlemill.llm.varint import decode_runs, encode_runs
from settlemill.storage import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
    words_of,
)


class ReferenceLanguageModel:
    """Dict-based interpolated absolute discounting. Probabilities are exact unless ``quantised`` as in the tries."""

    def __init__(self, texts, order, discount, quantised):
        self.order = order
        self.discount = discount
        self.rounded = quantised
        self.successors = defaultdict(Counter)
        for history, token in (ngram for text in texts for ngram in self.steps(text)):
            for size in range(len(history) + 1):
                self.successors[history[len(history) - size :]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.successors.items()
        }
        self.decades = math.log10(100 * self.totals[()])
        self.values = codebook(self.decades)

    def steps(self, text):
        tokens = ("", *words_of(text, lower=True), "")
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def stored(self, value):
        return (
            self.values[quantise(np.array(value), self.decades)]
            if self.rounded and value
            else value
        )

    def probability(self, history, token):
        prob = (self.successors[()][token] + 0.1) / (
            self.totals[()] + 0.1 * (len(self.successors[()]) + 1)
        )
        for context in (history[-size:] for size in range(1, len(history) + 1)):
            if total := self.totals.get(context):
                counts = self.successors[context]
                discounted = max(counts[token] - self.discount, 0) / total
                backoff = self.discount * len(counts) / total
                prob = self.stored(discounted) + self.stored(backoff) * prob
        return min(prob, 1)

    def row(self, text):
        ngrams = self.steps(text)
        num_known = sum(token in self.successors[()] for _, token in ngrams)
        unigram_score = sum(
            math.log10(self.probability((), token)) for _, token in ngrams
        )
        return (
            len(ngrams),
            num_known,
            unigram_score,
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def score_texts(model, spark, texts, **options):
    return np.array(
        [
            row[1:]
            for row in sorted(model.score(documents(spark, texts), **options).collect())
        ]
    )


@pytest.mark.parametrize("top", [1, 3, 200, 10**4, 2**45])
@pytest.mark.parametrize("count", [1, 64, 1500])
def test_elias_fano_lookups_match_uncompressed_array(count, top):
    rng = np.random.default_rng(count)
    values = np.sort((rng.random(count) ** 3 * top).astype(np.int64))
    arrays = encode_sorted("values", values)
    encoded = EliasFano("values", arrays)
    assert (encoded.at(np.arange(count)) == values).all()
    targets = np.concatenate([values, values + 1, rng.integers(0, 2 * top, 500)])
    indices, found = encoded.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all() and (
        found == np.isin(targets, values)
    ).all()
    assert (
        8 * sum(array.nbytes for array in arrays.values())
        < count * (max(math.log2(top / count), 0) + 5) + 500
    )


def test_varints_round_trip_for_any_slice_of_runs():
    values = np.array([0, 127, 128, 2**14 - 1, 2**14, 5, 2**31, 2**62])
    runs = encode_runs(values, np.array([0, 3, 3, 8]))
    assert (
        decode_runs(runs).tolist() == values.tolist()
        and decode_runs(runs[1:]).tolist() == values[3:].tolist()
    )
    assert [len(run) for run in runs.to_pylist()] == [4, 0, 20] and not len(
        decode_runs(runs[1:2])
    )


def test_distinct_rows_ranks_rows_too_wide_for_one_integer():
    columns = np.random.default_rng(11).choice([0, 5, 2**40], (4, 300))
    rows, ranks = distinct_rows(list(columns))
    assert (columns[:, rows] == np.unique(columns, axis=1)).all() and (
        columns[:, rows][:, ranks] == columns
    ).all()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_model_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(
        language_model, "_QUESTIONS_PER_TASK", 100 if order == 3 else 10**6
    )
    rng = random.Random(12)
    skewed = [
        " ".join(f"of the {word}" for word in generate_prose(rng, 100).split())
        for _ in range(15)
    ]
    training = (
        [generate_prose(rng, rng.randrange(200), 300) for _ in range(60)]
        + skewed
        + EDGE_CASE_TEXTS
        + skewed[:3]
    )
    texts = training + [generate_prose(rng, 150) for _ in range(10)]
    fit_language_model(
        documents(spark, training),
        str(tmp_path),
        order,
        0.75,
        shard_tokens=700,
        block_bytes=3000,
    )
    assert len(list(tmp_path.glob("*.trie"))) > 10
    actual = score_texts(
        LanguageModel(spark, str(tmp_path)), spark, texts, block_bytes=5000
    )
    quantised, exact = (
        ReferenceLanguageModel(training, order, 0.75, is_quantised)
        for is_quantised in (True, False)
    )
    assert actual == pytest.approx(
        np.array([quantised.row(text) for text in texts]), rel=1e-9
    )
    assert actual[:, 3].sum() == pytest.approx(
        sum(exact.row(text)[3] for text in texts), rel=0.005
    )
    history = ("of", "the", "of")[: order - 1]
    assert sum(
        exact.probability(history, token)
        for token in [*exact.successors[()], "unknown"]
    ) == pytest.approx(1)


def test_held_out_text_scores_above_shuffled_and_unigram_baselines(spark, tmp_path):
    rng = random.Random(13)
    phrases = [generate_prose(rng, 4) for _ in range(50)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(60)]
    model = fit_language_model(documents(spark, texts[1:]), str(tmp_path))
    held_out, shuffled = score_texts(
        model, spark, [texts[0], " ".join(rng.sample(texts[0].split(), 120))]
    )
    assert (
        held_out[2] == pytest.approx(shuffled[2])
        and shuffled[3] < held_out[2] < held_out[3] / 0.6
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    long_text = generate_prose(random.Random(14), 300_000)
    docs = table(
        spark,
        "doc_id string, text string",
        [("a", "x y"), ("a", "x y"), (None, None), ("b", long_text)],
    )
    docs = add_conflicting_columns(docs, "id", "block", "words", "score")
    model = fit_language_model(docs, str(tmp_path / "model"), block_bytes=1000)
    null_row, first, second, long_row = model.score(docs).orderBy("doc_id").collect()
    assert (
        null_row.n_tokens,
        first.n_tokens,
        long_row.n_known,
        model.train_tokens,
    ) == (1, 3, 300_001, 300_008)
    assert first == second and model.score(docs.limit(0)).collect() == []
    with pytest.raises(FileExistsError):
        fit_language_model(docs, str(tmp_path / "model"))
    untrained = fit_language_model(docs.limit(0), str(tmp_path / "empty"))
    assert score_texts(untrained, spark, ["x y"]).tolist() == [[3, 0, 0, 0]]


def test_corpus_is_read_once_for_training_and_scoring(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vocabulary, "_WORDS_PER_BUCKET", 200)
    rng = random.Random(15)
    rows_read = spark.sparkContext.accumulator(0)
    texts = [
        "only held out " * 300,
        *(generate_prose(rng, rng.randrange(200), 300) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts)
    held_out = F.when(F.col("doc_id") % 4 == 0, True)
    reference = ReferenceLanguageModel(
        [row.text for row in docs.filter(held_out.isNull()).collect()], 3, 0.75, True
    )
    with Scratch(spark) as scratch:
        options = {
            "shard_tokens": 700,
            "block_bytes": 3000,
            "held_out": held_out,
            "keep_in": scratch,
        }
        model = fit_language_model(
            docs.mapInArrow(count_rows, docs.schema), str(tmp_path), 3, 0.75, **options
        )
        scores = model.score(model.texts)
        with pytest.raises(ValueError, match="another model"):
            model.score(language_model.EncodedTexts(model.texts.blocks, "elsewhere"))
    actual = np.array([row[1:] for row in sorted(scores.collect())])
    assert actual == pytest.approx(
        np.array([reference.row(text) for text in texts]), rel=1e-9
    )
    assert rows_read.value == len(texts) and model.train_tokens == reference.totals[()]


def test_vocabulary_is_partitioned_into_balanced_buckets(spark):
    words = spark.range(0, 20_000, 1, 1).selectExpr(
        "concat('a-long-shared-start-', id) AS word", "id AS word_id"
    )
    sizes = [
        bucket.size for bucket in vocabulary.partition_vocabulary(words, 8).collect()
    ]
    assert len(sizes) == 8 and sum(sizes) == 20_000 and max(sizes) < 2_800


def test_batch_lookup_matches_single_lookups_without_searching_packed_bits(monkeypatch):
    rng = np.random.default_rng(16)
    ngrams = np.unique(rng.integers(1, 30, (3, 5000)), axis=1)
    counts = rng.integers(1, 4, ngrams.shape[1])
    trie = build_trie(list(ngrams), counts, np.full(len(counts), 1000), None, 7)[0]
    queries = rng.integers(0, 32, (3, 1000))
    single_results = [lookup_ngrams(trie, list(queries[:, [i]])) for i in range(300)]
    monkeypatch.setattr(
        EliasFano, "successor", lambda *_: pytest.fail("searched the packed bits")
    )
    for name, codes in lookup_ngrams(trie, list(queries)).items():
        assert codes[:300].tolist() == [result[name][0] for result in single_results]


@pytest.mark.parametrize("count", [1, 7, 1001])
def test_elias_fano_unpacks_every_bit_width(count):
    for bits in range(1, 57):
        values = np.sort(np.random.default_rng(bits).integers(0, 2**bits, count))
        encoded = EliasFano("values", encode_sorted("values", values))
        targets = np.append(values, values + 1)
        assert (encoded.unpacked().at(np.arange(count)) == values).all()
        assert np.array_equal(
            encoded.unpacked().successor(targets), encoded.successor(targets)
        )


def test_long_varint_runs_preserve_boundaries():
    values = (
        np.random.default_rng(17).integers(0, 2**62, 2**17) >> np.arange(2**17) % 62
    )
    offsets = np.array([0, 0, 5, 2**15, 2**15, 2**15 + 1, 100_000, 2**17])
    runs = encode_runs(values, offsets)
    for i in range(len(runs)):
        assert np.array_equal(
            decode_runs(runs[i : i + 1]), values[offsets[i] : offsets[i + 1]]
        )


@pytest.mark.parametrize("top", [1, 2**21, 2**62])
def test_argsort_rows_is_stable_for_any_bit_width(top):
    rng = np.random.default_rng(18)
    columns = rng.choice(rng.integers(0, top, 9), (3, 2000))
    assert np.array_equal(argsort_rows(list(columns)), np.lexsort(columns[::-1]))


def test_hash_collisions_do_not_merge_ngram_counts():
    first_words = np.array([1, 1 + 2**32, 1, 1, 1 + 2**32])
    messages = ShardedNgrams(
        np.zeros(5, np.int32), [first_words, np.full(5, 7)]
    ).messages(counted=True)
    assert sorted(
        np.repeat(decode_runs(messages["word0"]), decode_runs(messages["counts"]))
    ) == sorted(first_words)
