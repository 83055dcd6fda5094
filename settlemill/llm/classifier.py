"""A Naive Bayes SVM (NBSVM) text classifier (Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented by binary hashed n-gram features in two families: word unigrams and bigrams, and word-shape
n-grams up to length three. Shape features generalize case, punctuation and word repetition to unseen words. Features
are scaled by their log-count ratios and L2-normalized per family. A linear SVM is trained with hinge loss using dual
coordinate descent (Hsieh et al., 2008), and its output is calibrated to probabilities by Platt scaling on
cross-validated margins (Platt, 1999).

The model has a fixed size and is trained on a bounded sample. Scoring reads every text in full and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.sql import to_aliased_columns
from settlemill.llm.arrays import to_bytes_and_offsets, to_list_array, hash_rows, owners
from settlemill.llm.columns import column, deterministic_uniform
from settlemill.llm.words import (
    split_words,
    iter_text_chunks,
    sanitize_utf8,
    text_or_empty,
)

_FAMILY_BITS = 19
FEATURES = 2 << _FAMILY_BITS
_CHUNK_BYTES = 2 << 20
_NUM_FOLDS = 3
_MODEL_SCHEMA = "ratios array<float>, weights array<float>, bias double"


@dataclass(frozen=True)
class TextClassifier:
    """A fitted NBSVM model. Per-feature log-count ratios and weights, plus ``bias``, give the log odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written to ``path`` by ``save``."""
        return cls.of_row(spark.read.parquet(path).toArrow())

    @classmethod
    def of_row(cls, table: pa.Table) -> Self:
        """Deserialize a classifier from a single-row Arrow table."""
        ratios, weights = (
            table[name][0].values.to_numpy() for name in ("ratios", "weights")
        )
        return cls(ratios, weights, table["bias"][0].as_py())

    def to_row(self) -> pa.Table:
        """Serialize the classifier to a single-row Arrow table readable by ``of_row``."""
        ratios, weights = (
            to_list_array(values, np.array([0, FEATURES]))
            for values in (self.ratios, self.weights)
        )
        return pa.table({"ratios": ratios, "weights": weights, "bias": [self.bias]})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as Parquet for reuse on other corpora. ``path`` must not already exist."""
        spark.createDataFrame(self.to_row(), _MODEL_SCHEMA).write.parquet(path)

    def score(
        self, docs_df: DataFrame, text_column: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add or replace column ``name`` with the predicted probability of label 1.

        Scores depend only on the text, so duplicate rows get the same score. Null and empty texts are scored
        using only the bias.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            ratios, weights, bias = broadcast_model.value
            margins = [np.zeros(0)]
            for chunk in iter_text_chunks(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES
            ):
                rows, features = extract_binary_features(chunk["text"])
                margins.append(
                    np.bincount(
                        rows,
                        _normalize_features(rows, features, ratios) * weights[features],
                        len(chunk),
                    )
                )
            return pa.array(_sigmoid(np.concatenate(margins) + bias))

        return docs_df.withColumn(name, predict_probability(text_or_empty(text_column)))


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 10_000,
    max_example_bytes: int = 48 << 20,
    cost: float = 1.0,
    seed: int = 0,
) -> TextClassifier:
    """Train a binary classifier on ``docs_df`` joined to ``labels_df`` by ID, with ``label_column`` as the target.

    Training uses a seeded sample of untruncated texts, capped at ``max_examples`` texts or about
    ``max_example_bytes``, whichever is reached first. ``cost`` is the SVM parameter C, which weights the hinge
    loss against the regularization term.

    Rows without an ID, a matching document or a label of 0 or 1 are ignored. Duplicate IDs are reduced to one
    example with the minimum label and text. With no examples, every score is 0.5; with only one class, all scores
    favor that class.
    """
    texts_df = docs_df.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sample_df = (
        labels_df.select(
            column(id_column).alias("id"),
            column(label_column).try_cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(*to_aliased_columns(label="min(label)"))
        .join(texts_df.select("id"), "id", "left_semi")
        .withColumn("draw", deterministic_uniform(seed, "id"))
        .orderBy("draw")
        .limit(max_examples)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        signs = []
        remaining_bytes = max_example_bytes
        for chunk in iter_text_chunks(batches, min(_CHUNK_BYTES, max_example_bytes)):
            if remaining_bytes > 0:
                rows, features = extract_binary_features(chunk["text"])
                examples += np.split(
                    features, np.searchsorted(rows, np.arange(1, len(chunk)))
                )
                signs += [2 * label - 1 for label in chunk["label"].to_pylist()]
                remaining_bytes -= chunk["text"].nbytes
        yield from TextClassifier(
            *_fit_calibrated(examples, np.array(signs, float), cost, seed)
        ).to_row().to_batches()

    train_df = (
        texts_df.join(F.broadcast(sample_df), "id")
        .groupBy("draw", "label")
        .agg(*to_aliased_columns(text="min(text)"))
    )
    model_table = (
        train_df.repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .toArrow()
    )
    if not len(model_table):
        return TextClassifier(
            np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0
        )
    return TextClassifier.of_row(model_table)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs for ``texts`` as two parallel arrays."""
    words, offsets = split_words(sanitize_utf8(texts))
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    word_rows = owners(offsets)
    lowercase_vocab = pc.utf8_lower(words.dictionary).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )[word_ids]
    shapes = 2 * _word_shapes(words.dictionary)[word_ids]
    shapes[1:] += (word_ids[1:] == word_ids[:-1]) & (word_rows[1:] == word_rows[:-1])

    keys = []
    for family, (tokens, max_n) in enumerate([(hashes, 2), (shapes, 3)]):
        for n in range(1, max_n + 1):
            count = max(len(tokens) - n + 1, 0)
            buckets = hash_rows(
                *(tokens[i : i + count] for i in range(n))
            ) >> np.uint64(64 - _FAMILY_BITS)
            ngram_keys = (
                2 * word_rows[:count] + family
            ) << _FAMILY_BITS | buckets.view(np.int64)
            keys.append(ngram_keys[word_rows[:count] == word_rows[n - 1 :]])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> (_FAMILY_BITS + 1), (keys & (FEATURES - 1)).astype(np.int32)


def log_count_ratios(examples: Sequence[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class +1 to class -1, with add-one smoothing.

    Features that occur in only one example would leak its label, so they get a ratio of 0, as unseen features do.
    """
    counts = np.zeros((2, FEATURES), np.float32)
    for features, sign in zip(examples, signs):
        counts[int(sign > 0), features] += 1
    has_min_count = counts.sum(axis=0) > 1
    smoothed = counts[:, has_min_count] + 1
    negative_log_probs, positive_log_probs = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    ratios = np.zeros(FEATURES, np.float32)
    ratios[has_min_count] = positive_log_probs - negative_log_probs
    return ratios


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    seed: int,
    tolerance: float = 0.05,
    max_passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Each example is a sparse vector of (feature indices, values). Each step solves exactly for one example's
    Lagrange multiplier. A shrinking heuristic skips examples well outside the margin until the active set
    converges, then a full pass confirms convergence.
    """
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    multipliers = np.zeros(len(examples))
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(seed)
    active = np.arange(len(examples))
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active):
            features, values = examples[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            step = (
                min(max(multipliers[i] - gradient / hessian_diag[i], 0), cost)
                - multipliers[i]
            )
            if step:
                multipliers[i] += step
                weights[features] += np.float32(step * signs[i]) * values
                bias += step * signs[i]
                max_violation = max(max_violation, abs(gradient))
            if multipliers[i] or gradient < tolerance:
                next_active.append(i)
        if max_violation < tolerance and len(active) == len(examples):
            break
        active = (
            np.arange(len(examples))
            if max_violation < tolerance
            else np.array(next_active, int)
        )
    return weights, float(bias)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's leading and trailing punctuation, case and all-digits flag as an integer."""
    data, offsets = to_bytes_and_offsets(words)
    punctuation_codes = np.array(
        [code if code < 128 and not chr(code).isalnum() else 0 for code in range(256)]
    )
    shapes = (
        punctuation_codes[data[offsets[:-1]]] << 7
        | punctuation_codes[data[offsets[1:] - 1]]
    )
    for predicate in (
        "utf8_is_upper",
        "utf8_is_title",
        "utf8_is_lower",
        "utf8_is_digit",
    ):
        shapes = 2 * shapes + pc.call_function(predicate, [words]).to_numpy(
            zero_copy_only=False
        )
    return shapes


def _normalize_features(
    rows: np.ndarray | int, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per row and feature family."""
    values = ratios[features]
    group_ids = 2 * rows + (features >> _FAMILY_BITS)
    norms = np.sqrt(np.bincount(group_ids, values * values)).astype(np.float32)
    return values / np.maximum(norms, 1e-9)[group_ids]


def _fit_calibrated(
    examples: Sequence[np.ndarray], signs: np.ndarray, cost: float, seed: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the ratios, weights and bias, calibrated so that a margin is the log odds of class +1."""

    def fit_subset(train_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        train_examples = [examples[i] for i in train_indices]
        ratios = log_count_ratios(train_examples, signs[train_indices])
        vectors = [
            (features, _normalize_features(0, features, ratios))
            for features in train_examples
        ]
        return ratios, *dual_coordinate_descent(
            vectors, signs[train_indices], cost, seed
        )

    indices_by_class = np.argsort(signs, kind="stable")
    margins = np.zeros(len(examples))
    for fold in range(_NUM_FOLDS):
        held_out = indices_by_class[fold::_NUM_FOLDS]
        ratios, weights, bias = fit_subset(np.setdiff1d(indices_by_class, held_out))
        margins[held_out] = [
            _normalize_features(0, examples[i], ratios) @ weights[examples[i]] + bias
            for i in held_out
        ]
    slope, intercept = _fit_sigmoid(margins, signs > 0)
    if slope < 0:
        slope, intercept = _fit_sigmoid(np.zeros_like(margins), signs > 0)
    ratios, weights, bias = fit_subset(indices_by_class)
    return ratios, np.float32(slope) * weights, slope * bias + intercept


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept with damped Newton steps. Label smoothing keeps both finite."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - predicted))
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
