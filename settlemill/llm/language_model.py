"""Train an unpruned n-gram language model on a full corpus and score documents with it.

Tokens are words with A-Z lowercased, plus one end token per text. Smoothing uses interpolated absolute discounting:

    p(w | context) = (count(context w) - D) / count(context) + weight(context) * p(w | shorter context)

The base case is the add-k unigram probability. The model grows with the corpus, so it is never broadcast. It is stored
as a folder containing a vocabulary table and many bounded-size Elias-Fano tries (``ngram_trie``). N-grams are sharded
by their first two words, so frequent words are spread across all shards and a single trie traversal covers all orders.
During scoring, text blocks (``ngram_blocks``) send their distinct n-grams to the shards, whose tasks memory-map the
tries and return the stored byte codes. Unigram backoff weights are looked up in the vocabulary by word ID.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.sql import to_aliased_columns
from settlemill.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    run_start_mask,
    hash_rows,
    sizes_to_offsets,
    iter_single_row_batches,
    argsort_rows,
)
from settlemill.llm.columns import column
from settlemill.llm.files import map_arrays, write_arrays
from settlemill.llm.ngram_blocks import (
    BlockNgrams,
    ShardedNgrams,
    message_schema,
    messages,
    hash_to_shards,
    build_token_blocks,
    word_columns,
    build_word_messages,
)
from settlemill.llm.ngram_trie import (
    CERTAIN,
    build_trie,
    code_names,
    codebook,
    distinct_rows,
    lookup_ngrams,
    quantise,
    dense_ranks,
)
from settlemill.llm.varint import decode_runs
from settlemill.llm.vocabulary import (
    bucket_count,
    encode_blocks,
    partition_vocabulary,
    word_counts,
)
from settlemill.operators.numbering import add_row_numbers
from settlemill.settings import overridden
from settlemill.storage import Scratch, materialize, create_empty_folder, qualified

BLOCK_BYTES = 10 << 20
_QUESTIONS_PER_TASK = 2_000_000
_MAX_VOCABULARY_BATCHES = 100

_SPARK_CONF = {
    # Every step writes its result to a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Blocks, messages and words are unique, so dictionary encoding has no benefit.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class _ModelMetadata:
    """Model metadata shared with every task.

    Word IDs are assigned by descending count, so count is a step function of ID. A corpus of N tokens has fewer than
    sqrt(2 N) steps.
    """

    folder: str
    order: int
    shards: int
    step_ids: np.ndarray
    step_counts: np.ndarray
    tokens: int
    words: int

    @property
    def decades(self) -> float:
        """The range of stored probabilities, in orders of magnitude below 1."""
        return math.log10(100 * max(self.tokens, 1))

    @property
    def id_type(self) -> type:
        return np.int32 if self.words < 2**31 else np.int64

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.step_counts[np.searchsorted(self.step_ids, word_ids, "right") - 1]

    def trie_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.trie"

    def ngrams_of_block(self, block: pa.Table | pa.RecordBatch) -> BlockNgrams:
        return BlockNgrams(block, self.order, self.shards, self.id_type)

    def ngrams_of_messages(self, shard_messages: pa.Table) -> list[np.ndarray]:
        return [
            decode_runs(shard_messages[name], self.id_type)
            for name in word_columns(self.order)
        ]


@dataclass(frozen=True)
class EncodedTexts:
    """Blocks of texts encoded with the word IDs of the model in ``folder``."""

    blocks: DataFrame
    folder: str


class LanguageModel:
    """A model saved to ``folder`` by ``fit_language_model``, with its encoded input ``texts`` if they were retained."""

    def __init__(
        self, spark: SparkSession, folder: str, texts: EncodedTexts | None = None
    ):
        self.texts = texts
        settings = (
            spark.read.schema("order int, shard_tokens long")
            .json(f"{folder}/settings")
            .first()
        )
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        self._layout = _build_model_metadata(
            self.vocabulary, qualified(spark, folder), *settings
        )
        self.train_tokens = self._layout.tokens

    def score(
        self,
        docs: DataFrame | EncodedTexts,
        id_column: str = "doc_id",
        text_column: str = "text",
        add_k: float = 0.1,
        block_bytes: int = BLOCK_BYTES,
        passes: int = 3,
    ) -> DataFrame:
        """Return each row's ID, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

        ``word_score`` uses the unigram probabilities (count + k) / (N + k (V + 1)); ``score`` uses the full model.
        The texts are split across up to ``passes`` jobs to reduce peak shuffle disk usage.
        ``docs`` is either a DataFrame or this model's ``texts``, which are already tokenized and encoded.

        Null text is treated as empty and contains only the end token. Each row is scored independently and in full,
        even if its ID is duplicated or null. Other columns are ignored. Empty input returns no rows.
        """
        spark = self.vocabulary.sparkSession
        layout = self._layout
        is_encoded = isinstance(docs, EncodedTexts)
        if is_encoded and docs.folder != layout.folder:
            raise ValueError(
                f"these texts have the word ids of another model, {docs.folder}"
            )
        with overridden(spark, _SPARK_CONF), Scratch(spark) as scratch:
            if is_encoded:
                blocks = docs.blocks
            else:
                blocks = scratch.keep(
                    build_token_blocks(
                        docs, column(id_column), text_column, F.lit(True), block_bytes
                    )
                )
            num_tokens = (
                blocks.selectExpr("explode(lengths) AS tokens")
                .agg(F.sum("tokens"))
                .first()[0]
                or 0
            )
            tasks = num_tokens / _QUESTIONS_PER_TASK
            passes = max(
                1, min(passes, int(tasks / spark.sparkContext.defaultParallelism))
            )
            splits = [
                blocks.filter(f"block % {passes} = {pass_index}")
                for pass_index in range(passes)
            ]
            num_buckets = bucket_count(
                _count_block_words(blocks) // passes + layout.words
            )
            partitioned_vocab = (
                None
                if is_encoded
                else scratch.keep(partition_vocabulary(self.vocabulary, num_buckets))
            )
            weights = scratch.keep(_build_weight_messages(self.vocabulary, num_buckets))
            scores = []
            for split in splits:
                with Scratch(spark) as pass_scratch:
                    encoded_blocks = (
                        split
                        if is_encoded
                        else pass_scratch.keep(
                            encode_blocks(split, partitioned_vocab, num_buckets)
                        )
                    )
                    word_weights = _lookup_word_weights(
                        encoded_blocks, weights, num_buckets
                    )
                    scores.append(
                        self._score_blocks(
                            encoded_blocks,
                            word_weights,
                            num_buckets,
                            tasks / passes,
                            add_k,
                        )
                    )
        return reduce(DataFrame.union, scores).withColumnRenamed("id", id_column)

    def _score_blocks(
        self,
        blocks: DataFrame,
        word_weights: DataFrame,
        num_buckets: int,
        tasks: float,
        add_k: float,
    ) -> DataFrame:
        layout = self._layout
        request_schema = f"{message_schema(layout.order)}, asker long, lane long"
        code_fields = ", ".join(f"{name} binary" for name in code_names(layout.order))
        id_type = blocks.schema["ids"].dataType.elementType.simpleString()
        responses = (
            blocks.mapInArrow(
                partial(_build_lookup_requests, layout, tasks), request_schema
            )
            .groupBy("shard", "lane")
            .applyInArrow(
                lambda requests: _serve_lookup_requests(layout, requests),
                f"asker long, shard int, {code_fields}",
            )
            .unionByName(word_weights, allowMissingColumns=True)
        )
        return materialize(
            blocks.groupBy("block")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(
                lambda block, block_responses: _interpolate(
                    layout, num_buckets, add_k, block, block_responses
                ),
                f"id {id_type}, n_tokens long, n_known long, word_score double, score double",
            )
        )


def fit_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float | None = None,
    text_column: str = "text",
    shard_tokens: int = 1_500_000,
    block_bytes: int = BLOCK_BYTES,
    held_out: Column | None = None,
    keep_in: Scratch | None = None,
    id_column: str = "doc_id",
) -> LanguageModel:
    """Count all n-grams up to ``order`` and save the model to ``folder``, which must be new or empty.

    One shard is created per ``shard_tokens`` tokens. If ``discount`` is None, each shard estimates one per order
    from its own n-grams. The distinct successors of any bigram must fit in a single task.

    Rows where ``held_out`` is true are excluded from training. If ``keep_in`` is set, all rows are retained in that
    scratch folder, identified by ``id_column``, and exposed as the model's ``texts``. This allows training on and
    scoring a corpus while reading it only once.

    Null text is treated as empty, and duplicate rows are each counted. Other columns are ignored. A model trained on
    no texts has an empty vocabulary and assigns probability 1 to every text.
    """
    if order < 2 or not (discount is None or 0.01 <= discount <= 0.99):
        raise ValueError(
            "the order must be 2 or more, and the discount from 0.01 to 0.99"
        )
    spark = docs.sparkSession
    folder = create_empty_folder(spark, folder)
    doc_id = column(id_column) if keep_in else F.lit(0)
    held_out = F.lit(held_out).eqNullSafe(True)
    with overridden(spark, _SPARK_CONF), Scratch(spark) as scratch:
        with Scratch(spark) as token_scratch:
            blocks = token_scratch.keep(
                build_token_blocks(docs, doc_id, text_column, held_out, block_bytes)
            )
            num_buckets = bucket_count(_count_block_words(blocks))
            with Scratch(spark) as rank_scratch:
                counts_df = rank_scratch.keep(word_counts(blocks, num_buckets))
                vocabulary = scratch.keep(
                    add_row_numbers(
                        counts_df,
                        [F.desc("count"), "word"],
                        "word_id",
                        scratch=rank_scratch,
                    )
                )
            partitioned_vocab = partition_vocabulary(vocabulary, num_buckets)
            blocks = (keep_in or scratch).keep(
                encode_blocks(blocks, partitioned_vocab, num_buckets)
            )
        layout = _build_model_metadata(vocabulary, folder, order, shard_tokens)
        discounted_mass = scratch.keep(_build_shards(blocks, layout, discount))
        _with_backoff_weights(vocabulary, discounted_mass, layout).write.parquet(
            f"{folder}/vocabulary"
        )
    spark.sql(f"SELECT {order} AS order, {shard_tokens} AS shard_tokens").write.json(
        f"{folder}/settings"
    )
    return LanguageModel(
        spark, folder, EncodedTexts(blocks, folder) if keep_in else None
    )


def _count_block_words(blocks: DataFrame) -> int:
    """Return the number of vocabulary lookups, which is the sum of the per-block distinct word counts."""
    return blocks.agg(F.sum("distinct_words")).first()[0] or 0


def _build_model_metadata(
    vocabulary: DataFrame, folder: str, order: int, shard_tokens: int
) -> _ModelMetadata:
    steps = (
        vocabulary.groupBy("count")
        .agg(*to_aliased_columns(first="min(word_id)", words="count(*)"))
        .toArrow()
        .sort_by("first")
    )
    counts, first_ids, words_per_step = (
        np.append(0, steps[name].to_numpy()) for name in ("count", "first", "words")
    )
    num_tokens = int(counts @ words_per_step)
    return _ModelMetadata(
        folder,
        order,
        num_tokens // shard_tokens + 1,
        first_ids,
        counts,
        num_tokens,
        int(words_per_step.sum()),
    )


def _build_shards(
    blocks: DataFrame, layout: _ModelMetadata, discount: float | None
) -> DataFrame:
    """Write each shard's trie and return messages with its discounted mass per word, in ``thousandths`` of a count.

    A hot bigram would cause skew by sending its successors from every block to one task. When a block has too many
    n-grams for one shard, they are therefore first partitioned by the full n-gram and pre-aggregated.
    """
    schema = message_schema(layout.order, "counts")
    regular_counts = blocks.mapInArrow(partial(_count, layout, False), schema)
    skewed_counts = blocks.mapInArrow(partial(_count, layout, True), schema)
    combined_counts = skewed_counts.groupBy("shard").applyInArrow(
        lambda shard_messages: _combine_and_reshard(layout, shard_messages), schema
    )
    empty_columns = (
        f"binary('') AS {name}" for name in [*word_columns(layout.order), "counts"]
    )
    shard_placeholders = blocks.sparkSession.range(0, layout.shards, 1, 1).selectExpr(
        "int(id)", "0L", *empty_columns
    )

    def build_shard(shard_messages: pa.Table) -> pa.Table:
        ngrams, counts = _sum_ngram_counts(layout, shard_messages)
        trie, words, discounted_mass = build_trie(
            ngrams, counts, layout.counts_of(ngrams[0]), discount, layout.decades
        )
        write_arrays(layout.trie_path(shard_messages["shard"][0].as_py()), trie)
        return pa.table(
            build_word_messages(
                words,
                layout.shards,
                thousandths=np.rint(1000 * discounted_mass).astype(np.int64),
            )
        )

    by_shard = (
        regular_counts.union(combined_counts).union(shard_placeholders).groupBy("shard")
    )
    return by_shard.applyInArrow(build_shard, message_schema(1, "thousandths"))


def _with_backoff_weights(
    vocabulary: DataFrame, discounted_mass: DataFrame, layout: _ModelMetadata
) -> DataFrame:
    """Add each word's backoff ``weight`` to ``vocabulary``: its discounted mass across all shards over its count."""

    def compute_weights(words: pa.Table, shard_messages: pa.Table) -> pa.Table:
        total_mass = np.bincount(
            decode_runs(shard_messages["word0"]),
            decode_runs(shard_messages["thousandths"]),
        )
        fractions = (
            total_mass[words["word_id"].to_numpy() // layout.shards]
            / 1000
            / words["count"].to_numpy()
        )
        weights = pa.array(quantise(fractions, layout.decades), pa.int32())
        return words.select(["word", "word_id", "count"]).append_column(
            "weight", weights
        )

    vocab_by_shard = vocabulary.withColumn(
        "home", F.expr(f"int(word_id % {layout.shards})")
    ).groupBy("home")
    schema = "word string, word_id long, count long, weight int"
    return vocab_by_shard.cogroup(discounted_mass.groupBy("shard")).applyInArrow(
        compute_weights, schema
    )


def _count(
    layout: _ModelMetadata, crowded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's n-gram counts for its skewed shards if ``crowded`` is true, or for its other shards if not."""
    for block in iter_single_row_batches(batches):
        ngrams = layout.ngrams_of_block(block)
        shards, *words = (
            values[: block["train_tokens"][0].as_py()]
            for values in [ngrams.shards, *ngrams.words]
        )
        shard_mask = (
            np.bincount(shards) > 2 * len(shards) / layout.shards + 4
        ) == crowded
        if not shard_mask.any():
            continue
        if not shard_mask.all():
            indices = np.flatnonzero(shard_mask.take(shards))
            shards, words = shards.take(indices), [
                values.take(indices) for values in words
            ]
        sharded_ngrams = ShardedNgrams(
            hash_to_shards(words, layout.shards) if crowded else shards, words
        )
        yield pa.record_batch(sharded_ngrams.messages(counted=True))


def _sum_ngram_counts(
    layout: _ModelMetadata, shard_messages: pa.Table
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct n-grams in the messages and their total counts."""
    ngrams = layout.ngrams_of_messages(shard_messages)
    sort_indices = argsort_rows(ngrams)
    ngrams = [words.take(sort_indices) for words in ngrams]
    run_starts = np.flatnonzero(run_start_mask(*ngrams))
    cumulative_counts = sizes_to_offsets(
        decode_runs(shard_messages["counts"]).take(sort_indices)
    )
    return [words.take(run_starts) for words in ngrams], np.diff(
        cumulative_counts.take(run_starts), append=cumulative_counts[-1]
    )


def _combine_and_reshard(layout: _ModelMetadata, shard_messages: pa.Table) -> pa.Table:
    ngrams = layout.ngrams_of_messages(shard_messages)
    shards = hash_to_shards(ngrams[:2], layout.shards)
    distinct_indices, ranks = distinct_rows([shards, *ngrams])
    counts = np.bincount(ranks, decode_runs(shard_messages["counts"])).astype(np.int64)
    return pa.table(
        messages(
            shards[distinct_indices],
            [words[distinct_indices] for words in ngrams],
            counts=counts,
        )
    )


def _build_weight_messages(vocabulary: DataFrame, num_buckets: int) -> DataFrame:
    """Pack the ``weight`` of every word ID into messages partitioned across ``num_buckets`` buckets."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(pa.concat_batches, batched(batches, _MAX_VOCABULARY_BATCHES)):
            word_ids = words["word_id"].to_numpy()
            weights = words["weight"].to_numpy()
            yield pa.record_batch(
                build_word_messages(word_ids, num_buckets, weight=weights)
            )

    return vocabulary.select("word_id", "weight").mapInArrow(
        build_messages, message_schema(1, "weight")
    )


def _lookup_word_weights(
    blocks: DataFrame, weights: DataFrame, num_buckets: int
) -> DataFrame:
    """Look up each block's backoff weights in the output of ``_build_weight_messages``.

    Returns one row per block and queried bucket, with one byte per in-vocabulary word.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            word_ids = decode_runs(block["word_id"])
            requests = build_word_messages(word_ids[word_ids > 0], num_buckets)
            yield pa.record_batch(
                requests
                | {"asker": np.full(len(requests["shard"]), block["block"][0].as_py())}
            )

    def serve_requests(requests: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        words = decode_runs(bucket_weights["word0"])
        codes = np.zeros(words.max() + 1, np.uint8)
        codes[words] = decode_runs(bucket_weights["weight"])
        matched_codes = to_binary_array(
            codes[decode_runs(requests["word0"])],
            sizes_to_offsets(requests["size"].to_numpy()),
        )
        return pa.table(
            {
                "asker": requests["asker"],
                "shard": requests["shard"],
                "weights0": matched_codes,
            }
        )

    requests = (
        blocks.select("block", "word_id")
        .mapInArrow(build_requests, f"{message_schema(1)}, asker long")
        .groupBy("shard")
    )
    return requests.cogroup(weights.groupBy("shard")).applyInArrow(
        serve_requests, "asker long, shard int, weights0 binary"
    )


def _build_lookup_requests(
    layout: _ModelMetadata, tasks: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's n-gram lookup requests, salted by the ``lane`` column.

    Any task can memory-map any trie, so a shard's number of salts is its fraction of the lookups times ``tasks``.
    """
    for block in iter_single_row_batches(batches):
        ngrams = layout.ngrams_of_block(block)
        requests = ShardedNgrams(ngrams.shards, ngrams.words).messages()
        num_salts = np.ceil(
            tasks * requests["size"].to_numpy() / len(ngrams.shards)
        ).astype(np.uint64)
        block_ids = np.full(len(num_salts), block["block"][0].as_py())
        yield pa.record_batch(
            requests
            | {
                "asker": block_ids,
                "lane": (hash_rows(block_ids) % num_salts).astype(np.int64),
            }
        )


def _serve_lookup_requests(layout: _ModelMetadata, requests: pa.Table) -> pa.Table:
    ngrams = layout.ngrams_of_messages(requests)
    sort_indices = argsort_rows(ngrams[:2])
    codes = lookup_ngrams(
        map_arrays(layout.trie_path(requests["shard"][0].as_py())),
        [words[sort_indices] for words in ngrams],
    )
    offsets = sizes_to_offsets(requests["size"].to_numpy())
    for values in codes.values():
        values[sort_indices] = values.copy()
    responses = {
        name: to_binary_array(values, offsets) for name, values in codes.items()
    }
    return pa.table(
        {"asker": requests["asker"], "shard": requests["shard"], **responses}
    )


def _interpolate(
    layout: _ModelMetadata,
    num_buckets: int,
    add_k: float,
    block: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    """Score a block's texts by interpolating token probabilities from the lowest order to the highest.

    Level k uses the n-gram that starts k tokens before the predicted token.
    """
    ngrams = layout.ngrams_of_block(block)
    sharded_ngrams = ShardedNgrams(ngrams.shards, ngrams.words)
    ranks, responses = dense_ranks(
        sharded_ngrams.order, sharded_ngrams.is_new
    ), responses.sort_by("shard")
    codes = {
        name: to_bytes_and_offsets(responses[name].drop_null())[0].take(ranks)
        for name in code_names(layout.order)
    }
    known_indices = np.flatnonzero(ngrams.word_ids)
    weights = np.full(len(ngrams.word_ids), CERTAIN, np.uint8)
    weights[
        known_indices[argsort_rows([ngrams.word_ids[known_indices] % num_buckets])]
    ] = to_bytes_and_offsets(responses["weights0"].drop_null())[0]
    codes["weights0"] = weights.take(ngrams.tokens)
    counts = layout.counts_of(ngrams.word_ids)
    target_tokens = ngrams.tokens[1:]
    doc_offsets = sizes_to_offsets(block["lengths"][0].values.to_numpy())[:-1]

    probabilities = (
        (counts + add_k) / (layout.tokens + add_k * (layout.words + 1))
    ).take(target_tokens)
    word_scores = np.add.reduceat(np.log10(probabilities), doc_offsets)
    code_values = codebook(layout.decades)
    for level in range(1, layout.order):
        level_probabilities = probabilities[level - 1 :]
        level_probabilities *= code_values[
            codes[f"weights{level - 1}"][: len(level_probabilities)]
        ]
        level_probabilities += code_values[
            codes[f"probabilities{level}"][: len(level_probabilities)]
        ]
    return pa.table(
        {
            "id": block["ids"][0].values,
            "n_tokens": block["lengths"][0].values,
            "n_known": np.add.reduceat(
                (counts > 0).take(target_tokens), doc_offsets, dtype=np.int64
            ),
            "word_score": word_scores,
            "score": np.add.reduceat(
                np.log10(np.minimum(probabilities, 1)), doc_offsets
            ),
        }
    )
