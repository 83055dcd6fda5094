"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.llm.classifier import TextClassifier, fit_classifier
from settlemill.llm.language_model import fit_language_model
from settlemill.llm.licenses import scan_licenses
from settlemill.llm.mixing import mix_to_weights
from settlemill.llm.packing import pack_best_fit
from settlemill.llm.quality_rules import clean_lines
from settlemill.llm.simhash import simhash_components
from settlemill.llm.token_files import read_token_files, write_token_files
from settlemill.llm.tokenizing import get_tokenizer_path
from settlemill.llm.top_k import exact_top_k
from settlemill.llm.url_filter import UrlRule, parse_host_and_path, classify_urls
from settlemill.llm.words import word_count
from settlemill.operators.numbering import add_row_numbers
from settlemill.sources.tables import (
    read_with_inferred_schema,
    read_with_full_parallelism,
)
from settlemill.storage import Scratch, materialize

MIN_QUALITY_SCORE = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
VOCABULARY, END_ID = "byte_bpe_50k.json", 2
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan for packing documents into training sequences of 512 to 8,192 words."""
    return pack_best_fit(read_documents(spark, data_dir), word_count("text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, line removal metrics, and whether it passes the quality filter."""
    cleaned = clean_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("clean_chars", F.length("clean_text").cast("long")).drop(
        "text", "clean_text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix weighted by ``cyclic_weights``."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_to_weights(sizes, cyclic_weights(sizes), F.col("size"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. ``held_out`` labels are excluded from training."""
    scored = quality_classifier(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each text's trigram and unigram log10 probabilities. ``held_out`` texts are excluded from training.

    If ``output`` names a new directory, the model is saved there so ``LanguageModel`` can score other corpora.
    """
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    with Scratch(spark) as scratch:
        model = fit_language_model(
            docs, output or scratch.new_path(), held_out=held_out, keep_in=scratch
        )
        scores = model.score(model.texts)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    Reputation comes from pages whose path ends in a labelled document's id. Low-quality or toxic ones count as bad.
    """
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    labels = read_with_inferred_schema(spark, data_dir, "labels").select(
        "doc_id", "quality", "toxic"
    )
    url_doc_id = F.regexp_extract(
        parse_host_and_path(F.col("url"))[1], "/([0-9]+)$", 1
    ).try_cast("long")
    labelled = pages.select("url", url_doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(
        pages, labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS bad"), URL_RULES
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches by full text or notice."""
    return scan_licenses(read_documents(spark, data_dir))


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``output``, then read them back and return each document's offset and checksum."""
    output_dir = output or Scratch(spark).new_path()
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(VOCABULARY, tokenizer_dir), END_ID
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each id divisible by 50, with vectors quantized to 1/256."""
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash_components(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores even if it has few row groups."""
    return read_with_full_parallelism(spark, data_dir, "documents", "doc_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier on ``labels.quality``, holding out a quarter of the labels for evaluation."""
    train_labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_in_fold(2, of=4)
    )
    return fit_classifier(
        read_with_inferred_schema(spark, data_dir, "documents"), train_labels, "quality"
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in ``docs``, sorted by code point with nulls last."""
    sources = add_row_numbers(
        materialize(docs.select("source").distinct()),
        [F.asc_nulls_last("source")],
        "place",
    )
    return sources.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document's id hashes to ``fold`` out of ``of`` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
