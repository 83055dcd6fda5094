"""Build packed training sequences from raw documents: clean, classify, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables. All stages except the last preserve their input
columns, regardless of column names, and every stage returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.llm import queries
from settlemill.llm.columns import wrap_input_columns, unwrap_input_columns
from settlemill.llm.mixing import mix_to_weights, repeat_copies
from settlemill.llm.packing import fill_sequences, pack_best_fit
from settlemill.llm.quality_rules import clean_lines
from settlemill.llm.simhash import drop_near_duplicates
from settlemill.llm.words import text_or_empty, word_count, words
from settlemill.settings import create_session
from settlemill.storage import Scratch, materialize, scratch_scope, get_or_create_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and keep documents that pass the rules. Null and empty texts are dropped.

    ``n_chars`` is recomputed when the text changes. Duplicate rows are treated identically.
    """
    passed_df = clean_lines(wrap_input_columns(docs, text=F.col("text"))).filter("kept")
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return unwrap_input_columns(
        passed_df.withColumn(
            "row",
            F.when(F.col("clean_text") == F.col("text"), F.col("row")).otherwise(
                cleaned_row
            ),
        )
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that meet the minimum quality score. Null text is scored as an empty string.

    The classifier is trained on the raw documents because the labels refer to them, and the quality rules leave
    too few negative examples.
    """
    scored_df = queries.quality_classifier(spark, sf_dir).score(
        wrap_input_columns(docs, text=F.col("text"))
    )
    return unwrap_input_columns(
        scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, preserving corpus size. Each document appears zero to three times.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    sized_df = wrap_input_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    return unwrap_input_columns(
        repeat_copies(
            mix_to_weights(sized_df, queries.cyclic_weights(docs), F.col("size"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing plan for each chunk of each document copy. Documents with no words are listed unassigned."""
    return pack_best_fit(docs, word_count("text"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            with scratch_scope():
                docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def build(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Save each stage's table under its name in ``output``, then write and return the filled ``sequences`` table.

    Existing tables are reused, so repeating the call resumes an interrupted run. Use a different ``output`` when
    the documents or settings change.
    """
    tables = [queries.read_documents(spark, data_dir)]
    for name, stage in STAGES:
        tables.append(
            get_or_create_table(
                spark, output, name, partial(stage, spark, tables[-1], data_dir)
            )
        )
    *_, mixed_df, packing_plan_df = tables
    return get_or_create_table(
        spark,
        output,
        "sequences",
        lambda: fill_sequences(packing_plan_df, mixed_df, words(text_or_empty("text"))),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the tables, or that of a run to complete"
    )
    arguments = parser.parse_args()
    build(create_session("corpus pipeline"), arguments.data_dir, arguments.output)
