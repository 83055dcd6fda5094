"""Synthetic corpora and DataFrame helpers for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null, empty and blank texts, every ASCII whitespace character, and characters that only resemble whitespace or A-Z.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    " A\x0bb\x0cC\r\nd  e ",
    "É é\u00a0É İ \x1c\x00 \u2003 😀 😀 😀 😀",
    "a b\na b\n\n\n",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_prose(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate sentences and paragraphs of synthetic words with a skewed frequency distribution."""
    parts = []
    for i in range(num_words):
        word_id = int(vocab_size ** rng.random())
        word = "".join(
            "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )
        word = word.capitalize() if not parts or parts[-1][-2] == "." else word
        parts.append(
            word
            + (
                ". "
                if i == num_words - 1
                else rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
            )
        )
    return "".join(parts).strip()


def table(spark: SparkSession, schema: str, rows, num_partitions: int = 3) -> DataFrame:
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = pa.schema(empty_df.limit(0).toArrow().schema)
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data, schema).repartition(num_partitions)


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "row", "odd.name`")}
    )
