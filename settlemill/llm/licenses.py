"""Detect licences by the digest of their canonical text.

Two texts match if they differ only in case, whitespace, punctuation, copyright lines and equivalent spellings,
broadly following the SPDX matching guidelines. Documents and known licences are normalised the same way and
hash-joined on their SHA-256 digests. There is no fuzzy or partial matching, so changing a single word prevents a
match. Only built-in Spark expressions are used, and no text is shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.sql import to_aliased_columns
from settlemill.llm.columns import column, let, create_literal_df
from settlemill.llm.license_texts import EQUIVALENT_WORDS, iter_license_texts
from settlemill.llm.words import text_or_empty
from settlemill.storage import materialize

# Matches a copyright line up to any "all rights reserved". Skips wrapped lines that merely start with "copyright".
COPYRIGHT_LINE = (
    r"(?dm)^[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ \t:]*+(?:©|\(c\)|[0-9]{4}|[<\[{](?:year|yyyy))|©|\(c\)[ \t]*+[0-9]{4})"
    r".*?(?=all rights reserved|$)"
)
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|&"

_MAX_BROADCAST_DIGESTS = 500_000


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ID, the ``digest`` of its canonical text and any detected licences.

    ``text_license`` is the licence matching the entire text, or null. ``licenses`` contains that licence if present,
    and otherwise the sorted, distinct licences whose notice matches an entire line. ``known_licenses`` has the columns
    ``license`` and ``text`` and defaults to ``built_in_licenses``. If a text has several licence names, the first in
    sort order is used. Null names are ignored.

    Null text is treated as empty. A text containing only punctuation and copyright lines matches no licence. Rows are
    deduplicated by ID (including null) and canonical text. Other columns are ignored. Empty input returns no rows.
    """
    known_licenses = (
        built_in_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    canonical_licenses = known_licenses.select(
        "license",
        _join_canonical_lines(canonical_lines(text_or_empty("text"))).alias("text"),
    )
    license_digests = materialize(
        canonical_licenses.filter("text != '' AND license IS NOT NULL")
        .groupBy(F.sha2("text", 256).alias("part"))
        .agg(*to_aliased_columns(license="min(license)"))
    )
    license_digests = license_digests.hint(
        "broadcast"
        if license_digests.count() <= _MAX_BROADCAST_DIGESTS
        else "shuffle_hash"
    )

    def compute_digests(lines: Column) -> Column:
        return F.transform(
            F.concat(F.array(_join_canonical_lines(lines)), F.array_distinct(lines)),
            lambda text: F.sha2(text, 256),
        )

    def build_candidates(digests: Column) -> Column:
        return F.transform(
            digests,
            lambda part_digest: F.struct(
                digests[0].alias("digest"), part_digest.alias("part")
            ),
        )

    candidates = F.inline(
        let(
            let(canonical_lines(text_or_empty(text_column)), compute_digests),
            build_candidates,
        )
    )
    return (
        docs.select(column(id_column).alias("id"), candidates)
        .join(license_digests, "part", "left")
        .filter("part = digest OR license IS NOT NULL")
        .groupBy(F.col("id").alias(id_column), "digest")
        .agg(
            *to_aliased_columns(
                text_license="min(license) FILTER (WHERE part = digest)",
                licenses="collect_set(license)",
            )
        )
        .withColumn(
            "licenses",
            F.expr(
                "if(text_license IS NULL, sort_array(licenses), array(text_license))"
            ),
        )
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the short permissive licences, the standard headers of some longer ones, and common one-line notices."""
    rows = ({"license": name, "text": text} for name, text in iter_license_texts())
    return create_literal_df(spark, rows, "license string, text string")


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one text file per licence, such as the SPDX list, naming each licence after its file."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        name.alias("license"), F.col("value").alias("text")
    )


def canonical_lines(text: Column) -> Column:
    """Normalise each line to lowercase letters and digits in canonical spelling, dropping copyright and empty lines.

    Removing whitespace makes "per cent" match "percent" and allows words to be split across lines.
    """
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )

    def normalise_term(term: Column) -> Column:
        return F.when(term.isin(*EQUIVALENT_WORDS), spelling_map[term]).otherwise(term)

    def normalise_line(line: Column) -> Column:
        return F.array_join(
            F.transform(
                F.regexp_extract_all(line, F.lit(_TERM_PATTERN), 0), normalise_term
            ),
            "",
        )

    lines = F.split(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), "\n")
    return F.array_remove(F.transform(lines, normalise_line), "")


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate the lines, stripping a leading "All rights reserved" if more text follows.

    Before a licence, the phrase is part of the copyright line. On its own, it counts as a notice.
    """
    return F.regexp_replace(
        F.concat_ws("", lines), r"\A(?:allrightsreserved)++(?=.)", ""
    )
