"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

The line rules follow C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023); the document statistics follow
Gopher (Rae et al., 2021). All logic uses built-in per-row expressions, with no shuffle or Python UDF, and runs in
O(n log n) for a text of n words.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlemill.llm.columns import let, with_struct_fields
from settlemill.llm.words import WORD_PATTERN, text_or_empty, words

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|:\s*$"""
NOISY_PUNCTUATION_PATTERN = "[#*$%&<>~^=!?]"
MENU_SEPARATOR_PATTERN = "[|>·•]"

# Navigation link text, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "learn more",
    "back to top",
    "skip to content",
    "share this",
    "add to cart",
)

# Phrases found in footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line and document filtering. A line's reject reason is the first rule it matches.

    * navigation: it is one of ``navigation_labels``, or has a menu separator for every ``words_per_menu_item`` words.
    * boilerplate: it has at most ``boilerplate_chars`` characters and, once lowercased, contains one of
      ``boilerplate_phrases``.
    * punctuation: it has no sentence terminator, or its symbols, ``!`` and ``?`` beyond the first two exceed
      ``max_loud_share`` of its length.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated trigrams. It is also rejected if removed lines exceed ``max_lost_share`` of its characters.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    words_per_menu_item: int = 4
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    max_loud_share: float = 0.1
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics and cleaned text to ``docs``, replacing any existing columns with the same names.

    * Computed on the full text: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
      ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; ``n_repeat_words``, the words
      covered by a repeated trigram; and ``base_failed``.
    * ``kept``: whether the document passes the base rules and stays within ``max_lost_share``.
    * ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``; ``lost_share``, the fraction of
      characters in those lines; and ``clean_text``, the remaining lines. Lines are split on ``\\n``, and lines with
      no words are never removed.

    Each row is evaluated independently, with no truncation or deduplication. Null text is treated as empty: its
    counts and ``lost_share`` are 0, and it fails the minimum word count.
    """

    def build_result(stats: Column, lines: Column) -> Column:
        too_repetitive = (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < rules.min_words) | too_repetitive
        removed_chars = _total_length(
            F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
        )
        lost_share = removed_chars / F.greatest(_total_length(lines["text"]), F.lit(1))
        return F.struct(
            *(stats[name].alias(name) for name in _STATISTICS),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
            *(
                _count_occurrences(lines["fault"], reason).alias(f"n_{reason}_lines")
                for reason in LINE_REJECT_REASONS
            ),
            lost_share.alias("lost_share"),
            F.concat_ws(
                "\n", F.filter(lines, lambda line: line["fault"].isNull())["text"]
            ).alias("clean_text"),
        )

    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), _line_reject_reason(line, rules).alias("fault")
        )

    def evaluate_text(text: Column) -> Column:
        stats = let(
            words(text), lambda all_words: _compute_text_statistics(text, all_words)
        )
        return let(
            stats,
            lambda s: let(
                F.transform(F.split(text, "\n"), classify_line),
                lambda lines: build_result(s, lines),
            ),
        )

    return with_struct_fields(docs, let(text_or_empty(text_column), evaluate_text))


def _line_reject_reason(line: Column, rules: QualityRules) -> Column:
    """Return the first matching reason in ``LINE_REJECT_REASONS``, or null if the line passes."""

    def is_menu(separator_count: Column) -> Column:
        return (separator_count > 0) & (
            F.size(words(line)) - separator_count
            <= rules.words_per_menu_item * separator_count
        )

    def has_boilerplate(lowercase_line: Column) -> Column:
        return reduce(
            lambda acc, phrase: acc | lowercase_line.contains(phrase),
            rules.boilerplate_phrases,
            F.lit(False),
        )

    label_pattern = "|".join(map(re.escape, rules.navigation_labels)) or "(?!)"
    is_label = line.rlike(rf"\A(?iuU)\W*+(?:{label_pattern})\W*+\z")
    is_noisy = F.regexp_count(
        line, F.lit(NOISY_PUNCTUATION_PATTERN)
    ) - 2 > rules.max_loud_share * F.length(line)
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(
            is_label
            | let(F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)), is_menu),
            "navigation",
        )
        .when(
            (F.length(line) <= rules.boilerplate_chars)
            & let(F.lower(line), has_boilerplate),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _compute_text_statistics(text: Column, all_words: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    values = (
        F.size(all_words),
        _total_length(all_words),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        let(
            lines_with_words,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        F.when(F.size(all_words) > 3, _count_repeated_words(all_words)).otherwise(0),
    )
    return F.struct(
        *(value.cast("long").alias(name) for name, value in zip(_STATISTICS, values))
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated trigrams. Each trigram's hash and position are packed into one long for
    fast sorting, and only trigrams with a duplicate hash are then compared by their words.
    """

    def hash_trigrams(word_hashes: Column) -> Column:
        def pack_trigram(last_hash: Column, pos: Column) -> Column:
            parts = [
                F.shiftleft(word_hashes[pos], 34),
                F.shiftleft(word_hashes[pos + 1], 33),
                F.shiftleft(last_hash, 32),
                pos,
            ]
            return reduce(lambda a, b: a.bitwiseXOR(b), parts)

        return F.transform(F.slice(word_hashes, 3, F.size(word_hashes)), pack_trigram)

    def resolve_trigram(packed: Column) -> Column:
        pos = F.pmod(packed, F.lit(2**32)).cast("int")
        return F.struct(
            F.array_join(F.slice(all_words, pos + 1, 3), " ").alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
                )
            )
        )

    trigrams = let(
        F.transform(all_words, lambda word: F.crc32(word.cast("binary"))), hash_trigrams
    )
    candidates = F.transform(
        _filter_to_duplicates(trigrams, lambda packed: F.shiftright(packed, 32)),
        resolve_trigram,
    )
    return count_covered_words(
        _filter_to_duplicates(candidates, lambda trigram: trigram["words"])["at"]
    )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        indices = F.when(
            F.size(sorted_values) > 1, F.sequence(F.lit(1), F.size(sorted_values) - 1)
        ).otherwise(F.array())
        repeat_indices = F.filter(
            indices, lambda i: key(sorted_values[i]) == key(sorted_values[i - 1])
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(repeat_indices, lambda i: F.array(i - 1, i)))
        )
        return F.transform(duplicate_indices, lambda i: sorted_values[i])

    return let(F.sort_array(values), find_adjacent_duplicates)


def _total_length(texts: Column) -> Column:
    return F.length(F.array_join(texts, ""))


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")
