"""Tests for line cleaning, using synthetic menus, banners and spam."""

import random
import re
from collections import Counter

from settlemill.llm.quality_rules import QualityRules, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
    words_of,
)

BODY = generate_prose(random.Random(2), 300)


def compute_expected_statistics(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def run_clean_lines(spark, texts, *rules):
    return sorted(clean_lines(documents(spark, texts), *rules).collect())


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab#\n ", k=size)) for size in range(0, 400, 4)
    ]
    texts += [
        generate_prose(rng, 200_000),
        "x " * 100_000,
        "y" * 1_000_000,
        "line\n" * 30_000,
    ]
    # "plumless" and "buckeroo" collide under CRC-32, so their trigrams can only be distinguished by comparing words.
    texts += [
        "a b plumless a b buckeroo",
        " ".join(map(str, [*range(26), *range(100, 113), *range(100, 113)])),
    ]
    assert [tuple(row)[2:8] for row in run_clean_lines(spark, texts)] == [
        compute_expected_statistics(text) for text in texts
    ]


def test_low_quality_lines_are_removed_and_counted_by_category(spark):
    cases = {
        "Home | News | About us | Contact.": "navigation",
        "  Read more...": "navigation",
        "Shop > Garden > Hoses": "navigation",
        "This site uses cookies.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        "posted by admin in misc": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big*** today.": "punctuation",
    }
    for row, category in zip(
        run_clean_lines(spark, [f"{line}\n{BODY}" for line in cases]),
        cases.values(),
        strict=True,
    ):
        assert (row.clean_text, row[f"n_{category}_lines"], row.kept) == (BODY, 1, True)
        assert (
            row.n_navigation_lines + row.n_boilerplate_lines + row.n_punctuation_lines
            == 1
        )


def test_valid_prose_is_unchanged(spark):
    valid_lines = [
        'She said "no."',
        "Yes!",
        "It costs $5, or 3% more.",
        "The steps are:",
        "",
    ]
    valid_lines += ["Done. See below", "好的。", "ok.\r"]
    valid_lines += [
        "In a shell, a | joins two of the commands that it runs.",
        "Our privacy policy is discussed. " * 10,
    ]
    (row,) = run_clean_lines(spark, ["\n".join([BODY, *valid_lines])])
    assert (row.clean_text, row.lost_share, row.kept) == (row.text, 0, True)


def test_document_is_rejected_only_above_removed_fraction_threshold(spark):
    rules = QualityRules(min_words=1, navigation_labels=(), boilerplate_phrases=())
    rows = run_clean_lines(
        spark, ["Seven7.\nabc", "Seven7.\nabcd", "a b c. a b c."], rules
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
        (True, False),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = table(
        spark, "doc_id long, text string", [(None, None), (1, BODY), (1, BODY)]
    )
    rows = (
        clean_lines(add_conflicting_columns(docs, "KEPT", "n_words", "lines"))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.n_words, row.clean_text) for row in rows] == [
        (False, 0, ""),
        *[(True, 300, BODY)] * 2,
    ]
    assert {(row.lines, row["odd.name`"]) for row in rows} == {("mine", "mine")}
    assert clean_lines(docs.limit(0)).collect() == []


def test_filter_plan_has_no_python_udf_shuffle_or_duplicate_evaluation(spark, capsys):
    clean_lines(spark.range(3).selectExpr("string(id) AS text")).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("crc32") == 1
