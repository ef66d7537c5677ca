"""Test the quality rules, which compute exact counts and flag low-quality text in a single projection."""

import random
import re

import pytest

from takeup.llm.quality_rules import Rule, apply_rules, filter_by_rules
from tests.llm.corpus import generate_text, table

CLEAN_TEXT = generate_text(1, 120)
LINES = [generate_text(seed, 12) for seed in range(10)]

# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": f"{CLEAN_TEXT} {'z' * 900}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 13),
    "few_letters": " ".join(f"the {10_000 + i}" for i in range(60)),
    "shouting": CLEAN_TEXT.upper(),
    "few_stop_words": generate_text(1, 120, function_words=["lorem"]),
    "repeated_lines": CLEAN_TEXT + "\nhome" * 4,
    "bullet_list": "\n".join(f"• {line}" for line in LINES),
    "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
}


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    distinct_words = " ".join(map(str, range(300_000)))
    assert apply_rules(table(spark, [(1, distinct_words)])).first().n_repeat_words == 0


def test_each_rule_flags_its_violation_and_clean_text_passes(spark):
    docs = table(
        spark,
        list(
            enumerate(
                [CLEAN_TEXT, generate_text(1, 50), *LOW_QUALITY_TEXTS.values(), None]
            )
        ),
    )
    results = sorted(apply_rules(docs).collect())
    assert [row.failed_rules for row in results[:-1]] == [
        [],
        [],
        *([name] for name in LOW_QUALITY_TEXTS),
    ]
    assert [row.doc_id for row in results if row.kept] == [0, 1]
    assert filter_by_rules(docs).collect() == docs.filter("doc_id < 2").collect()


def test_supports_custom_rules(spark):
    docs = table(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    assert [
        row.doc_id
        for row in filter_by_rules(docs, [Rule("long", "n_words", at_most=2)]).collect()
    ] == [1, 3]
    assert filter_by_rules(docs, []).count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("typo", "n_wrods")
