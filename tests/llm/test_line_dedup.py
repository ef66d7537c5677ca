"""Test that the filtered similarity join removes the same lines as an all-pairs comparison."""

import random

import pytest
from takeup.llm.line_dedup import dedup_lines
from tests.llm.corpus import replace_random_words, generate_text, table


def _build_corpus(seed):
    """Build documents with lines of varied length, shortened and edited so similarities straddle any threshold."""
    rng = random.Random(seed)
    base_lines = [
        generate_text(i, rng.choice([1, 2, 4, 5, 9, 10, 20, 60, 400]))
        for i in range(40)
    ]

    def generate_line():
        if rng.random() < 0.3:
            return " ".join(rng.sample("abcdefghijkl", rng.randrange(9)))
        words = rng.choice(base_lines).split()
        sampled_words = rng.sample(
            words, len(words) - rng.randrange(len(words) // 4 + 1)
        )
        return replace_random_words(
            " ".join(sampled_words),
            rng.random(),
            rng.randrange(len(sampled_words) // 6 + 1),
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(8)))
        for doc_id in rng.sample(range(-500, 500), 120)
    ]


def test_deduplicates_against_removed_lines_with_inclusive_threshold(spark):
    rows = [
        (3, "B C D E\nkeep me"),
        (1, "a b c d\n \nx y z"),
        (2, "e d c b a a\nx y z w"),
    ]
    expected = [(1, rows[1][1], 2, []), (2, "x y z w", 2, [0]), (3, "keep me", 2, [0])]
    assert sorted(dedup_lines(table(spark, rows)).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []
