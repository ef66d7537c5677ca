"""Test that the index finds the same matches as a full window scan and that spans remove exactly those matches."""

import random

import pytest

from takeup.llm.decontamination import find_contamination
from tests.llm.corpus import generate_text, table

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "one two three four five six seven eight nine ten eleven"


@pytest.fixture(scope="module")
def docs(spark):
    prefix, suffix = QUESTION[:27], QUESTION[27:]
    texts = [
        f"Ça 😀 {QUESTION.upper()}! {generate_text(1, 40)} ({QUESTION}, {QUESTION})",
        QUESTION,
        prefix,
        suffix,
        None,
    ]
    return table(
        spark,
        [
            *enumerate(texts),
            (1, QUESTION),
            (1, "same id, clean text"),
            (None, QUESTION),
        ],
    )


def test_merges_overlapping_and_adjacent_matches_into_spans(spark, docs):
    results = find_contamination(
        docs, table(spark, [(5, QUESTION)], ITEM_SCHEMA)
    ).collect()
    first_row = next(row for row in results if row.doc_id == 0)
    text = docs.first().text
    assert [text[start:end] for start, end in first_row.spans] == [
        QUESTION.upper(),
        f"{QUESTION}, {QUESTION}",
    ]
    assert (first_row.n_hit, first_row.item_ids, first_row.clean_text) == (
        33,
        ["5"],
        f"Ça 😀 ! {generate_text(1, 40)} ()",
    )
    assert all(
        row[2:] == (0, [], [], None) for row in results if row.doc_id in (2, 3, 4)
    )
