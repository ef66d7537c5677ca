"""Test the compression classifier and the language identifier on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from takeup.llm.examples import sample_texts
from takeup.llm.language_id import fit_language_identifier
from takeup.llm.quality_classifier import fit_compression_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"
LANGUAGE_SCHEMA = f"{SCHEMA}, lang string"

# Synthetic languages. The first two have the same letter frequencies, so only letter order distinguishes them.
LANGUAGE_SYLLABLES = {
    "fw": ["abc", "def", "ghi"],
    "bw": ["cba", "fed", "ihg"],
    "ru": ["ми", "ра", "но"],
}


def _generate_spam(seed, n_words):
    """Generate synthetic, deliberately low-quality text."""
    return generate_text(seed, n_words).upper().replace(" ", "!!! $$ ")


def _generate_language_text(language, seed, n_words):
    return generate_text(
        seed, n_words, LANGUAGE_SYLLABLES[language], LANGUAGE_SYLLABLES[language]
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        ("rare" if i % 20 == 0 else "common", generate_text(i, 10))
        for i in range(2_000)
    ]
    rows += [("common", "one text many times")] * 1_000 + [
        (None, "x"),
        ("common", None),
        ("common", "y" * 9_000),
    ]
    labelled_df = spark.createDataFrame(rows, "label string, text string")
    sample = sample_texts(labelled_df, max_texts=120, max_bytes=6_000, seed=0)
    assert all(
        2_500 < sum(map(len, texts)) <= 3_000 and len(set(texts)) == len(texts)
        for texts in sample.values()
    )
    assert {
        (label, text.decode()) for label in ("rare", "common") for text in sample[label]
    } <= set(rows)
    assert (
        sample_texts(labelled_df.repartition(5), max_texts=120, max_bytes=6_000, seed=0)
        == sample
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, _generate_spam(i, 90) if i % 4 == 0 else generate_text(i, 90))
        for i in range(400)
    ]
    # Mislabel 10% of the clean texts; calibrated scores should reflect this label noise.
    labels = [(i, int(i % 4 != 0 and i % 40 not in (1, 2, 3))) for i in range(400)]
    labels += [
        (None, 1),
        (9_000, 0),
        (9_003, None),
        (9_004, 7),
        (123_456, 0),
        labels[5],
    ]
    return fit_compression_classifier(
        table(spark, rows + EDGE_CASE_ROWS), table(spark, labels, LABEL_SCHEMA)
    )


def test_held_out_texts_get_calibrated_scores(spark, classifier):
    rows = [
        (i, _generate_spam(i, 90) if i % 2 == 0 else generate_text(i, 90))
        for i in range(500, 700)
    ]
    scores = classifier.score(table(spark, rows)).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scores)
    assert np.mean([row.score for row in scores if row.predicted]) == pytest.approx(
        0.9, abs=0.05
    )
    assert np.mean([row.score for row in scores if not row.predicted]) < 0.05


def test_prediction_is_not_biased_toward_start_of_text(spark, classifier):
    rows = [
        (0, f"{generate_text(1, 2_000)} {_generate_spam(1, 20_000)}"),
        (1, f"{_generate_spam(1, 1_000)} {generate_text(1, 20_000)}"),
    ]
    assert sorted(
        classifier.score(table(spark, rows)).select("doc_id", "predicted").collect()
    ) == [(0, 0), (1, 1)]


def test_scores_every_edge_case_row(spark, classifier):
    scores = classifier.score(table(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert len({row[1:] for row in scores if row.doc_id in (9_000, 9_001)}) == 1
    assert classifier.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9_003, 1), (9_004, 1)], 0.75)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = table(spark, EDGE_CASE_ROWS)
    scores = (
        fit_compression_classifier(docs, table(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([score] * len(EDGE_CASE_ROWS))


def test_classifier_fits_on_small_training_set(spark):
    docs = table(
        spark,
        [
            (i, _generate_spam(i, 20) if i % 2 == 0 else generate_text(i, 20))
            for i in range(4)
        ],
    )
    model = fit_compression_classifier(
        docs, table(spark, [(i, i % 2) for i in range(4)], LABEL_SCHEMA)
    )
    assert all(row.predicted == row.doc_id % 2 for row in model.score(docs).collect())


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, _generate_language_text(language, i, 30), language)
        for i in range(40)
        for language in LANGUAGE_SYLLABLES
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (None, None, "fw"),
        (1, "", "never spoken"),
        rows[0],
    ]
    return fit_language_identifier(table(spark, rows, LANGUAGE_SCHEMA), steps=150)


def test_distinguishes_languages_by_byte_sequence(spark, identifier):
    expected = list(LANGUAGE_SYLLABLES) * 30
    rows = [
        (i, _generate_language_text(language, 100 + i, 4))
        for i, language in enumerate(expected)
    ]
    assert identifier.languages == ("bw", "fw", "ru")
    assert [
        row.lang_pred
        for row in sorted(identifier.identify(table(spark, rows)).collect())
    ] == expected


def test_pools_probabilities_over_all_positions_of_long_text(identifier):
    mixed_text = f"{_generate_language_text('fw', 1, 5_000)} {_generate_language_text('bw', 2, 15_000)}".encode()
    single_probs = identifier.probabilities([mixed_text])[0]
    batched_probs = identifier.probabilities([b"abc", b"", mixed_text])[2]
    assert single_probs == pytest.approx([0.75, 0.25, 0], abs=0.03)
    assert batched_probs == pytest.approx(single_probs, abs=1e-6)


def test_spans_mark_language_boundaries(spark, identifier):
    fw_text = _generate_language_text("fw", 1, 30)
    ru_text = _generate_language_text("ru", 2, 30)
    spans = sorted(
        identifier.spans(table(spark, [(1, fw_text + ru_text), (2, None)])).collect()
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["fw"] * len(fw_text) + ["ru"] * len(ru_text.encode())
    assert (
        np.mean(
            [
                label == true_label
                for label, true_label in zip(labels, expected, strict=True)
            ]
        )
        > 0.85
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = identifier.identify(table(spark, EDGE_CASE_ROWS)).collect()
    ids_without_letters = [
        doc_id
        for doc_id, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert Counter(row.doc_id for row in rows if row[1:] == ("und", 0)) == Counter(
        ids_without_letters
    )
    assert identifier.identify(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "fw")], ("fw", 1))]
)
def test_identifier_fits_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_identifier(table(spark, rows, LANGUAGE_SCHEMA))
    assert model.identify(table(spark, [(7, "text")])).collect() == [(7, *expected)]
