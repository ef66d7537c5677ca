"""Test hierarchical budget allocation against hand-computed values, and per-leaf sampling in epoch order."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from takeup.llm import mixing
from takeup.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_budgets,
    plan_mixture,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, generate_text, table, split_words

SOURCE_SCHEMA = f"{SCHEMA}, lang string, source string"
LEVELS = (
    MixtureLevel("source", {"books": 1, "other": 1}, groups={"books": ["shelf"]}),
    MixtureLevel("lang", {"en": 3, ("books", "en"): 1}),
    MixtureLevel("source", {"spam": 0}),
)
RECIPE = MixtureConfig(LEVELS, corpus_share=0.7, max_epochs=2.5)

BOOKS = ("books", "en", "shelf")
CRAWL = ("other", "en", "crawl")
FORUM = ("other", "en", "forum")
GERMAN = ("other", "de", "crawl")
SPAM = ("other", "en", "spam")


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ((999, 999, 999, 999), (400, 150, 150, 100)),
        ((999, 999, 20, 999), (400, 280, 20, 100)),
        ((999, 130, 20, 999), (400, 130, 20, 250)),
        ((999, 130, 20, 50), (600, 130, 20, 50)),
        ((100, 130, 20, 50), (100, 130, 20, 50)),
    ],
    ids=[
        "no shortage",
        "sibling helps",
        "other language helps",
        "other domain helps",
        "all run short",
    ],
)
def test_reallocates_shortfall_to_nearest_leaves_with_capacity(supplies, expected):
    leaves = (BOOKS, CRAWL, FORUM, GERMAN, SPAM)
    budgets = allocate_budgets(
        dict(zip(leaves, (*supplies, 999))), MixtureConfig(LEVELS, total_tokens=800)
    )
    assert budgets == dict(zip(leaves, (*expected, 0)))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(*[st.sampled_from(["books", "en", None])] * 3), st.integers(1, 10**14)
    ),
    st.integers(0, 10**15),
)
def test_budgets_sum_to_total_and_respect_epoch_limit(available_tokens, total_tokens):
    budgets = allocate_budgets(
        available_tokens, MixtureConfig(LEVELS, total_tokens=total_tokens, max_epochs=2)
    )
    assert sum(budgets.values()) == min(
        total_tokens, 2 * sum(available_tokens.values())
    )
    assert all(
        0 <= budgets[leaf] <= 2 * n_tokens
        for leaf, n_tokens in available_tokens.items()
    )


@pytest.fixture(scope="module")
def docs(spark):
    sources = [("en", "crawl")] * 14 + [
        ("en", "forum"),
        ("de", "crawl"),
        ("en", "shelf"),
        ("en", "spam"),
        (None, None),
    ]
    return table(
        spark,
        [(i, generate_text(i, 1 + i % 23), *sources[i % 19]) for i in range(1_500)],
        SOURCE_SCHEMA,
    )


def test_order_depends_on_seed_and_epoch_but_not_partitioning(docs):
    baseline, repartitioned, reseeded = (
        sorted(plan_mixture(df, config).selection().collect(), key=lambda row: row.draw)
        for df, config in [
            (docs, RECIPE),
            (docs.repartition(5), RECIPE),
            (docs, replace(RECIPE, seed=1)),
        ]
    )
    assert baseline == repartitioned and {row.doc_id for row in baseline} != {
        row.doc_id for row in reseeded
    }
    doc_ids = defaultdict(list)
    for row in baseline:
        doc_ids[tuple(row.path), row.epoch].append(row.doc_id)
    assert doc_ids[BOOKS, 0] != doc_ids[BOOKS, 1] and sorted(
        doc_ids[BOOKS, 0]
    ) == sorted(doc_ids[BOOKS, 1])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_full_epoch_selects_every_row_with_tokens(spark, rows):
    mixture = plan_mixture(
        table(spark, [(*row, None, None) for row in rows], SOURCE_SCHEMA),
        MixtureConfig(LEVELS),
    )
    assert Counter(row[:2] for row in mixture.documents().collect()) == Counter(
        row for row in rows if split_words(row[1])
    )


def test_reads_token_counts_from_column(spark):
    docs = spark.createDataFrame(
        [(1, "a", 70), (2, "b c", None), (3, None, 5)], f"{SCHEMA}, n_tokens int"
    )
    mixture = plan_mixture(
        docs, MixtureConfig([MixtureLevel("doc_id")], token_column="n_tokens")
    )
    assert mixture.supplies == {("1",): 70, ("3",): 5}


def test_raises_when_tree_exceeds_max_leaves(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_LEAVES", 3)
    with pytest.raises(ValueError, match="more than 3 leaves"):
        plan_mixture(docs, RECIPE)
