"""Test the reference Kneser-Ney model, whose probabilities the sharded model must match."""

import random

import pytest
from tests.llm import brute_force
from tests.llm.corpus import table


def _generate_markov_texts(seed, n_docs):
    """Generate (doc_id, text) rows from a Markov chain in which one word accounts for a third of the tokens."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_docs):
        word_ids = [0]
        for _ in range(rng.randrange(40)):
            word_ids.append(
                rng.choice([0, word_ids[-1] + 1, int(rng.paretovariate(0.4)) % 900])
            )
        rows.append((doc_id, " ".join(f"w{word_id}" for word_id in word_ids[1:])))
    return rows


def test_reference_model_is_normalized_and_outperforms_unigrams():
    model = brute_force.KneserNey(
        [text for _, text in _generate_markov_texts(1, 300)], 3
    )
    for context in [
        (brute_force.START,),
        (brute_force.START, "w0"),
        ("w0", "w1"),
        ("new", "w0"),
        ("w0", "new"),
    ]:
        assert sum(
            model.probability(context, token) for token in [*model.unigrams, "new"]
        ) == pytest.approx(1)
    *_, unigram_score, score = map(
        sum, zip(*(model.score(text) for _, text in _generate_markov_texts(2, 100)))
    )
    assert score > unigram_score
