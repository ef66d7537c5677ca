"""Test that the MinHash index misses no close pairs and that connected components match an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from takeup.llm import linking
from takeup.llm.components import connected_components
from takeup.llm.near_dedup import MinHashIndex
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text, table


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(40), 40))) + [
        (199, spoke) for spoke in range(100, 199)
    ]
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ] + [(500, 500)]
    components = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (None, 1)], "a long, b long")
    )
    expected = {
        node: root
        for node, root in brute_force.roots(range(501), edges).items()
        if node != root
    }
    assert sorted(components.table.collect()) == sorted(expected.items())


@pytest.mark.parametrize("density", [0.01, 0.05, 0.5])
def test_tile_components_match_brute_force(density):
    rng = np.random.default_rng(0)
    tiles = np.sort(rng.integers(5, size=150))
    initial_labels = rng.integers(300, size=150)
    adjacency = np.triu(rng.random((150, 150)) < density)
    adjacency |= adjacency.T
    labels, _ = linking._find_tile_components(
        tiles, initial_labels, lambda left, right: adjacency[left, right]
    )
    edges = np.argwhere(
        (adjacency | (initial_labels == initial_labels[:, None]))
        & (tiles == tiles[:, None])
    ).tolist()
    expected = np.array(list(brute_force.roots(range(150), edges).values()))
    assert np.array_equal(labels == labels[:, None], expected == expected[:, None])


def test_comparison_count_is_linear_for_near_duplicates():
    comparison_counts = []

    def is_similar(left, right):
        comparison_counts.append(len(left))
        return (left % 1_000 != 7) & (right % 1_000 != 7)

    labels, _ = linking._find_tile_components(
        np.zeros(3_000, int), np.arange(3_000), is_similar
    )
    assert len(set(labels)) == 4 and sum(comparison_counts) < 5 * 3_000


@pytest.mark.parametrize(
    "index",
    [
        MinHashIndex(),
        MinHashIndex(0.85),
        MinHashIndex(bits=2, chunks=5, chunk_length=12, chunk_errors=2),
    ],
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signature = rng.integers(2**index.bits, size=index.length, dtype=np.uint16)

    def shares_key(positions):
        perturbed = signature.copy()
        perturbed[positions] ^= 1
        return np.intersect1d(*index.keys(np.array([signature, perturbed]))).size > 0

    for _ in range(50):
        # Worst case: mismatches are spread evenly, exceeding each chunk's tolerance by one.
        positions = rng.permuted(
            np.arange(index.length).reshape(index.chunks, -1), axis=1
        )[:, : index.chunk_errors + 1]
        positions = rng.permutation(positions.ravel())
        assert len(positions) == index.max_distance + 1
        assert shares_key(positions[1:]) and not shares_key(positions)


@pytest.mark.parametrize("threshold", [0.8, 0.85])
@pytest.mark.parametrize("n_words", [70, 40_000])
def test_signature_distances_follow_binomial_distribution(n_words, threshold):
    index = MinHashIndex(threshold)
    word_ids = np.arange(n_words)
    z_scores = []
    for seed in range(300 if n_words < 100 else 25):
        text = " ".join(map(str, word_ids + seed * n_words))
        pair = [text, replace_random_words(text, seed, n_words // 60)]
        left, right = map(brute_force.shingles, pair)
        mismatch_prob = (1 - len(left & right) / len(left | right)) * (
            1 - 2**-index.bits
        )
        left_sig, _, right_sig = index.signatures(
            *index.shingle_sets([pair[0].encode(), b"", pair[1].encode()])
        )
        std_dev = (index.length * mismatch_prob * (1 - mismatch_prob)) ** 0.5
        z_scores.append(
            (np.count_nonzero(left_sig != right_sig) - index.length * mismatch_prob)
            / std_dev
        )
    assert (
        abs(np.mean(z_scores)) < 3.5 / len(z_scores) ** 0.5 and np.std(z_scores) < 1.3
    )


def test_signature_shape_depends_on_threshold():
    strict = MinHashIndex(0.85)
    default = MinHashIndex(0.8)
    assert [
        (index.chunks, index.chunk_length, index.bits) for index in (strict, default)
    ] == [(21, 6, 8), (25, 5, 10)]
    assert [strict.miss_chance(0.85), strict.miss_chance(0.8)] == pytest.approx(
        [1 / 5_000_000, 1 / 3_500], rel=0.02
    )
    assert all(
        MinHashIndex(percent / 100).miss_chance(percent / 100) <= 1e-6
        for percent in range(20, 101)
    )
    with pytest.raises(ValueError, match="would miss pairs"):
        MinHashIndex(0.05)


def _build_corpus():
    """Build exact duplicates, near duplicates (a cluster, a star and a chain), and texts that only share a passage."""
    cluster_text = generate_text(1, 150)
    hub_text = generate_text(2, 80)
    chain = generate_text(3, 400).split()
    passage = generate_text(4, 70)
    texts = [cluster_text.upper()] * 30 + [
        replace_random_words(cluster_text, seed, 1 + seed % 4) for seed in range(60)
    ]
    texts += [
        hub_text,
        *(replace_random_words(hub_text, seed, 1) for seed in range(25)),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 60, 6)]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(5, 45)]
    texts += [" ".join(chain[200 : 200 + n]) for n in (89, 104)] + [
        " ".join(chain[310 : 310 + n]) for n in (46, 54)
    ]
    texts += EDGE_CASE_TEXTS
    return list(zip(random.Random(0).sample(range(-1_000, 1_000), len(texts)), texts))
