"""Test the array kernels that run inside tasks, without starting Spark."""

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from takeup.llm import exchange, gru, storage
from takeup.llm.arrays import concat_ranges, splitmix64, slices_by_weight, sort_order
from takeup.llm.fm_index import FMIndex, WaveletTree, suffix_array
from takeup.llm.hash_arrays import HashArrays, shard_writer
from takeup.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

deterministic_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
uint64_values = st.integers(0, 3) | st.integers(0, 2**64 - 1)


@deterministic_settings
@given(st.lists(st.tuples(uint64_values, st.integers(0, 2), uint64_values)))
def test_tuple_sort_is_stable_and_packing_round_trips(rows):
    matrix = np.array(rows, np.uint64).reshape(-1, 3).T.copy()
    assert sort_order(*matrix).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    block = exchange._pack(matrix, zstandard.ZstdCompressor())
    assert np.array_equal(exchange._unpack(block, zstandard.ZstdDecompressor()), matrix)


def test_repeated_partial_aggregation_preserves_sums(monkeypatch):
    monkeypatch.setattr(exchange, "COMBINE_ROWS", 50)
    keys = np.random.default_rng(0).zipf(1.5, 3_000) % 400
    matrices = [
        exchange.build_matrix(chunk, np.ones_like(chunk))
        for chunk in np.array_split(keys, 100)
    ]
    sums = exchange.final_sums(exchange.partial_sums(matrices, 1), 1)
    assert np.array_equal(sums, np.unique(keys, return_counts=True))


def test_row_over_weight_limit_gets_its_own_slice():
    weights = np.array([2, 3, 9, 0, 5, 1])
    assert list(slices_by_weight(weights, 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@deterministic_settings
@given(st.lists(st.text("aAbé \n\t\x00", max_size=90), max_size=5))
def test_hashes_match_iff_words_are_equal(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:-1]]
    words = Words.of([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.spelled().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@pytest.mark.parametrize("mounted", [True, False])
@pytest.mark.parametrize("compact", [True, False])
@pytest.mark.parametrize(("n_shards", "n_files"), [(3, 3), (300, 128)])
def test_hash_arrays_return_only_stored_values(
    tmp_path, monkeypatch, n_shards, n_files, compact, mounted
):
    monkeypatch.setattr(storage, "can_map", lambda uri: mounted)
    table = HashArrays(f"file:{tmp_path}/any", n_shards, 2, compact)
    ids = np.arange(9_000)
    # Shards within a file differ in size and value width, and the last shard is empty.
    hashes = splitmix64(ids)
    shards = ids % n_shards * (ids % 11 > 3)
    values = np.array([ids % 7 + 1, ids << shards % 3 * 20])
    is_stored = (ids < 6_000) & (shards < n_shards - 1)
    with shard_writer() as write:
        for shard in range(n_shards):
            shard_mask = is_stored & (shards == shard)
            write(table, shard, hashes[shard_mask], values[:, shard_mask])
    assert len(list(tmp_path.iterdir())) == n_files
    for _ in range(2):
        assert np.array_equal(table.get(hashes, shards), values * is_stored)


def test_file_with_missing_shard_is_not_written(tmp_path):
    with pytest.raises(KeyError), shard_writer() as write:
        write(
            HashArrays(f"file:{tmp_path}/any", 300),
            0,
            splitmix64(np.arange(5)),
            np.ones((1, 5), int),
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("mounted", [True, False])
def test_file_writes_are_atomic(tmp_path, monkeypatch, mounted):
    monkeypatch.setattr(storage, "can_map", lambda uri: mounted)
    uri = f"file:{tmp_path}/100% flat.bin"
    with pytest.raises(InterruptedError), storage.atomic_output(uri) as out:
        out.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with storage.atomic_output(uri) as out:
            out.write(np.arange(9, dtype="<u4"))
    assert storage.read_ranges(
        uri, "<u4", np.array([7, 1]), np.array([2, 3])
    ).tolist() == [7, 8, 1, 2, 3]


@deterministic_settings
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 5]), max_size=200),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, pattern):
    text = [*text, 5]
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    ranks = WaveletTree(np.array(text)).rank(
        np.array(pattern[:1]), np.arange(len(terminated))
    )
    assert ranks.tolist() == [
        text[:end].count(pattern[0]) for end in range(len(terminated))
    ]

    index = FMIndex(np.array(text))
    rows = concat_ranges(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(index.locate(rows)) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


@pytest.fixture
def network():
    return gru.Network(
        *(
            param.astype(float)
            for param in gru.init_network(3, 4, np.random.default_rng(0))
        )
    )


def test_backpropagation_matches_numerical_gradients(network):
    rng = np.random.default_rng(1)
    classes = np.array([0, 2])
    windows = rng.integers(97, 101, (7, 2))
    windows[4:, 1] = gru.PADDING

    def loss(weights):
        return -np.log(
            gru.predict_position_probabilities(weights, windows)[:, classes, [0, 1]][
                windows != gru.PADDING
            ]
        ).mean()

    for name, gradient in (
        gru.compute_gradient(network, windows, classes)._asdict().items()
    ):
        delta = rng.normal(size=gradient.shape) * 1e-6
        param = getattr(network, name)
        loss_diff = loss(network._replace(**{name: param + delta})) - loss(
            network._replace(**{name: param - delta})
        )
        assert (gradient * delta).sum() == pytest.approx(loss_diff / 2, rel=1e-5)


def test_gru_uses_bidirectional_context_and_ignores_padding(network):
    def predict(symbols):
        return gru.predict_position_probabilities(network, np.array(symbols)[:, None])[
            :3, :, 0
        ]

    baseline = predict([1, 2, 3])
    assert baseline.sum(axis=1) == pytest.approx(1)
    assert predict([1, 2, 3, gru.PADDING, gru.PADDING]) == pytest.approx(baseline)
    assert predict([9, 2, 3])[1] != pytest.approx(baseline[1]) and predict([1, 2, 9])[
        1
    ] != pytest.approx(baseline[1])
