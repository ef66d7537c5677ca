"""Test that direct and two-hop shuffles deliver each tuple to its shard exactly once."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from takeup.llm import exchange
from takeup.llm.arrays import splitmix64
from takeup.llm.batches import map_batches
from takeup.llm.line_dedup import dedup_lines
from takeup.llm.near_dedup import near_duplicate_components
from tests.llm.corpus import generate_text, table


@pytest.fixture
def relayed(monkeypatch):
    """Force the two-hop shuffle used for large corpora, regardless of shard count."""
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 0)


@pytest.mark.parametrize("n_tuples", [0, 1, 511, 512, 200_000])
def test_packing_round_trips_blocks_of_any_size(n_tuples):
    ids = np.arange(n_tuples)
    matrix = exchange.build_matrix(ids, 0 * ids, splitmix64(ids))
    block = exchange._pack(matrix, zstandard.ZstdCompressor())
    assert np.array_equal(exchange._unpack(block, zstandard.ZstdDecompressor()), matrix)


def test_two_hop_shuffle_delivers_each_tuple_once_in_fewer_blocks(spark, monkeypatch):
    def emit_tuples(batches):
        for batch in batches:
            for ids in np.array_split(batch["id"].to_numpy(), 10):
                yield ids % 47, exchange.build_matrix(ids, splitmix64(ids))

    def summarize_shards(batches):
        for shard, matrices in exchange.gather(batches):
            blocks = list(matrices)
            ids, hashes = np.concatenate(blocks, axis=1)
            valid_ids = sorted(ids[hashes == splitmix64(ids)].tolist())
            received_ids = pa.array([valid_ids], pa.list_(pa.int64()))
            yield pa.record_batch(
                {"shard": [shard], "numbers": received_ids, "n_blocks": [len(blocks)]}
            )

    def count_shuffle_blocks(max_fan_out):
        monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
        shuffled_df = exchange.scatter(
            spark.range(9_000, numPartitions=9), emit_tuples, n_shards=48, n_columns=2
        )
        shards = sorted(
            map_batches(
                shuffled_df,
                summarize_shards,
                "shard long, numbers array<long>, n_blocks long",
            ).collect()
        )
        assert [row[:2] for row in shards] == [
            *((i, list(range(i, 9_000, 47))) for i in range(47)),
            (47, []),
        ]
        return sum(row.n_blocks for row in shards)

    assert 10 * count_shuffle_blocks(max_fan_out=47) < count_shuffle_blocks(
        max_fan_out=48
    )


def test_finds_near_duplicates_with_two_hop_shuffle(spark, relayed):
    docs = table(
        spark,
        [(i, generate_text(i % 20, 100) + " again" * (i // 20)) for i in range(40)],
    )
    components = (
        near_duplicate_components(docs).select("doc_id", "component_id").collect()
    )
    assert sorted(components) == [(i, i % 20) for i in range(40)]
    assert sorted(
        row.doc_id for row in dedup_lines(docs).collect() if row.removed_lines
    ) == list(range(20, 40))
