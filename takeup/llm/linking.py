"""Find which members of a group are connected by a pairwise predicate, without enumerating all pairs.

Each member row has a 64-bit ``group``, an orderable ``node``, a binary ``payload`` for the predicate, and
``n_pieces``, the number of splits the group needs for each to fit in a task. Tasks process *tiles*: one split,
optionally with probe rows replicated from the group's other splits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takeup.llm.arrays import factorize, hash_rows, row_indices, find_runs
from takeup.llm.batches import CHUNK_BYTES, Batches, map_batches, split_batches_by_bytes
from takeup.llm.components import connected_components
from takeup.operators.joins import LookupTable
from takeup.session import get_shuffle_parallelism
from takeup.sources.scratch import materialize, materialize_with_metrics

# Builds a predicate from payloads and their tile ids. The predicate takes pairs of row indices and returns a mask
# of the linked pairs. Within one call, all pairs from a tile share the same first row.
PairPredicate = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

HUBS_PER_GROUP = 8


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows sorted by ``tile`` into small batches so that no tile spans a batch boundary."""
    buffer: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches, CHUNK_BYTES, "payload"):
        last_tile_start = int(find_runs(batch["tile"].to_numpy())[0][-1])
        if last_tile_start or (buffer and buffer[0]["tile"][0] != batch["tile"][0]):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_tile_components(
    tile_ids: np.ndarray, known: np.ndarray, is_linked: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's connected component within its tile, and the number of links it found as a pivot.

    All tiles are processed in lockstep. In each, a pivot row from the smallest component is compared with the active
    rows of the other components and then deactivated. A tile is done once all its active rows are in one component,
    so near-duplicates take a single pass.
    """
    n_rows = len(tile_ids)
    initial_labels = factorize(hash_rows([tile_ids, known]))[1]
    parents = np.arange(n_rows)
    component_sizes = np.bincount(initial_labels)
    n_links = np.zeros(n_rows, np.int64)
    active_rows = np.arange(n_rows)
    labels = initial_labels
    while len(active_rows):
        starts, lengths = find_runs(tile_ids[active_rows])
        tile_pivots = (
            np.minimum.reduceat(
                component_sizes[labels] * n_rows + np.arange(len(active_rows)), starts
            )
            % n_rows
        )
        pivots = np.repeat(tile_pivots, lengths)
        is_candidate = labels != labels[pivots]
        candidates = np.flatnonzero(is_candidate)
        matches = (
            candidates[
                is_linked(active_rows[pivots[candidates]], active_rows[candidates])
            ]
            if len(candidates)
            else candidates
        )

        np.add.at(n_links, active_rows[pivots[matches]], 1)
        parents[labels[matches]] = labels[pivots[matches]]
        merged_labels = np.unique(labels[matches])
        np.add.at(
            component_sizes, parents[merged_labels], component_sizes[merged_labels]
        )
        is_active = np.repeat(np.logical_or.reduceat(is_candidate, starts), lengths)
        is_active[tile_pivots] = False
        active_rows = active_rows[is_active]
        labels = parents[labels[is_active]]

    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents[initial_labels], n_links


def _link_tiles(tiles: DataFrame, make_predicate: PairPredicate) -> DataFrame:
    """Return ``group``, the component's ``first`` node and ``n_links`` for each non-singleton node in a tile."""

    def link_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            tile_ids = row_indices(find_runs(batch["tile"].to_numpy())[1])
            labels, n_links = _find_tile_components(
                tile_ids,
                batch["known"].to_numpy(),
                make_predicate(batch["payload"], tile_ids),
            )
            _, first_idx, inverse, sizes = np.unique(
                labels, return_index=True, return_inverse=True, return_counts=True
            )
            columns = {name: batch[name] for name in ("group", "n_pieces", "node")}
            columns |= {
                "first": batch["node"].take(first_idx[inverse]),
                "n_links": n_links,
            }
            yield pa.record_batch(columns).filter(sizes[inverse] > 1)

    node_type = tiles.schema["node"].dataType.simpleString()
    sorted_tiles = tiles.repartition(
        get_shuffle_parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    return map_batches(
        sorted_tiles,
        link_partition,
        f"group long, n_pieces long, node {node_type}, first {node_type}, n_links long",
    )


def _hash_split_id(n_splits_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(n_splits_col))


def _explode_split_ids(n_splits_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_splits_col) - 1))


def _assign_tiles(
    members: DataFrame,
    split_id: Column,
    probe_split_id: Column | None = None,
    known: str = "node",
) -> DataFrame:
    """Assign members to tiles by split and probe split. Rows with equal ``known`` values count as already linked."""
    salted = members.select(
        "*",
        split_id.alias("piece"),
        (F.lit(0) if probe_split_id is None else probe_split_id).alias("party"),
    )
    tile_id = F.xxhash64("group", "piece", "party")
    return salted.select(
        tile_id.alias("tile"),
        F.xxhash64(known).alias("known"),
        "group",
        "n_pieces",
        "node",
        "payload",
    )


def _link_via_hubs(
    split_members: DataFrame, local_links: DataFrame, make_predicate: PairPredicate
) -> DataFrame:
    """Replicate each split group's best-connected members to all its splits, connecting groups of near-duplicates."""
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("n_links"), "node")
    )
    ranked = local_links.filter("n_pieces > 1 AND n_links > 0").withColumn("rank", rank)
    hubs = split_members.join(
        ranked.filter(F.col("rank") <= HUBS_PER_GROUP), ["group", "node"], "semi"
    )
    return _link_tiles(
        _assign_tiles(split_members, _hash_split_id("n_pieces")).union(
            _assign_tiles(hubs, _explode_split_ids("n_pieces"))
        ),
        make_predicate,
    )


def _link_remaining_members(
    split_members: DataFrame, links: DataFrame, make_predicate: PairPredicate
) -> DataFrame:
    """Replicate members outside their group's largest component to all its splits, covering every remaining pair."""
    labeled = (
        connected_components(links)
        .attach(split_members, ["node"], "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    component_sizes = labeled.groupBy("group", "n_pieces", "root").agg(
        F.count("*").alias("n")
    )
    largest_components = component_sizes.groupBy("group", "n_pieces").agg(
        F.max(F.struct("n", "root"))["root"].alias("main"),
        F.expr("ceil(n_pieces * (sum(n) - max(n)) / sum(n)) AS n_parties"),
    )
    candidates = LookupTable.of(
        largest_components.filter("n_parties > 0").drop("n_pieces")
    ).attach(labeled, ["group"])
    probes = _assign_tiles(
        candidates.filter("root != main"),
        _explode_split_ids("n_pieces"),
        _hash_split_id("n_parties"),
        known="root",
    )
    return _link_tiles(
        _assign_tiles(
            candidates,
            _hash_split_id("n_pieces"),
            _explode_split_ids("n_parties"),
            known="root",
        ).union(probes),
        make_predicate,
    )


def link_within_groups(members: DataFrame, make_predicate: PairPredicate) -> DataFrame:
    """Return edges with the same connected components as all within-group pairs that satisfy the predicate.

    Each tile emits at most one edge per member. A group's cost is linear when most of it is one component, and
    grows with its size times the number of members outside that component.
    """
    members, metrics = materialize_with_metrics(members, most_pieces=F.max("n_pieces"))
    links = _link_tiles(
        _assign_tiles(members, _hash_split_id("n_pieces")), make_predicate
    )
    if (metrics["most_pieces"] or 1) > 1:
        split_members = members.filter("n_pieces > 1")
        links = materialize(links)
        links = links.union(
            materialize(_link_via_hubs(split_members, links, make_predicate))
        )
        links = links.union(
            _link_remaining_members(
                split_members, links.select("node", "first"), make_predicate
            )
        )
    return links.select("node", "first")
