"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too, so each iteration performs two joins:

1. Local join: edges are self-joined on their target node, the pivot. All nodes that point to the
   same pivot are compared with each other and with the pivot.
2. Update: the best candidates are joined with the graph, and each node keeps its nearest ones.

Both joins operate on blocks of nodes. A vector is therefore shuffled once per block instead of once
per pair, and each local join is a small matrix product whose pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekerlens.llm.arrays import (
    find_equal_runs,
    from_list_array,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    mix64,
    to_list_array,
)
from seekerlens.llm.frames import checkpoint_and_cleanup

# A pivot with more nodes than this is split into several join groups, reassigned each iteration.
LOCAL_JOIN_SIZE = 64
DISTANCE_CELLS_PER_BATCH = 1 << 18
CANDIDATES_PER_JOIN = 3

# During graph construction, unit vectors are quantized to 16-bit integers with this scale.
QUANTIZATION_SCALE = 32767

_GRAPH_SCHEMA = (
    "block long, node long, code array<short>, neighbours array<long>, distances array<float>,"
    " fresh array<boolean>"
)
# Each row is a message from one block to another. `counts` splits the following lists by node.
_JOIN_REQUESTS_SCHEMA = (
    "block long, nodes array<long>, limits array<float>, codes array<short>, counts array<long>,"
    " hosts array<long>, fresh array<boolean>"
)
_CANDIDATES_SCHEMA = "block long, nodes array<long>, counts array<long>, others array<long>, distances array<float>"


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. `degree` is the number of neighbours per node. Iteration stops once the
    fraction of updated edges is at most `settled`, or after `max_steps` iterations."""

    degree: int = 48
    settled: float = 0.05
    max_steps: int = 30
    nodes_per_block: int = 4096


def build_neighbour_graph(
    nodes_df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``node, neighbours`` (nearest first) for distinct ``node`` ids with ``unit`` vectors
    of equal dimension. All sampling is hash-based, so task retries are deterministic.
    """
    n_nodes = nodes_df.count()
    n_blocks = n_nodes // config.nodes_per_block + 1

    @F.arrow_udf("long")
    def assign_block(ids: pa.Array) -> pa.Array:
        return pa.array(_hash_to_blocks(np.asarray(ids), n_blocks))

    graph_df = checkpoint_and_cleanup(
        nodes_df.select(
            assign_block("node").alias("block"),
            "node",
            F.transform(
                "unit", lambda x: F.rint(x * QUANTIZATION_SCALE).cast("short")
            ).alias("code"),
            F.array().cast("array<long>").alias("neighbours"),
            F.array().cast("array<float>").alias("distances"),
            F.array().cast("array<boolean>").alias("fresh"),
        )
    )
    for step in range(config.max_steps):
        graph_df = checkpoint_and_cleanup(
            _refine_graph(graph_df, n_nodes, n_blocks, config.degree, step)
        )
        n_updated_edges = (
            graph_df.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0] or 0
        )
        if n_updated_edges <= config.settled * n_nodes * config.degree:
            break
    return graph_df.select("node", "neighbours")


def _refine_graph(
    graph_df: DataFrame, n_nodes: int, n_blocks: int, degree: int, step: int
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_join_requests(batch, n_blocks, degree) for batch in batches)

    def run_local_joins(requests: pa.Table) -> pa.Table:
        return _generate_candidates(requests, n_blocks, degree, step)

    def update_block(graph_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _update_neighbours(graph_block, candidates, degree)

    source_df = graph_df if step else _with_random_pivots(graph_df, n_nodes, degree)
    candidates_df = (
        source_df.mapInArrow(build_requests, _JOIN_REQUESTS_SCHEMA)
        .groupBy("block")
        .applyInArrow(run_local_joins, _CANDIDATES_SCHEMA)
    )
    # Re-alias the columns: both sides share the graph's lineage, and cogroup needs them distinct.
    aliased_df = graph_df.select(
        *(F.col(name).alias(name) for name in graph_df.columns)
    )
    return (
        aliased_df.groupBy("block")
        .cogroup(candidates_df.groupBy("block"))
        .applyInArrow(update_block, _GRAPH_SCHEMA)
    )


def _with_random_pivots(graph_df: DataFrame, n_nodes: int, degree: int) -> DataFrame:
    """Initialize the graph by hashing nodes to synthetic pivots of about one join group each."""
    n_groups = F.lit(n_nodes // LOCAL_JOIN_SIZE + 1)
    pivots = F.transform(
        F.sequence(F.lit(0), F.lit(degree // 2)),
        lambda seed: F.xxhash64(seed, F.pmod(F.xxhash64(seed, "node"), n_groups)),
    )
    is_new = F.array_repeat(F.lit(True), degree // 2 + 1)
    return graph_df.withColumns({"neighbours": pivots, "fresh": is_new})


def _hash_to_blocks(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    return (mix64(ids) % np.uint64(n_blocks)).astype(np.int64)


def _build_join_requests(
    graph_batch: pa.RecordBatch, n_blocks: int, degree: int
) -> pa.RecordBatch:
    """Route each node to the blocks of its pivots, which are its neighbours and the node itself."""
    nodes = np.asarray(graph_batch["node"])
    neighbours, neighbour_counts = from_list_array(graph_batch["neighbours"])
    rows = np.concatenate([lengths_to_run_ids(neighbour_counts), np.arange(len(nodes))])
    pivots = np.concatenate([neighbours, nodes])
    is_new = np.concatenate(
        [from_list_array(graph_batch["fresh"])[0], np.zeros(len(nodes), bool)]
    )
    distances, distance_counts = from_list_array(graph_batch["distances"])
    thresholds = np.full(len(nodes), np.inf, np.float32)
    thresholds[distance_counts == degree] = distances[
        np.cumsum(distance_counts)[distance_counts == degree] - 1
    ]

    # Nodes that point to a hub are joined in their own blocks, to avoid skewing the hub's block.
    _, pivot_indices, pivot_counts = np.unique(
        pivots, return_inverse=True, return_counts=True
    )
    join_blocks = _hash_to_blocks(
        np.where(
            pivot_counts[pivot_indices] > 4 * LOCAL_JOIN_SIZE, nodes[rows], pivots
        ),
        n_blocks,
    )
    order = np.argsort(join_blocks * len(nodes) + rows)
    starts, counts = find_equal_runs(join_blocks[order], rows[order])
    source_rows = rows[order[starts]]
    target_blocks = join_blocks[order[starts]]
    block_starts, block_sizes = find_equal_runs(target_blocks)
    codes = from_list_array(graph_batch["code"])[0].reshape(len(nodes), -1)
    return pa.record_batch(
        {
            "block": target_blocks[block_starts],
            "nodes": to_list_array(nodes[source_rows], block_sizes),
            "limits": to_list_array(thresholds[source_rows], block_sizes),
            "codes": to_list_array(
                codes[source_rows].ravel(), block_sizes * codes.shape[1]
            ),
            "counts": to_list_array(counts, block_sizes),
            "hosts": to_list_array(pivots[order], run_sums(counts, block_sizes)),
            "fresh": to_list_array(is_new[order], run_sums(counts, block_sizes)),
        }
    )


def _generate_candidates(
    requests: pa.Table, n_blocks: int, degree: int, step: int
) -> pa.Table:
    """Run a block's local joins and return each node's candidates below its distance threshold."""
    nodes, thresholds, codes, counts, pivots, is_new = _unpack_messages(requests)
    codes = codes.reshape(len(nodes), -1)
    node_indices = lengths_to_run_ids(counts)
    join_groups = _assign_join_groups(pivots, nodes[node_indices], step)

    candidate_edges = [(node_indices[:0], node_indices[:0], thresholds[:0])]
    groups_per_batch = max(
        DISTANCE_CELLS_PER_BATCH
        // (LOCAL_JOIN_SIZE * max(LOCAL_JOIN_SIZE, codes.shape[1])),
        1,
    )
    for batch_start in range(0, len(join_groups), groups_per_batch):
        groups = join_groups[batch_start : batch_start + groups_per_batch]
        members = node_indices[groups]
        distances = _pairwise_distances(
            codes[members], groups >= 0, is_new[groups]
        ).reshape(-1, LOCAL_JOIN_SIZE)
        active_slots = np.flatnonzero(groups >= 0)
        for _ in range(CANDIDATES_PER_JOIN):
            nearest = distances.argmin(1)[active_slots]
            is_closer = (
                distances[active_slots, nearest]
                < thresholds[members.flat[active_slots]]
            )
            active_slots = active_slots[is_closer]
            nearest = nearest[is_closer]
            targets = members[active_slots // LOCAL_JOIN_SIZE, nearest]
            candidate_edges.append(
                (members.flat[active_slots], targets, distances[active_slots, nearest])
            )
            distances[active_slots, nearest] = np.inf

    sources, targets, distances = map(np.concatenate, zip(*candidate_edges))
    node_blocks = _hash_to_blocks(nodes, n_blocks)
    top_indices = _top_k_indices(
        node_blocks[sources] * len(nodes) + sources, nodes[targets], distances, degree
    )
    starts, counts = find_equal_runs(sources[top_indices])
    unique_sources = sources[top_indices[starts]]
    block_starts, block_sizes = find_equal_runs(node_blocks[unique_sources])
    return pa.table(
        {
            "block": node_blocks[unique_sources[block_starts]],
            "nodes": to_list_array(nodes[unique_sources], block_sizes),
            "counts": to_list_array(counts, block_sizes),
            "others": to_list_array(
                nodes[targets[top_indices]], run_sums(counts, block_sizes)
            ),
            "distances": to_list_array(
                distances[top_indices], run_sums(counts, block_sizes)
            ),
        }
    )


def _unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Flatten each list column of a block's messages into a single array."""
    return [
        from_list_array(column)[0] for column in messages.drop_columns("block").columns
    ]


def _assign_join_groups(pivots: np.ndarray, nodes: np.ndarray, step: int) -> np.ndarray:
    """Return one row of request indices per join group of at least two nodes, padded with -1."""
    order = np.lexsort((mix64(mix64(nodes) + np.uint64(step)), pivots))
    _, pivot_counts = find_equal_runs(pivots[order])
    group_counts = -(-pivot_counts // LOCAL_JOIN_SIZE)
    slots, group_indices = np.divmod(
        concat_ranges(0, pivot_counts), np.repeat(group_counts, pivot_counts)
    )
    join_groups = np.full((group_counts.sum(), LOCAL_JOIN_SIZE), -1)
    join_groups[
        np.repeat(np.cumsum(group_counts) - group_counts, pivot_counts) + group_indices,
        slots,
    ] = order
    return join_groups[join_groups[:, 1] >= 0]


def _pairwise_distances(
    codes: np.ndarray, is_valid: np.ndarray, is_new: np.ndarray
) -> np.ndarray:
    """Compute squared distances within each join group. Self-distances, distances to padding and
    pairs where neither edge is new are set to infinity. Centring each group on its first vector
    preserves precision for near-duplicates."""
    points = codes.astype(np.float32)
    points -= points[:, :1].copy()
    squared_norms = np.einsum("rsd,rsd->rs", points, points)
    distances = points @ (-2 * points.transpose(0, 2, 1))
    distances += squared_norms[:, :, None]
    distances += np.where(is_valid, squared_norms, np.float32(np.inf))[:, None, :]
    np.putmask(distances, ~(is_new[:, :, None] | is_new[:, None, :]), np.inf)
    distances[:, np.arange(LOCAL_JOIN_SIZE), np.arange(LOCAL_JOIN_SIZE)] = np.inf
    return distances


def _top_k_indices(
    sources: np.ndarray, targets: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's `k` nearest distinct targets, sorted by source and
    distance. Duplicate edges keep their first occurrence."""
    order = np.lexsort((targets, sources))
    order = order[find_equal_runs(sources[order], targets[order])[0]]
    order = order[np.lexsort((distances[order], sources[order]))]
    return order[concat_ranges(0, find_equal_runs(sources[order])[1]) < k]


def _update_neighbours(
    graph_block: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Merge candidates into a graph block, keeping each node's `degree` nearest neighbours."""
    graph_block = graph_block.sort_by("node")
    current_neighbours, current_counts = from_list_array(graph_block["neighbours"])
    candidate_sources, candidate_counts, candidate_targets, candidate_distances = (
        _unpack_messages(candidates)
    )
    candidate_sources = np.asarray(graph_block["node"]).searchsorted(candidate_sources)
    # Rounding differs between join groups, so sort by distance to deduplicate deterministically.
    order = np.argsort(candidate_distances)
    sources = np.concatenate(
        [
            lengths_to_run_ids(current_counts),
            np.repeat(candidate_sources, candidate_counts)[order],
        ]
    )
    targets = np.concatenate([current_neighbours, candidate_targets[order]])
    distances = np.concatenate(
        [from_list_array(graph_block["distances"])[0], candidate_distances[order]]
    )

    top_indices = _top_k_indices(sources, targets, distances, degree)
    counts = np.bincount(sources[top_indices], minlength=len(graph_block))
    return pa.table(
        {
            **{name: graph_block[name] for name in ("block", "node", "code")},
            "neighbours": to_list_array(targets[top_indices], counts),
            "distances": to_list_array(distances[top_indices], counts),
            "fresh": to_list_array(top_indices >= len(current_neighbours), counts),
        }
    )
