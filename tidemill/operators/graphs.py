"""Paths, connected components and reachability over edge tables with bigint `src` and `dst` columns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.distribution import join_lookup, tiled_join
from tidemill.workspace import materialize, new_temp_path

# Joins through a hub node are split into tiles of about this many edges per side.
HUB_TILE_EDGES = 2000

# Up to this many paths, the overhead of distributing the work exceeds the cost of enumerating them.
CHEAP_PATH_THRESHOLD = 1_000_000

# A task computes the connected components of this many edges (16 MB of ids) in about a second.
BLOCK_EDGES = 1_000_000


def join_adjacent_edges(
    first: DataFrame, second: DataFrame, tile_edges: int | None = HUB_TILE_EDGES
) -> DataFrame:
    """Join edges into two-hop paths where `first.dst` equals `second.src`.

    The result has `src`, `via`, `dst` and the remaining columns of both inputs. Paths through hub nodes
    are tiled across tasks; pass `tile_edges=None` to skip tiling when the result is known to be small.
    """
    incoming = first.withColumnRenamed("dst", "via")
    outgoing = second.withColumnRenamed("src", "via")
    if tile_edges is None:
        return incoming.join(outgoing, "via")
    return tiled_join(incoming, outgoing, "via", "src", "dst", tile_edges)


def count_two_hop_paths(
    edges: DataFrame, tile_edges: int = HUB_TILE_EDGES
) -> DataFrame:
    """Count the `paths` of two distinct edges from each `src` to each `dst`, omitting pairs with none.

    Parallel edges are aggregated before the join and their counts multiplied. Extra columns are treated
    as attributes of `dst` and preserved, which avoids joining them to the much larger set of paths.
    """
    counts = materialize(
        edges.groupBy(edges.columns).agg(F.count("*").alias("_second")), "edges"
    )
    paths = join_adjacent_edges(
        counts.select("src", "dst", F.col("_second").alias("_first")),
        counts,
        tile_edges,
    )
    is_self_loop = (F.col("src") == F.col("via")) & (F.col("via") == F.col("dst"))
    path_count = F.col("_first") * (F.col("_second") - is_self_loop.cast("int"))
    return (
        paths.groupBy(edges.columns)
        .agg(F.sum(path_count).alias("paths"))
        .where("paths > 0")
    )


def label_local_components(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Label nodes 0 to `node_count - 1` with the smallest node in their component. `edges` has one column per edge."""
    labels = np.arange(node_count)
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return labels


def _iter_edge_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[np.ndarray]:
    buffer = np.empty((2, 0), dtype=np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [batch["src"].to_numpy(), batch["dst"].to_numpy()]])
        while buffer.shape[1] > block_size:
            block, buffer = np.hsplit(buffer, [block_size])
            yield block
    yield buffer


def _choose_leaders(
    edges: DataFrame, seed: int, num_blocks: int, block_size: int
) -> DataFrame:
    """Map each node to its leader: the node with the smallest seeded hash connected to it within any one edge block."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_edge_blocks(batches, block_size):
            endpoints, nodes = pd.factorize(block.ravel())
            priorities = pd.util.hash_array(nodes + seed).view(np.int64)
            order = np.argsort(priorities)
            leaders = order[
                label_local_components(
                    np.argsort(order)[endpoints].reshape(2, -1), len(nodes)
                )
            ]
            yield pa.record_batch(
                {
                    "node": nodes[order],
                    "leader": nodes[leaders],
                    "priority": priorities[leaders],
                }
            )

    candidates = edges.coalesce(num_blocks).mapInArrow(
        find_candidates, "node bigint, leader bigint, priority bigint"
    )
    if num_blocks == 1:
        return candidates.drop("priority")
    return candidates.groupBy("node").agg(
        F.min_by("leader", "priority").alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    lookup = leaders.select(F.col("node").alias(column), F.col("leader").alias("_next"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return normalized.where("src != dst").distinct()


def connected_components(edges: DataFrame, block_size: int = BLOCK_EDGES) -> DataFrame:
    """Label each non-isolated `node` with a `leader` that identifies its connected component.

    Uses randomized contraction: each iteration ranks the nodes randomly and merges each into the
    top-ranked node nearby. Even with direct neighbours only, this shrinks any graph by a constant factor,
    so long chains need few iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Here tasks contract whole components within each block of `block_size` edges,
    so the algorithm terminates once the remaining edges fit in one block.
    """
    label_history = []
    while True:
        remaining = materialize(_to_undirected(edges), "edges")
        num_blocks = max(1, -(-remaining.count() // block_size))
        labels = materialize(
            _choose_leaders(remaining, len(label_history), num_blocks, block_size),
            "leaders",
        )
        if num_blocks == 1:
            break
        edges = _replace_with_leaders(
            _replace_with_leaders(remaining, "src", labels), "dst", labels
        )
        label_history.append(labels)
    for leaders in reversed(label_history):
        labels = materialize(_replace_with_leaders(leaders, "leader", labels), "labels")
    return labels.select("node", "leader")


def _choose_stride(
    frontier: DataFrame, visited: DataFrame, strides: list[int], path_threshold: int
) -> tuple[int, int]:
    """Return the largest eligible stride and its path count, or (0, 0) if `frontier` cannot be extended.

    A stride of n replaces n single hops, so it is eligible if it generates not many more paths than
    they would, or no more than `path_threshold`.
    """
    in_degrees = frontier.groupBy(F.col("dst").alias("src")).agg(
        F.count("*").alias("arrivals")
    )
    path_counts = [
        F.coalesce(F.sum(F.when(_is_step(stride), F.col("arrivals"))), F.lit(0))
        for stride in strides
    ]
    costs = join_lookup(visited, in_degrees, ["src"], "inner").agg(*path_counts).first()
    eligible = (
        pair
        for pair in zip(strides, costs)
        if pair[1] <= max(path_threshold, 4 * pair[0] * costs[0])
    )
    return max(eligible) if costs[0] else (0, 0)


def _is_step(stride: int) -> Column:
    """Match pairs that are exactly `stride` hops apart or that reach a target in fewer hops."""
    return (F.col("hops") == stride) | (F.col("at_target") & (F.col("hops") < stride))


def compute_shortest_hops(
    edges: DataFrame, targets: DataFrame, path_threshold: int = CHEAP_PATH_THRESHOLD
) -> DataFrame:
    """Return the minimum `hops` from each `src` to every other reachable `dst` in the single-column `targets`.

    Uses path doubling: each iteration extends the frontier (pairs at the current depth) with visited
    pairs. This can double the depth, so a chain of n edges takes about log2(n) iterations.
    Around hub nodes, doubling would rediscover the same pairs many times, so each iteration first counts
    the paths it would generate and reduces its stride if there are too many. No pair is stored twice,
    and pairs that do not end at a target are stored only at frontier depths.
    """
    reader = edges.sparkSession.read.schema(
        "src bigint, dst bigint, at_target boolean, hops int"
    )
    temp_dirs = []
    target_flags = targets.toDF("dst").distinct().withColumn("at_target", F.lit(True))
    one_hop_pairs = (
        edges.where("src != dst")
        .select("src", "dst", F.lit(1).alias("hops"))
        .distinct()
    )
    new_pairs = join_lookup(one_hop_pairs, target_flags, ["dst"]).fillna(
        {"at_target": False}
    )
    hops = F.col("hops")
    depth, strides = 1, [1]
    while True:
        temp_dirs.append(new_temp_path(edges.sparkSession, "hops"))
        new_pairs.write.parquet(temp_dirs[-1])
        visited = reader.parquet(*temp_dirs)
        frontier = reader.parquet(temp_dirs[-1]).where(hops == depth)
        # Any longer shortest path to a target has a suffix of this length, so stop if there is none.
        finished = frontier.where("at_target").isEmpty()
        stride, path_count = (
            (0, 0)
            if finished
            else _choose_stride(frontier, visited, strides, path_threshold)
        )
        if not stride:
            return visited.where("at_target").drop("at_target")
        tile_edges = HUB_TILE_EDGES if path_count > path_threshold else None
        extended = join_adjacent_edges(
            frontier.select("src", "dst"), visited.where(_is_step(stride)), tile_edges
        )
        by_endpoints = extended.where("src != dst").groupBy("src", "dst", "at_target")
        candidates = by_endpoints.agg((F.min(hops) + depth).alias("hops"))
        existing_pairs = join_lookup(
            visited, frontier.select("src").distinct(), ["src"], "left_semi"
        )
        new_pairs = candidates.join(existing_pairs, ["src", "dst"], "left_anti")
        depth = depth + stride
        strides += [depth] * (depth >= 2 * strides[-1])
