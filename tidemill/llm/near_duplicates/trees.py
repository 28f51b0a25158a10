"""Candidate generation using chosen-path trees.

Each tree node selects a signature position by hashing its own path, then partitions its documents
into child nodes by their MinHash value at that position. Two sets with similarity s therefore
share a node after d levels with probability s ** d.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import concat_ranges
from tidemill.llm.documents import broadcast_if_few_rows
from tidemill.llm.near_duplicates.links import LINK_SCHEMA, build_spanning_links
from tidemill.llm.near_duplicates.shingles import TOKEN_TYPE
from tidemill.operators.distribution import join_lookup
from tidemill.workspace import materialize

# In a large corpus a single MinHash value often matches by chance, so node sizes are first computed after two splits.
_FIRST_MEASURED_DEPTH = 2


@dataclass(frozen=True)
class Forest:
    """Configuration for the chosen-path trees.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold, which determines the number
            of trees. Recall is higher for more similar pairs.
        tokens: Number of MinHash values in a signature.
        leaf_size: Nodes with at most this many documents stop splitting and are compared exhaustively.
        depth: Maximum number of splits. If a node still exceeds `leaf_size`, all its documents are candidates.
    """

    recall: float = 0.99999
    tokens: int = 96
    leaf_size: int = 64
    depth: int = 4
    seed: int = 0

    def sizing(self, threshold: float) -> tuple[int, int]:
        """Return the number of trees and the minimum number of matching MinHash values for a candidate pair.

        Each is allotted half of the false negative budget.
        """
        max_miss_rate = (1 - self.recall) / 2
        n = self.tokens
        match_probs = [
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n + 1)
        ]
        min_matches = sum(total <= max_miss_rate for total in accumulate(match_probs))
        if not min_matches or max_miss_rate <= 0 or self.depth < _FIRST_MEASURED_DEPTH:
            raise ValueError(
                f"{self} cannot reach its recall at a threshold of {threshold}."
            )

        def miss_rate(num_trees: int) -> float:
            return sum(
                match_probs[k] * (1 - (k / n) ** self.depth) ** num_trees
                for k in range(min_matches, n + 1)
            )

        return (
            next(
                num_trees
                for num_trees in count(1)
                if miss_rate(num_trees) <= max_miss_rate
            ),
            min_matches,
        )

    def child(self, node: Column) -> Column:
        """Return the id of the child of `node` selected by the row's `signature`."""
        width = TOKEN_TYPE.itemsize
        start = F.pmod(node, F.lit(self.tokens)).cast("int") * width + 1
        return F.xxhash64(node, F.substring("signature", start, width))


def _compare_leaves(
    members: DataFrame, signatures: DataFrame, forest: Forest, min_matches: int
) -> DataFrame:
    """Compare all signature pairs within each leaf, after deduplicating identical leaves across trees."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            rows = batch["members"].flatten()
            ids = rows.field("doc_id").to_numpy()
            minhashes = np.frombuffer(
                b"".join(rows.field("signature").to_pylist()), TOKEN_TYPE
            ).reshape(-1, forest.tokens)
            remaining_in_leaf = np.repeat(sizes, sizes) - concat_ranges(1, sizes)
            left = right = ids[:0]
            for offset in range(1, sizes.max(initial=0)):
                indices = np.flatnonzero(remaining_in_leaf >= offset)
                indices = indices[
                    np.count_nonzero(
                        minhashes[indices] == minhashes[indices + offset], axis=1
                    )
                    >= min_matches
                ]
                left = np.append(left, ids[indices])
                right = np.append(right, ids[indices + offset])
            yield build_spanning_links(left, right)

    leaves = members.groupBy("node").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    deduplicated = (
        leaves.groupBy("ids")
        .agg(F.min("node").alias("node"))
        .select("node", F.explode("ids").alias("doc_id"))
    )
    by_leaf = deduplicated.join(signatures, "doc_id").groupBy("node")
    return by_leaf.agg(
        F.collect_list(F.struct("doc_id", "signature")).alias("members")
    ).mapInArrow(compare_signatures, LINK_SCHEMA)


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-document nodes, and add the node's `size` and smallest id (`first`) to the remaining rows."""
    node_stats = (
        members.groupBy("node")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("first"))
        .filter("size > 1")
    )
    return materialize(
        join_lookup(
            members,
            broadcast_if_few_rows(materialize(node_stats, "nodes")),
            ["node"],
            "inner",
        ),
        "level",
    )


def _compute_tree_paths(
    signatures: DataFrame, num_trees: int, forest: Forest
) -> DataFrame:
    """Return one row per `doc_id` and tree, with a node id column for each depth from `_FIRST_MEASURED_DEPTH` on."""
    roots = F.array(
        *(F.xxhash64(F.lit(forest.seed), F.lit(tree)) for tree in range(num_trees))
    )
    node_cols = [f"node_{depth}" for depth in range(forest.depth + 1)]
    paths = signatures.select(
        "doc_id", "signature", F.explode(roots).alias(node_cols[0])
    )
    for parent, child in pairwise(node_cols):
        paths = paths.withColumn(child, forest.child(F.col(parent)))
    return paths.select("doc_id", *node_cols[_FIRST_MEASURED_DEPTH:])


def find_candidate_links(
    signatures: DataFrame, threshold: float, forest: Forest
) -> DataFrame:
    """Return links connecting documents whose `signature`s suggest a similarity of at least `threshold`.

    All trees are traversed together, one level at a time. Each row carries the rest of its path, so
    signatures are joined back only at the leaves. No node yields more links than it has documents.
    """
    num_trees, min_matches = forest.sizing(threshold)
    frontier = _compute_tree_paths(signatures, num_trees, forest)
    levels = []
    is_oversized = F.col("size") > forest.leaf_size
    for node_col in frontier.columns[1:]:
        if levels and frontier.isEmpty():
            break
        level = _drop_singleton_nodes(frontier.withColumnRenamed(node_col, "node"))
        levels.append(level.select("doc_id", "node", "size", "first"))
        frontier = level.filter(is_oversized).drop("node", "size", "first")

    candidate_ids = broadcast_if_few_rows(
        materialize(levels[0].select("doc_id").distinct(), "in-company")
    )
    candidate_signatures = materialize(
        signatures.select("doc_id", "signature").join(candidate_ids, "doc_id"),
        "signatures",
    )
    leaves = reduce(DataFrame.unionByName, levels).filter(~is_oversized)
    oversized_node_links = (
        levels[-1]
        .filter(is_oversized)
        .select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    )
    return _compare_leaves(
        leaves, candidate_signatures, forest, min_matches
    ).unionByName(oversized_node_links)
