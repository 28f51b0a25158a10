"""Exact links within groups of candidates, from their full shingle sets.

A table of candidates has `doc_id`, `group`, `size` and `shingles`. A group that fits one block is
compared in one go. In a larger one, most documents are settled by a comparison with its most typical.
The others are compared only with those that share a rare shingle with them, block against block.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.arrays import lengths_to_run_ids, run_bounds, flatten_list_array
from tidemill.llm.documents import broadcast_if_few_rows, get_shuffle_partitions
from tidemill.llm.near_duplicates.links import (
    LINK_SCHEMA,
    find_connected_groups,
    build_spanning_links,
)
from tidemill.operators.distribution import join_lookup
from tidemill.workspace import materialize

# A block holds about this many shingles, each document counting for some more so that their number is bounded too.
BLOCK_SHINGLES = 2**18
_SHINGLES_PER_DOCUMENT = 2**8

# The cells of a document-by-shingle matrix that are filled at a time.
_MATRIX_CELLS = 2**22


def _meets_jaccard_threshold(overlap, one_size, other_size, threshold: Fraction):
    """Whether overlap / union is at least the threshold, in whole numbers; for arrays and for columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (one_size + other_size) * threshold.numerator
    )


def _pairwise_overlaps(bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """For every two different sets, the number of shingles that they share."""
    sets = len(bounds) - 1
    order = np.argsort(shingles, kind="stable")
    holders = np.diff(run_bounds(shingles[order]))
    rows = lengths_to_run_ids(np.diff(bounds))[order][np.repeat(holders > 1, holders)]
    columns = lengths_to_run_ids(holders[holders > 1])
    shared = np.count_nonzero(holders > 1)
    overlaps = np.zeros((sets, sets), np.int64)
    width = _MATRIX_CELLS // sets
    for first in range(0, shared, width):
        some = slice(*np.searchsorted(columns, [first, first + width]))
        matrix = np.zeros((sets, min(width, shared - first)), np.float32)
        matrix[rows[some], columns[some] - first] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def _blocks_needed(condition: Column, block_shingles: int) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("size") + _SHINGLES_PER_DOCUMENT).otherwise(0))
        / block_shingles
    )


def _assign_prefix_filter_cells(large: DataFrame, threshold: Fraction) -> DataFrame:
    """Put each `doc_id` into cells, such that any two similar documents share a `cell`, and rate its `typicality`.

    This is a prefix filter. With shingles ordered from rare to common, the first one that two similar
    sets share must leave enough after it in both. Documents that share only boilerplate have no such
    shingle and drop out. A shingle's cell is named after the first document that has it.
    """
    held = large.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    counts = (
        held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    document = Window.partitionBy("doc_id")
    ranked = join_lookup(held, counts, ["shingle"], "inner").withColumns(
        {
            "remaining": F.row_number()
            .over(document.orderBy(F.desc("holders"), "shingle"))
            .cast("bigint"),
            "typicality": F.sum("holders").over(document) / F.sqrt("size"),
        }
    )
    remaining = F.col("remaining")
    size = F.col("size")
    rare = materialize(
        ranked.filter(_meets_jaccard_threshold(remaining, size, remaining, threshold)),
        "rare-shingles",
    )
    cells = rare.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.min("doc_id").alias("cell")
    )
    leaves_enough = _meets_jaccard_threshold(
        remaining, size, F.col("smallest"), threshold
    )
    viable = join_lookup(rare, cells, ["shingle"], "inner").filter(leaves_enough)
    return materialize(
        viable.select("doc_id", "typicality", "cell").distinct(), "cells"
    )


def _link_to_pivots(
    large: DataFrame, cells: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each document with its `pivot`, the most typical that cells connect it to. A match is `settled`."""
    groups = find_connected_groups(
        cells.select(F.col("doc_id").alias("src"), F.col("cell").alias("dst"))
    )
    rated = (
        cells.groupBy("doc_id")
        .agg(F.max("typicality").alias("typicality"))
        .join(groups, "doc_id")
    )
    candidates = materialize(large.drop("group").join(rated, "doc_id"), "regrouped")
    pivots = candidates.groupBy("group").agg(
        F.max(F.struct("typicality", "doc_id", "size", "shingles")).alias("pivot")
    )
    overlap = F.size(F.array_intersect("shingles", "pivot.shingles")).cast("bigint")
    return join_lookup(candidates, pivots, ["group"], "inner").withColumns(
        {
            "settled": _meets_jaccard_threshold(
                overlap, F.col("size"), F.col("pivot.size"), threshold
            ),
            "pivot": F.col("pivot.doc_id"),
        }
    )


def _replicate_to_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Copy documents into tiles of two blocks, so that any two of a `cell` meet unless both are settled."""
    settled = F.col("settled")
    counts = members.groupBy("cell").agg(
        F.count("*").alias("members"),
        _blocks_needed(~settled, block_shingles).alias("open_blocks"),
        _blocks_needed(settled, block_shingles).alias("settled_blocks"),
    )
    draw = F.xxhash64("doc_id")
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    own = F.when(settled, open_blocks + F.pmod(draw, settled_blocks)).otherwise(
        F.pmod(draw, open_blocks)
    )
    partners = F.when(settled, open_blocks).otherwise(open_blocks + settled_blocks)
    return (
        join_lookup(
            members, counts.filter("open_blocks > 0 AND members > 1"), ["cell"], "inner"
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumns(
            {"tile_row": F.least(own, "other"), "tile_column": F.greatest(own, "other")}
        )
    )


def verify_candidates(
    candidates: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Links that connect exactly what the pairs of each group with a similarity of at least `threshold` connect."""

    def compare(tile: pa.Table) -> pa.Table:
        ids, (bounds, shingles) = tile["doc_id"].to_numpy(), flatten_list_array(
            tile["shingles"]
        )
        sizes = np.diff(bounds)
        left, right = np.nonzero(
            np.triu(
                _meets_jaccard_threshold(
                    _pairwise_overlaps(bounds, shingles),
                    sizes,
                    sizes[:, None],
                    threshold,
                ),
                1,
            )
        )
        return pa.Table.from_batches([build_spanning_links(ids[left], ids[right])])

    needs = candidates.groupBy("group").agg(
        _blocks_needed(F.lit(True), block_shingles).alias("blocks")
    )
    large_groups = broadcast_if_few_rows(
        materialize(needs.filter("blocks > 1").select("group"), "large-groups")
    )
    small = candidates.join(large_groups, "group", "left_anti")
    tiles = small.selectExpr(
        "group AS cell", "0L AS tile_row", "0L AS tile_column", "doc_id", "shingles"
    )
    links = candidates.sparkSession.createDataFrame([], LINK_SCHEMA).limit(0)
    if not large_groups.isEmpty():
        large = candidates.join(large_groups, "group")
        cells = _assign_prefix_filter_cells(large, threshold)
        pivoted = materialize(_link_to_pivots(large, cells, threshold), "pivoted")
        links = pivoted.filter("settled").select(
            F.col("doc_id").alias("src"), F.col("pivot").alias("dst")
        )
        places = _replicate_to_tiles(
            cells.join(pivoted.select("doc_id", "size", "settled"), "doc_id"),
            block_shingles,
        )
        tiles = tiles.union(
            places.join(pivoted.select("doc_id", "shingles"), "doc_id").select(
                tiles.columns
            )
        )
    keys = ("cell", "tile_row", "tile_column")
    spread = tiles.repartition(get_shuffle_partitions(tiles), *keys)
    return spread.groupBy(*keys).applyInArrow(compare, LINK_SCHEMA).unionByName(links)
