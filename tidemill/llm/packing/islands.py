"""Sequence packing using an island-model genetic algorithm with elite migration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.documents import get_shuffle_partitions
from tidemill.llm.packing.genetic import Island
from tidemill.llm.packing.pieces import SEQUENCE_TOKENS
from tidemill.workspace import materialize

_POPULATION_SCHEMA = "shard bigint, island int, cost double, emptiest_bin bigint, lengths array<int>, packing array<int>"


@dataclass(frozen=True)
class Evolution:
    """Search settings for the genetic bin-packing algorithm.

    Attributes:
        shard_pieces: Target number of pieces per shard. Shards are packed independently, which bounds task memory.
        islands: Number of populations per shard, each run as a separate Spark group.
        epochs: Number of evolution rounds. Between rounds, each island's best packing migrates to the next island.
        population: Number of packings retained per island.
        children: Number of crossovers per island and epoch.
    """

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 0


def _run_epoch(
    population_df: DataFrame,
    epoch: int,
    capacity: int,
    evolution: Evolution,
    num_partitions: int,
) -> DataFrame:
    """Run one epoch on every island and migrate a copy of each elite to the next island in the ring."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(lengths, capacity, [evolution.seed, shard_id, island_id, epoch])
        input_packings = [
            packing.values.to_numpy().astype(np.int64)
            for packing in group["packing"].drop_null()
        ]
        parents = sorted(input_packings, key=np.ndarray.tobytes) or island.founders(
            evolution.population
        )
        survivors = island.evolve(parents, evolution.population, evolution.children)
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(
                    [island_id] * len(survivors)
                    + [(island_id + 1) % evolution.islands],
                    pa.int32(),
                ),
                "cost": [island.cost(packing) for packing in packings],
                "emptiest_bin": [
                    island.loads(packing).argmin() for packing in packings
                ],
                "lengths": [lengths] * len(packings),
                "packing": [packing.astype(np.int32) for packing in packings],
            }
        )

    keys = ("shard", "island")
    return (
        population_df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(evolve_island, _POPULATION_SCHEMA)
    )


def _pack_shards(
    items: DataFrame, shard_count: int, capacity: int, evolution: Evolution
) -> DataFrame:
    """Pack each shard and return `item`, `length`, `sequence_id`, `offset` and `in_emptiest`.

    `in_emptiest` flags the items in the shard's least-filled sequence.
    """
    num_partitions = min(shard_count * evolution.islands, get_shuffle_partitions(items))
    members = F.sort_array(
        F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "item")),
        asc=False,
    )
    shard_id = F.pmod(F.xxhash64("item"), F.lit(shard_count)).alias("shard")
    shards_df = materialize(
        items.groupBy(shard_id).agg(members.alias("members")), "shards"
    )

    population_df = shards_df.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("members.length").alias("lengths"),
        F.lit(None).cast("array<int>").alias("packing"),
    )
    for epoch in range(evolution.epochs):
        population_df = _run_epoch(
            population_df, epoch, capacity, evolution, num_partitions
        )
    best_df = population_df.groupBy("shard").agg(
        F.min(F.struct("cost", "packing", "emptiest_bin")).alias("best")
    )

    assignments = F.inline(F.arrays_zip("members", "best.packing")).alias(
        "member", "bin"
    )
    binned_df = (
        shards_df.join(best_df, "shard")
        .select("shard", "best.emptiest_bin", assignments)
        .select("*", "member.*")
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy(F.desc("length"), "item")
    return binned_df.select(
        "item",
        "length",
        F.first("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
        (F.col("bin") == F.col("emptiest_bin")).alias("in_emptiest"),
    )


def _compute_placements(
    items: DataFrame, item_count: int, capacity: int, evolution: Evolution
) -> DataFrame:
    """Pack items per shard, then repack the shards' least-filled sequences together if that uses fewer sequences."""
    shard_count = max(1, -(-item_count // evolution.shard_pieces))
    placements_df = materialize(
        _pack_shards(items, shard_count, capacity, evolution), "placements"
    )
    leftover_df = placements_df.filter("in_emptiest")
    if shard_count > 1 and 2 * (leftover_count := leftover_df.count()) <= item_count:
        repacked_df = _compute_placements(
            leftover_df, leftover_count, capacity, evolution
        )
        if (
            repacked_df.filter("offset = 0").count()
            < leftover_df.filter("offset = 0").count()
        ):
            return placements_df.filter("NOT in_emptiest").unionByName(repacked_df)
    return placements_df


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: Evolution = Evolution(),
) -> DataFrame:
    """Bin-pack rows by `length` into sequences of `capacity` tokens, adding `sequence_id` and a contiguous `offset`.

    A full-length piece gets its own sequence and is never shuffled. Shorter pieces are hash-partitioned
    into shards, and only their lengths are passed to the genetic algorithm. No shard uses more sequences
    than best-fit decreasing would. Duplicate rows are preserved, and rows with a null or non-positive
    length are dropped. Sequence ids are arbitrary.

    Raises:
        ValueError: If a piece is longer than `capacity`.
    """
    indexed_df = pieces.filter(F.col("length") > 0).select(
        F.monotonically_increasing_id().alias("item"),
        "length",
        F.struct("*").alias("row"),
    )
    items_df = materialize(indexed_df, "pieces")
    is_partial = F.col("length") < capacity
    partial_count, max_length = items_df.agg(
        F.count_if(is_partial), F.max("length")
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit into a sequence of {capacity}."
        )
    placements_df = _compute_placements(
        items_df.filter(is_partial), partial_count, capacity, evolution
    ).select("item", "sequence_id", "offset")
    full_pieces_df = items_df.filter(~is_partial).withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("bigint")}
    )
    packed_df = (
        items_df.filter(is_partial)
        .join(placements_df, "item")
        .unionByName(full_pieces_df)
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus per-piece `doc_ids` and `offsets` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
