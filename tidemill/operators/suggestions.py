"""Exact top-N link prediction by common neighbours, without enumerating every path through a hub node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.arrays import collect_sorted_list
from tidemill.operators.distribution import join_lookup
from tidemill.operators.graphs import join_adjacent_edges
from tidemill.operators.numbering import add_group_row_numbers
from tidemill.operators.ranking import top_n_per_group
from tidemill.workspace import materialize

HUB_DEGREE_THRESHOLD = 500


def _count_paths(first_hops: DataFrame, edges: DataFrame, count_col: str) -> DataFrame:
    return (
        join_adjacent_edges(first_hops, edges)
        .groupBy("src", "dst")
        .agg(F.count("*").alias(count_col))
    )


def _rank_bucket(rank: Column) -> Column:
    """Bucket ranks by powers of two (1, 2-3, 4-7, ...) so that "rank <= n" can use an equi-join."""
    return F.length(F.bin(rank))


def _group_by_hub_set(hub_edges: DataFrame) -> DataFrame:
    """Group nodes that link to the same set of hubs, using the smallest node id as the group's `audience` key."""
    hub_sets = hub_edges.groupBy("src").agg(
        F.sha2(collect_sorted_list("dst").cast("string"), 256).alias("hubs")
    )
    audience_ids = hub_sets.groupBy("hubs").agg(F.min("src").alias("audience"))
    return materialize(
        join_lookup(hub_sets, audience_ids, ["hubs"]).drop("hubs"), "audiences"
    )


def _count_mutuals_with_hubs(
    edges: DataFrame, degrees: DataFrame, hubs: DataFrame, count: int
) -> DataFrame:
    """Return exact `mutual` counts for candidate pairs that include every node's top `count` new links.

    Nodes with the same hub set (an `audience`) share the same path counts through hubs, so these are
    computed and ranked once per audience. For candidates reachable only through hubs, a node needs just
    the top of that ranking: `count` rows, plus enough to allow for excluding itself and its existing links.
    """
    hub_edges = join_lookup(edges, hubs, ["dst"], "left_semi")
    audiences = _group_by_hub_set(hub_edges)
    representatives = audiences.filter(F.col("src") == F.col("audience"))
    hub_path_counts = _count_paths(
        hub_edges.join(representatives, "src", "left_semi"), edges, "via_hubs"
    )
    ranked = add_group_row_numbers(
        hub_path_counts, ["src"], [F.desc("via_hubs"), "dst"], "index"
    ).select(
        F.col("src").alias("audience"),
        "dst",
        "via_hubs",
        _rank_bucket(F.col("index") + 1).alias("tier"),
    )
    hub_candidates = (
        audiences.join(degrees, "src")
        .withColumn(
            "tier",
            F.explode(F.sequence(F.lit(1), _rank_bucket(F.col("degree") + count + 1))),
        )
        .join(ranked, ["audience", "tier"])
        .select("src", "dst", F.col("via_hubs").alias("mutual"))
    )
    non_hub_candidates = (
        _count_paths(
            join_lookup(edges, hubs, ["dst"], "left_anti"), edges, "via_others"
        )
        .join(audiences, "src", "left")
        .join(ranked, ["audience", "dst"], "left")
        .select(
            "src",
            "dst",
            (F.col("via_others") + F.coalesce("via_hubs", F.lit(0))).alias("mutual"),
        )
    )
    return (
        non_hub_candidates.unionByName(hub_candidates)
        .groupBy("src", "dst")
        .agg(F.max("mutual").alias("mutual"))
    )


def suggest_links(
    edges: DataFrame, count: int, hub_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return the top `count` two-hop neighbours (`dst`) that each `src` does not already link to.

    `mutual` counts the distinct intermediate nodes, and `rank` orders by it, breaking ties by id. Self-loops
    are ignored and parallel edges are deduplicated. `hub_degree` affects only the query plan, never the result.
    """
    links = materialize(
        edges.filter("src != dst").select("src", "dst").distinct(), "links"
    )
    degrees = links.groupBy("src").agg(F.count("*").alias("degree"))
    hubs = degrees.filter(F.col("degree") > hub_degree).select(
        F.col("src").alias("dst")
    )
    pairs = (
        _count_paths(links, links, "mutual")
        if hubs.isEmpty()
        else _count_mutuals_with_hubs(links, degrees, hubs, count)
    )
    new_pairs = pairs.filter("src != dst").join(links, ["src", "dst"], "left_anti")
    return top_n_per_group(new_pairs, ["src"], [F.desc("mutual"), "dst"], count, "rank")
