"""Apply a log of `befriend`, `unfriend` and `drop` operations to the graph.

`befriend` adds a FRIEND edge in each direction that has none. `unfriend` removes all FRIEND edges
between two persons, but only if both directions have one. `drop` permanently deletes a node and its
edges, overriding all other operations on that node. The final state of a pair therefore needs only three
aggregates of its history (first befriend, last befriend, last unfriend), so the log is never replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.graph.elements import edges, nodes, read_graph
from tidemill.plans.stores.writes import (
    is_after,
    is_op,
    write_order_key,
    read_store_writes,
)
from tidemill.sources.versioned import VersionedTable
from tidemill.workspace import new_temp_path

_FRIEND_LABEL = "FRIEND"


def remove_dropped_nodes(graph: DataFrame, writes: DataFrame) -> DataFrame:
    """Remove the nodes that have a `drop` operation anywhere in the log."""
    dropped_nodes = writes.filter(is_op("drop")).select(
        F.col("node_id").alias("element_id"), F.lit("node").alias("element_kind")
    )
    return graph.join(
        dropped_nodes.distinct(), ["element_id", "element_kind"], "left_anti"
    )


def _aggregate_friendship_history(graph: DataFrame, writes: DataFrame) -> DataFrame:
    befriend_order = F.when(is_op("befriend"), write_order_key())
    unfriend_order = F.when(is_op("unfriend"), write_order_key())
    id_cols = ("node_id", "other_node_id")
    return (
        writes.filter(
            is_op("befriend", "unfriend") & (F.col("node_id") != F.col("other_node_id"))
        )
        .groupBy(F.least(*id_cols).alias("low"), F.greatest(*id_cols).alias("high"))
        .agg(
            F.min(befriend_order).alias("first_befriend"),
            F.max(befriend_order).alias("last_befriend"),
            F.max(unfriend_order).alias("last_unfriend"),
        )
        .join(nodes(graph, "Person", "low"), "low", "left_semi")
        .join(nodes(graph, "Person", "high"), "high", "left_semi")
        .withColumn("element_label", F.lit(_FRIEND_LABEL))
    )


def _final_edge_count(initial_count: Column) -> Column:
    ever_befriended = F.col("first_befriend").isNotNull()
    last_unfriend = F.col("last_unfriend")
    initially_mutual = (F.col("upward") > 0) & (F.col("downward") > 0)
    was_cleared = (initially_mutual & last_unfriend.isNotNull()) | (
        ever_befriended & is_after(last_unfriend, F.col("first_befriend"))
    )
    return (
        F.when(
            was_cleared, is_after(F.col("last_befriend"), last_unfriend).cast("bigint")
        )
        .when(ever_befriended, F.greatest(initial_count, F.lit(1)))
        .otherwise(initial_count)
    )


def apply_edge_changes(graph: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply the friendship operations to `graph` and return the `edge_count` per `src_id`, `dst_id` and label."""
    is_low_to_high = F.col("src") <= F.col("dst")
    initial_counts = (
        edges(graph)
        .groupBy(
            F.least("src", "dst").alias("low"),
            F.greatest("src", "dst").alias("high"),
            "element_label",
        )
        .agg(
            F.count_if(is_low_to_high).alias("upward"),
            F.count_if(~is_low_to_high).alias("downward"),
        )
    )
    pairs = initial_counts.join(
        _aggregate_friendship_history(graph, writes),
        ["low", "high", "element_label"],
        "full",
    )
    directed_edges = [
        F.struct(
            F.col(src_col).alias("src_id"),
            F.col(dst_col).alias("dst_id"),
            _final_edge_count(F.col(count_col)).alias("edge_count"),
        )
        for src_col, dst_col, count_col in (
            ("low", "high", "upward"),
            ("high", "low", "downward"),
        )
    ]
    return (
        pairs.fillna({"upward": 0, "downward": 0})
        .select("element_label", F.inline(F.array(*directed_edges)))
        .filter("edge_count > 0")
        .select("src_id", "dst_id", "element_label", "edge_count")
    )


def apply_graph_changes(
    graph: DataFrame,
    writes: DataFrame,
    node_table: VersionedTable,
    edge_table: VersionedTable,
) -> None:
    """Overwrite both tables with the updated graph. Edges are written first to avoid dangling edges."""
    remaining_elements = remove_dropped_nodes(graph, writes)
    edge_table.replace(apply_edge_changes(remaining_elements, writes))
    node_table.replace(nodes(remaining_elements))


def graph_apply_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the logged friendship changes and node deletions, and return the remaining edges."""
    folder = folder or new_temp_path(spark, "graph")
    node_table = VersionedTable(spark, f"{folder}/nodes")
    edge_table = VersionedTable(spark, f"{folder}/edges")
    apply_graph_changes(
        read_graph(spark, data_dir),
        read_store_writes(spark, data_dir, "graph"),
        node_table,
        edge_table,
    )
    return edge_table.read()
