"""Read nodes and edges from a graph dump, where they share one table and one id space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.tables import read_table


def read_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `graph_elements` table."""
    return read_table(spark, data_dir, "graph_elements")


def _filter_by_kind(graph: DataFrame, kind: str, label: str | None) -> DataFrame:
    elements = graph.filter(F.col("element_kind") == kind)
    return (
        elements if label is None else elements.filter(F.col("element_label") == label)
    )


def nodes(
    graph: DataFrame, label: str | None = None, id_col: str = "element_id"
) -> DataFrame:
    """Return the nodes, optionally filtered by label, with the id aliased to `id_col`."""
    nodes_df = _filter_by_kind(graph, "node", label)
    return nodes_df.select(
        F.col("element_id").alias(id_col), "element_label", "node_name", "age", "city"
    )


def get_edges(graph: DataFrame, label: str | None = None) -> DataFrame:
    """Return edges as `src`, `dst` and `element_label`, optionally filtered by label. Dangling edges are included."""
    edges_df = _filter_by_kind(graph, "edge", label)
    return edges_df.select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "element_label"
    )


def edges(
    graph: DataFrame,
    source: str | None = None,
    label: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the edges that match (source)-[label]->(target).

    None matches any label, but both endpoints must exist in the graph. Parallel edges are preserved.
    """
    return (
        get_edges(graph, label)
        .join(nodes(graph, source, "src"), "src", "left_semi")
        .join(nodes(graph, target, "dst"), "dst", "left_semi")
        .select("src", "dst", "element_label")
    )
