"""Drink preference queries over Person-to-Drink edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.distribution import join_lookup
from tidemill.plans.graph.elements import get_edges, nodes, read_graph


def find_drink_matches(graph: DataFrame, min_age: int) -> DataFrame:
    """Match persons aged `min_age` or over to drinks they have edges to, and count how many of them like each drink."""
    adults = nodes(graph, "Person", "person_id").filter(F.col("age") >= min_age)
    preferences = (
        get_edges(graph)
        .withColumnsRenamed({"src": "person_id", "dst": "drink_id"})
        .join(
            nodes(graph, "Drink", "drink_id").select(
                "drink_id", F.col("node_name").alias("drink_name")
            ),
            "drink_id",
        )
        .join(
            adults.select("person_id", F.col("node_name").alias("person_name")),
            "person_id",
        )
        .groupBy("person_id", "drink_id", "person_name", "drink_name")
        .agg(
            F.count("*").alias("edge_count"),
            F.bool_or(F.col("element_label") == "LIKES").alias("likes"),
        )
    )
    like_counts = preferences.groupBy("drink_id").agg(
        F.count_if("likes").alias("liked_by")
    )
    return join_lookup(preferences, like_counts, ["drink_id"])


def graph_drink_matches(
    spark: SparkSession, data_dir: str, min_age: int = 18
) -> DataFrame:
    """Match adults with the drinks that they have any edge to, and count the adults who like each drink."""
    return find_drink_matches(read_graph(spark, data_dir), min_age)
