"""Friendship network queries over Person-to-Person FRIEND edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.distribution import join_lookup
from tidemill.operators.graphs import connected_components, count_two_hop_paths
from tidemill.operators.nesting import with_child_count, with_children
from tidemill.operators.suggestions import suggest_links
from tidemill.plans.graph.elements import edges, nodes, read_graph


def get_friend_edges(graph: DataFrame) -> DataFrame:
    """Return the `src` and `dst` of every friend edge."""
    return edges(graph, "Person", "FRIEND", "Person").select("src", "dst")


def _get_person_names(graph: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return nodes(graph, "Person", id_col).select(
        id_col, F.col("node_name").alias(name_col)
    )


def build_friend_lists(graph: DataFrame) -> DataFrame:
    """Return each person's `friends` array (one entry per outgoing edge) and `incoming` edge count."""
    friend_edges = get_friend_edges(graph).withColumnRenamed("dst", "friend_id")
    edges_with_names = friend_edges.join(
        _get_person_names(graph, "friend_id", "friend_name"), "friend_id"
    )
    persons = _get_person_names(graph, "person_id", "node_name")
    friend_lists = with_children(
        persons,
        "person_id",
        edges_with_names,
        "src",
        ["friend_id", "friend_name"],
        "friends",
    )
    return with_child_count(
        friend_lists, "person_id", friend_edges, "friend_id", "incoming"
    )


def find_friends_of_friends(graph: DataFrame) -> DataFrame:
    """Return each person's two-hop neighbors and the number of `paths` to each. A path cannot reuse an edge."""
    path_counts = count_two_hop_paths(
        get_friend_edges(graph).join(
            _get_person_names(graph, "dst", "reached_name"), "dst"
        )
    )
    return path_counts.select(
        F.col("src").alias("person_id"),
        F.col("dst").alias("reached_id"),
        "reached_name",
        "paths",
    )


def suggest_friends(graph: DataFrame, count: int) -> DataFrame:
    """Return each person's top `count` friends of friends by mutual friend count, excluding existing friends."""
    return suggest_links(get_friend_edges(graph), count).select(
        F.col("src").alias("person_id"),
        F.col("rank").alias("suggestion_rank"),
        F.col("dst").alias("candidate_id"),
        F.col("mutual").alias("mutual_friends"),
    )


def find_friend_circles(graph: DataFrame) -> DataFrame:
    """Return each person's connected component as `circle_id` and `circle_size`. Isolated persons get size 1."""
    members = (
        nodes(graph, "Person", "node")
        .join(connected_components(get_friend_edges(graph)), "node", "left")
        .select(
            F.col("node").alias("person_id"),
            F.coalesce("leader", "node").alias("leader"),
        )
    )
    components = members.groupBy("leader").agg(
        F.min("person_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return join_lookup(members, components, ["leader"]).drop("leader")


def graph_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the friends of every person, one entry per edge, and count each person's incoming edges."""
    return build_friend_lists(read_graph(spark, data_dir))


def graph_friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find everyone two friend edges away from each person, which may include that person and direct friends."""
    return find_friends_of_friends(read_graph(spark, data_dir))


def graph_friend_suggestions(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Suggest to each person the friends of friends who are not friends yet, ranked by mutual friend count."""
    return suggest_friends(read_graph(spark, data_dir), count)


def graph_friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each person with the smallest id in their connected component of the friendship graph."""
    return find_friend_circles(read_graph(spark, data_dir))
