"""Groups of medical concepts, such as the symptoms of a disease, and the associations between groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.graphs import join_adjacent_edges, compute_shortest_hops
from tidemill.operators.nesting import with_children
from tidemill.plans.graph.elements import edges, nodes, read_graph
from tidemill.workspace import materialize

_GROUP, _CONCEPT = "ConceptGroup", "Concept"


def memberships(graph: DataFrame) -> DataFrame:
    """Return the distinct CONTAINS edges from a group (`src`) to a concept (`dst`)."""
    return edges(graph, _GROUP, "CONTAINS", _CONCEPT).select("src", "dst").distinct()


def get_association_edges(graph: DataFrame) -> DataFrame:
    """Return the distinct ASSOCIATED_WITH edges (`src`, `dst`) between groups, excluding self-loops."""
    return (
        edges(graph, _GROUP, "ASSOCIATED_WITH", _GROUP)
        .filter("src != dst")
        .select("src", "dst")
        .distinct()
    )


def collect_group_members(graph: DataFrame) -> DataFrame:
    """Collect each group's concepts into `members` and its directly associated groups into `associated`."""
    groups = nodes(graph, _GROUP, "group_id").select(
        "group_id", F.col("node_name").alias("group_name")
    )
    for output_col, group_edges, label in (
        ("members", memberships(graph), _CONCEPT),
        ("associated", get_association_edges(graph), _GROUP),
    ):
        targets = group_edges.withColumnRenamed("dst", "id").join(
            nodes(graph, label, "id"), "id"
        )
        groups = with_children(
            groups, "group_id", targets, "src", ["id", "node_name"], output_col
        )
    return groups


def find_reachable_concepts(graph: DataFrame) -> DataFrame:
    """Return the concepts reachable from each group with the minimum association `hops` (0 for direct members)."""
    direct_members = materialize(memberships(graph), "memberships")
    indirect_members = join_adjacent_edges(
        compute_shortest_hops(
            get_association_edges(graph), direct_members.select("src")
        ),
        direct_members,
    ).drop("via")
    return (
        indirect_members.unionByName(direct_members.withColumn("hops", F.lit(0)))
        .groupBy(F.col("src").alias("group_id"), F.col("dst").alias("concept_node_id"))
        .agg(F.min("hops").alias("hops"))
    )


def concept_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group's concepts and associated groups."""
    return collect_group_members(read_graph(spark, data_dir))


def concept_group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of group membership over associations, with the minimum `hops` per concept."""
    return find_reachable_concepts(read_graph(spark, data_dir))
