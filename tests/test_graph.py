"""Tests that compare graph jobs with pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_rows,
    at,
    collect_sorted_rows,
    save_tables,
    read_table_rows,
    read_store_writes,
)
from tidemill.operators.graphs import (
    connected_components,
    compute_shortest_hops,
    count_two_hop_paths,
)
from tidemill.operators.suggestions import suggest_links
from tidemill.plans.graph import changes, concept_groups, friends
from tidemill.plans.stores.writes import WRITE_SCHEMA

ELEMENT_SCHEMA = """element_id bigint, element_kind string, element_label string,
    src_id bigint, dst_id bigint, node_name string, age int, city string"""


@pytest.fixture
def tangled_edges() -> list[tuple[int, int]]:
    """Return an edge list with three hubs, random edges, a duplicate self-loop, parallel edges and a long chain."""
    rng = random.Random(2)
    edges = [(rng.randrange(70), rng.randrange(70)) for _ in range(130)]
    edges += [(5, 5), (5, 5), (6, 6), (7, 8), (7, 8)]
    for hub in range(3):
        edges += [(hub, node) for node in rng.sample(range(70), 40)]
        edges += [(node, hub) for node in rng.sample(range(70), 40)]
    return edges + [(node, node + 1) for node in range(100, 121)]


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def build_adjacency(edges) -> dict[int, set]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def shortest_distances(adjacency: dict[int, set], start: int) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency.get(node, set()) - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def read_graph(data_dir) -> tuple[dict[int, str], list[tuple]]:
    elements = read_table_rows(data_dir, "graph_elements")
    labels = {
        row["element_id"]: row["element_label"]
        for row in elements
        if row["element_kind"] == "node"
    }
    edges = [
        (row["src_id"], row["dst_id"], row["element_label"])
        for row in elements
        if row["element_kind"] == "edge"
    ]
    return labels, [edge for edge in edges if edge[0] in labels and edge[1] in labels]


def find_matching_edges(labels, edges, *pattern: str) -> list[tuple]:
    return [
        (source, target)
        for source, target, label in edges
        if (labels[source], label, labels[target]) == pattern
    ]


def replay_changes(data_dir) -> list[tuple]:
    labels, edges = read_graph(data_dir)
    edge_counts = Counter(edges)
    for write in read_store_writes(data_dir, "graph"):
        node_id, other_node_id = write["node_id"], write["other_node_id"]
        friend_edges = [
            (node_id, other_node_id, "FRIEND"),
            (other_node_id, node_id, "FRIEND"),
        ]
        if write["op"] == "drop":
            labels.pop(node_id, None)
            edge_counts = Counter(
                {
                    edge: count
                    for edge, count in edge_counts.items()
                    if node_id not in edge[:2]
                }
            )
        elif (
            node_id != other_node_id
            and labels.get(node_id) == labels.get(other_node_id) == "Person"
        ):
            if write["op"] == "befriend":
                edge_counts.update(
                    [edge for edge in friend_edges if not edge_counts[edge]]
                )
            elif write["op"] == "unfriend" and all(
                edge_counts[edge] for edge in friend_edges
            ):
                edge_counts[friend_edges[0]] = edge_counts[friend_edges[1]] = 0
    return [(*edge, count) for edge, count in edge_counts.items() if count]


@pytest.mark.parametrize("tile_edges", [7, 1000])
def test_two_hop_paths_are_independent_of_tile_size(spark, tangled_edges, tile_edges):
    indexed_edges = list(enumerate(tangled_edges))
    path_counts = Counter(
        (first[0], second[1])
        for i, first in indexed_edges
        for j, second in indexed_edges
        if i != j and first[1] == second[0]
    )
    assert_rows(
        count_two_hop_paths(create_edges_df(spark, tangled_edges), tile_edges),
        [(*endpoints, count) for endpoints, count in path_counts.items()],
    )


@pytest.mark.parametrize("hub_degree", [3, 20, 1000])
def test_link_suggestions_are_independent_of_hub_threshold(
    spark, tangled_edges, hub_degree
):
    adjacency = dict(
        build_adjacency(edge for edge in tangled_edges if edge[0] != edge[1])
    )
    expected = []
    for node, neighbors in adjacency.items():
        mutual_counts = Counter(
            target
            for neighbor in neighbors
            for target in adjacency.get(neighbor, set()) - neighbors - {node}
        )
        top_candidates = sorted(
            mutual_counts, key=lambda target: (-mutual_counts[target], target)
        )[:3]
        expected += [
            (node, target, mutual_counts[target], rank)
            for rank, target in enumerate(top_candidates, start=1)
        ]
    assert_rows(
        suggest_links(create_edges_df(spark, tangled_edges), 3, hub_degree), expected
    )


@pytest.mark.parametrize("block_edges", [1, 10_000])
def test_connected_components_are_independent_of_block_size(
    spark, tangled_edges, block_edges
):
    edges = [*tangled_edges, (-(2**63), 2**63 - 1)]
    adjacency = build_adjacency(
        pair for a, b in edges if a != b for pair in [(a, b), (b, a)]
    )
    components = build_adjacency(
        (component_id, node)
        for node, component_id in collect_sorted_rows(
            connected_components(create_edges_df(spark, edges), block_edges)
        )
    )
    assert set(map(frozenset, components.values())) == {
        frozenset(shortest_distances(adjacency, node)) for node in adjacency
    }


@pytest.mark.parametrize(
    ("cheap_paths", "one_target_in"), [(0, 1), (10**6, 1), (0, 7), (10**6, 7)]
)
def test_shortest_hops_are_independent_of_step_size(
    spark, tangled_edges, cheap_paths, one_target_in
):
    adjacency = build_adjacency(tangled_edges)
    edges_df = create_edges_df(spark, tangled_edges)
    distances = [
        (start, *pair)
        for start in list(adjacency)
        for pair in shortest_distances(adjacency, start).items()
    ]
    expected = [
        (start, node, hops)
        for start, node, hops in distances
        if hops and node % one_target_in == 0
    ]
    assert_rows(
        compute_shortest_hops(
            edges_df,
            edges_df.select("dst").filter(f"dst % {one_target_in} = 0"),
            cheap_paths,
        ),
        expected,
    )


def test_single_target_chain_materializes_few_pairs(spark):
    hops_df = compute_shortest_hops(
        create_edges_df(spark, [(node + 1, node) for node in range(200)]),
        spark.range(1),
    )
    assert_rows(hops_df, [(node, 0, node) for node in range(1, 201)])
    assert spark.read.parquet(*hops_df.inputFiles()).count() < 200 * 9


def test_graph_friend_circles(spark, data_dir):
    labels, edges = read_graph(data_dir)
    friend_edges = find_matching_edges(labels, edges, "Person", "FRIEND", "Person")
    adjacency = build_adjacency(friend_edges + [edge[::-1] for edge in friend_edges])
    components = {
        node: shortest_distances(adjacency, node)
        for node in labels
        if labels[node] == "Person"
    }
    assert_rows(
        friends.graph_friend_circles(spark, data_dir),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_concept_group_closure(spark, data_dir):
    labels, edges = read_graph(data_dir)
    concepts_by_group = build_adjacency(
        find_matching_edges(labels, edges, "ConceptGroup", "CONTAINS", "Concept")
    )
    adjacency = build_adjacency(
        find_matching_edges(
            labels, edges, "ConceptGroup", "ASSOCIATED_WITH", "ConceptGroup"
        )
    )
    min_hops = {}
    for start in labels:
        for group, hops in shortest_distances(adjacency, start).items():
            for concept in concepts_by_group[group]:
                min_hops.setdefault((start, concept), hops)
    assert_rows(
        concept_groups.concept_group_closure(spark, data_dir),
        [(*pair, hops) for pair, hops in min_hops.items()],
    )


def test_graph_apply_changes(spark, data_dir):
    assert_rows(changes.graph_apply_changes(spark, data_dir), replay_changes(data_dir))


def test_graph_apply_changes_with_repeated_writes_to_same_pairs(spark, tmp_path):
    rng = random.Random(3)
    node_ids = [*range(22), None]
    elements = [
        (i, "node", "Person" if i else "Drink", None, None, None, None, None)
        for i in range(21)
    ]
    elements += [
        (
            i,
            "edge",
            rng.choice(["FRIEND", "FRIEND", "LIKES"]),
            *rng.choices(node_ids, k=2),
            None,
            None,
            None,
        )
        for i in range(100, 700)
    ]
    ops = rng.choices(["befriend", "unfriend"], k=500) + ["drop", "drop", "poke"]
    writes = [
        (
            i,
            at(rng.randrange(5)),
            "graph",
            op,
            None,
            None,
            None,
            *rng.choices(node_ids, k=2),
        )
        for i, op in enumerate(ops)
    ]
    writes.append((999, at(0), "graph", "drop", None, None, None, 100, None))
    data_dir = save_tables(
        tmp_path,
        graph_elements=spark.createDataFrame(elements, ELEMENT_SCHEMA),
        store_ops=spark.createDataFrame(writes, WRITE_SCHEMA),
    )
    assert_rows(changes.graph_apply_changes(spark, data_dir), replay_changes(data_dir))
