"""Query tests on small synthetic datasets, with hand-computed results for nulls, ties and boundary values."""

import math
from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, at
from tidemill.plans.catalog import discover_named_queries

QUERIES = discover_named_queries()


@pytest.fixture
def given(spark, small_data_dir, tmp_path):
    """Write input tables with omitted columns set to null, and return a function that asserts a query's result."""

    def write_tables(**tables: list[dict]):
        for name, records in tables.items():
            schema = pq.read_schema(f"{small_data_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return lambda query_name, *expected: assert_rows(
            QUERIES[query_name](spark, str(tmp_path)), expected
        )

    return write_tables


def rows(column_names: str, *values: tuple, **defaults) -> list[dict]:
    return [
        defaults | dict(zip(column_names.split(), row, strict=True)) for row in values
    ]


def vector(*values: float) -> list[float]:
    return [*values, *[0.0] * (1024 - len(values))]


def test_transit_legs_at_speed_limit_with_decreasing_and_tied_distances(given):
    points = [
        (1, 0, 0),
        (1, 10, 150),
        (1, 20, 200),
        (1, 20, 310),
        (1, 30, 100),
        (1, 290, 100),
        (1, 300, 300),
    ]
    points += [(2, 0, 0), (2, 10, 150), (3, 0, 5), (3, 10, math.nan), (None, 0, 0)]
    reports = [
        (vehicle_id, at(second), metres) for vehicle_id, second, metres in points
    ]
    check = given(
        vehicle_positions=rows(
            "vehicle_id time_received distance_along_trip",
            *reports,
            inferred_trip_id="t",
        )
    )
    check("transit_speed_excesses", (1, at(0), 3, 1, 16.0), (1, at(300), 1, 1, 20.0))
    check(
        "transit_vehicle_totals",
        (1, 4, 510.0, 510 / 290),
        (2, 1, 150.0, 15.0),
        (3, 0, 0.0, None),
    )


def test_route_hours_count_only_valid_reports(given):
    reports = [
        (90, -180, at(0), "R", 1),
        (90, -180, at(0), "R", 1),
        (0, 1, at(3599), "R", None),
        (1, 1, at(3600), None, 2),
    ]
    reports += [
        (0, 0, at(0), "R", 3),
        (90.1, 0, at(0), "R", 3),
        (math.nan, 1, at(0), "R", 3),
        (1, 1, None, "R", 3),
    ]
    check = given(
        vehicle_positions=rows(
            "latitude longitude time_received inferred_route_id vehicle_id", *reports
        )
    )
    check(
        "transit_route_hours",
        ("R", "2025-03-03 00:00:00", 3, 1, 0, 0),
        (None, "2025-03-03 01:00:00", 1, 1, 0, 0),
    )


def test_graph_patterns_with_self_loops_and_parallel_edges(given):
    nodes = [
        (1, "Person", "p", 18),
        (2, "Person", None, 17),
        (3, "Person", "p", 40),
        (4, "Drink", "tea", None),
    ]
    nodes += [
        (5, "ConceptGroup", "g", None),
        (6, "ConceptGroup", None, None),
        (7, "Concept", "c", None),
    ]
    edges = [
        ("FRIEND", 1, 2),
        ("FRIEND", 1, 2),
        ("FRIEND", 1, 1),
        ("FRIEND", 1, 4),
        ("FRIEND", 99, 1),
    ]
    edges += [
        ("LIKES", 1, 4),
        ("DISLIKES", 1, 4),
        ("LIKES", 2, 4),
        ("DISLIKES", 3, 4),
        ("LIKES", 4, 3),
    ]
    edges += [
        ("CONTAINS", 5, 7),
        ("CONTAINS", 5, 7),
        ("CONTAINS", 5, 6),
        ("ASSOCIATED_WITH", 5, 6),
        ("ASSOCIATED_WITH", 5, 5),
    ]
    edges_with_ids = [(edge_id, *edge) for edge_id, edge in zip(count(10), edges)]
    check = given(
        graph_elements=rows(
            "element_id element_label node_name age", *nodes, element_kind="node"
        )
        + rows(
            "element_id element_label src_id dst_id",
            *edges_with_ids,
            element_kind="edge",
        )
    )
    check(
        "graph_friend_lists",
        (1, "p", [(1, "p"), (2, None), (2, None)], 1),
        (2, None, [], 2),
        (3, "p", [], 0),
    )
    check(
        "graph_drink_matches",
        (1, 4, "p", "tea", 3, True, 1),
        (3, 4, "p", "tea", 1, False, 1),
    )
    check("concept_group_members", (5, "g", [(7, "c")], [(6, None)]), (6, None, [], []))


def test_host_arrays_with_nulls_and_duplicate_snapshot(given):
    earlier = {
        "snapshot_id": 1,
        "taken_at": at(0),
        "open_sockets": [{"socket_path": " "}],
        "kernel_extensions": [("old", "")],
    }
    latest = {
        "snapshot_id": 2,
        "taken_at": at(9),
        "arp_cache": [
            ("9", "m"),
            ("10", "m"),
            ("10", "m"),
            (None, "M"),
            ("1", None),
            None,
        ],
        "user_accounts": [(1, 0, "u"), (1, 0, "u"), (2, 0, None), (None, 0, "n")],
        "known_hosts": [(1, "b"), (1, "B"), (2, None), (None, "x")],
        "processes": [(7, 1, "sh", None), (8, 1, "sh", None), (9, None, "x", None)],
        "open_sockets": [
            {"socket_path": " "},
            {"socket_path": " ", "remote_address": ""},
            {"socket_path": ""},
            None,
        ],
        "launch_items": [
            ("d", "/x/ORG.example.launchport.plist", "/system/", "x", "true", "true"),
            ("n", None, "/System/", None, "true", "true"),
        ],
        "kernel_extensions": [("COM.example.a", "p"), ("other", None), (None, "p")],
    }
    check = given(
        host_snapshots=[
            snapshot | {"host_uuid": "h"} for snapshot in (latest, earlier, latest)
        ]
    )
    check("host_arp_macs", (2, "m", "h", 3, "10", 2), (2, "M", "h", 1, None, 0))
    check("host_known_keys", ("h", "u", 4, "B"), ("h", None, 1, None))
    check("fleet_process_owners", ("sh", "u", 1))
    check(
        "host_open_sockets",
        ("h", *[None] * 7, " ", at(0), at(9)),
        ("h", *[None] * 5, "", None, " ", at(9), at(9)),
    )
    launch_findings = [
        ("h", "system_daemon", "d", "/system/x"),
        ("h", "launchport", "d", "/x/ORG.example.launchport.plist"),
    ]
    check(
        "host_startup_audit",
        *launch_findings,
        ("h", "foreign_extension", "other", None),
    )


def test_patients_with_null_and_duplicate_entries(given):
    early, late = date(2020, 1, 1), date(2021, 1, 1)
    patient = {
        "patient_id": "a",
        "birth_year": 1,
        "states": ["X", None, "Y"],
        "dx": [None, ("c", "V", late, None, 2)],
    }
    duplicate_patient = {
        "patient_id": "a",
        "dx": [("c", "V", early, late, None)],
        "px": [("p", None, None, None, None)],
    }
    check = given(
        patient_records=rows(
            "source_file row_no encrypted_key patients",
            ("f", 9, "k", [None, patient, {}]),
            ("f", 10, None, [duplicate_patient]),
            ("g", 1, "k", []),
        ),
        concepts=rows(
            "concept_row_id concept_id",
            (5, "later"),
            (4, "lowest"),
            vocabulary_id="V",
            code="c",
        ),
        stored_files=rows(
            "file_id file_path file_bytes", ("1", "groups/x", b"a\r\nA\n a\n\na")
        ),
    )
    check(
        "patient_claims_flatten",
        ("f", 9, 2, "dx", 2, "a", 1, "X,Y", "c", "V", late, None, 2),
        ("f", 9, 3, "none", 0, None, None, "", *[None] * 5),
        ("f", 10, 1, "dx", 1, "a", None, "", "c", "V", early, late, None),
        ("f", 10, 1, "px", 1, "a", None, "", "p", *[None] * 4),
    )
    check("patient_diagnosis_counts", ("V", "c", 1, early, late, "lowest", None))
    check("patient_group_lookup", ("groups/x", "a", 2, None, None, None))


def test_lists_preserve_order_and_duplicates_while_sets_do_not(given):
    writes = [
        (1, at(5), "k", "b"),
        (1, at(5), "k", "b"),
        (3, at(0), "k", "B"),
        (2, at(0), "k", "b"),
        (4, at(0), "k", None),
    ]
    writes += [(5, at(0), None, "x"), (6, at(0), "", "")]
    push_ops = rows(
        "op_id op_time item_key op_value", *writes, store_name="lists", op="rpush"
    )
    check = given(
        store_ops=push_ops
        + [
            row | {"op_id": -row["op_id"], "store_name": "sets", "op": "sadd"}
            for row in push_ops
        ]
    )
    check("kv_lists", ("k", ["b", "B", "b"], 3, "B"), ("", [""], 1, None))
    check("kv_sets", ("k", ["B", "b"], 2), ("", [""], 1))


def test_crawl_scope_is_limited_to_twenty_pages_strictly_under_start_url(given):
    urls = ["http://a/en/x"] * 20 + [
        "http://a/en/",
        "http://a/en",
        "http://a/english/",
        "HTTP://a/en/",
        "http://a?/en/",
        None,
    ]
    check = given(pages=rows("page_id url", *enumerate(urls)))
    duplicate_pages = [
        ("http://a/en", i + 2, i, "http://a/en/x", 21) for i in range(19)
    ]
    check("crawl_scope", ("http://a/en", 1, 20, "http://a/en/", 21), *duplicate_pages)


def test_duplicate_keys_storage_usage_and_control_totals(given):
    providers = [
        (1, math.nan, None),
        (1, math.nan, None),
        (1, math.nan, ""),
        (2, None, "a"),
        (2, None, "a "),
        (3, 0, ""),
    ]
    check = given(
        provider_report=rows(
            "hcp_pl_id hcp_overview_latitude hcp_overview_first", *providers
        ),
        stored_files=rows(
            "file_path file_size modified_at",
            ("top", 1, at(3)),
            ("a/b/c", 2, at(1)),
            ("a/", 0, at(2)),
        ),
        embeddings=rows(
            "vec_id embedding label",
            (1, [0.5, None, 1], 7),
            (2, [-1], None),
            (3, None, 8),
        ),
    )
    check("provider_duplicate_keys", (1, 3, 2, 1), (2, 2, 2, 0))
    check(
        "storage_usage", ("", 3, 3, at(3)), ("a/", 2, 2, at(2)), ("a/b/", 1, 2, at(1))
    )
    check(
        "embedding_control_totals",
        ("label", 7, 2, 3.5),
        ("label", None, 1, -1.0),
        ("all", None, 3, 2.5),
    )


def test_customers_orders_and_parts_with_dangling_foreign_keys(given):
    customers = [
        (1, "at limit", 0, 1000),
        (2, None, 0, 999.99),
        (3, "lost", 9, math.nan),
    ]
    orders = [
        (11, 2, "F", None),
        (10, 2, "F", 1),
        (12, 2, None, 2),
        (13, 3, "f", 3),
        (14, None, "F", 4),
    ]
    check = given(
        nation=rows("n_nationkey n_name", (0, "home"), (1, "empty")),
        customer=rows(
            "c_custkey c_name c_nationkey c_acctbal",
            *customers,
            c_mktsegment="BUILDING",
        ),
        orders=rows("o_orderkey o_custkey o_orderstatus o_totalprice", *orders),
        lineitem=rows("l_orderkey", (10,), (10,), (14,), (99,)),
        part=rows(
            "p_partkey p_name",
            (4, "GEAR"),
            (1, "a gear"),
            (2, None),
            (3, "Gears"),
            (5, "ge ar"),
        ),
    )
    check("customer_first_match", (0, True, 1, 2, None), (1, False, 0, None, None))
    check("part_name_page", (4, "GEAR", 3))
    owner = (2, None, (0, "home"))
    check(
        "order_with_owner",
        (10, 1.0, owner),
        (11, None, owner),
        (12, 2.0, owner),
        (13, 3.0, (3, "lost", None)),
        (14, 4.0, None),
    )
    check(
        "customer_orders_nested",
        (1, "at limit", []),
        (2, None, [(10, 1.0), (11, None)]),
        (3, "lost", []),
    )
    check(
        "customer_order_pages",
        (2, 1, [(10, 1.0), (11, None), (12, 2.0)]),
        (3, 1, [(13, 3.0)]),
    )
    check(
        "customer_child_counts",
        (1, "at limit", 0, 0),
        (2, None, 3, 2),
        (3, "lost", 1, 0),
    )
