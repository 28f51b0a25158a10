"""Tests for unreadable, duplicate and very large host snapshots."""

from pyspark.sql import functions as F

from tests.support import assert_rows, at
from tidemill.plans.hosts import differentials, inventory, network
from tidemill.plans.hosts.snapshots import SNAPSHOT_SCHEMA, latest_snapshots


def create_snapshots_df(spark, *snapshots: dict):
    rows = [
        {"snapshot_id": i, "host_uuid": "h", "taken_at": at(i * 9000), **fields}
        for i, fields in enumerate(snapshots)
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_primary_groups_join_within_snapshot_and_ignore_null_keys(spark):
    snapshots_df = create_snapshots_df(
        spark,
        {
            "user_accounts": [(1, 5, "a"), (2, None, "b"), (3, 6, "c"), None],
            "user_groups": [(5, "x"), (5, None)],
        },
        {"user_accounts": None, "user_groups": [(6, "y"), (None, "z"), None]},
    )
    assert_rows(
        inventory.join_primary_groups(snapshots_df),
        [("h", 1, "a", 5, "x"), ("h", 1, "a", 5, None)],
    )


def test_find_port_owners_handles_large_snapshot(spark):
    ids = range(50_000)
    snapshot = {
        "processes": [(i, i, "p", "/p") for i in ids],
        "listening_ports": [(i, i, 6) for i in ids],
    }
    owners_df = network.find_port_owners(create_snapshots_df(spark, snapshot))
    assert_rows(
        owners_df.groupBy(F.col("port") == F.col("uid")).count(), [(True, 50_000)]
    )


def test_diff_ignores_unreadable_and_duplicate_snapshots(spark):
    port_lists = [
        [(1, 80, 6), (2, 80, 6)],
        None,
        [(3, 80, 6), (3, None, None), None],
        [],
    ]
    snapshots_df = create_snapshots_df(
        spark, *[{"listening_ports": ports} for ports in port_lists]
    )
    changes_df = differentials.diff_snapshot_lists(
        snapshots_df.union(snapshots_df), "listening_ports", ["port"]
    )
    expected = [(0, 80, "added", 2), (2, 80, "removed", 1), (2, None, "added", 1)]
    expected += [(3, 80, "removed", 1), (3, None, "removed", 1)]
    assert_rows(changes_df.select("snapshot_id", "port", "action", "copies"), expected)


def test_latest_user_skips_null_names_and_breaks_ties_by_name(spark):
    logins = [(None, 9), ("b", -(2**63)), ("a", None), ("c", -(2**63)), None]
    system_info_df = inventory.get_system_info(
        latest_snapshots(create_snapshots_df(spark, {}, {"logged_in_users": logins}))
    )
    assert_rows(
        system_info_df.select("latest_user", "usernames"), [("b", ["a", "b", "c"])]
    )
