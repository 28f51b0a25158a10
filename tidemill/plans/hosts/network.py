"""Listening ports, sockets and ARP caches across the fleet and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.hosts.snapshots import (
    distinct_snapshots,
    join_snapshot_lists,
    read_snapshots,
)

_SOCKET_FIELDS = (
    "pid",
    "family",
    "protocol",
    "local_address",
    "local_port",
    "remote_address",
    "remote_port",
    "socket_path",
)


def find_port_owners(snapshots: DataFrame) -> DataFrame:
    """Join listening ports to processes on `pid` within each snapshot."""
    return join_snapshot_lists(snapshots, "listening_ports", "processes", "pid").select(
        "snapshot_id",
        "host_uuid",
        "entry.pid",
        "entry.port",
        "entry.protocol",
        "match.uid",
        "match.process_name",
    )


def count_mac_addresses(snapshots: DataFrame, threshold: int) -> DataFrame:
    """Count ARP cache entries per snapshot and MAC address, keeping counts greater than `threshold`."""
    return (
        snapshots.select("snapshot_id", "host_uuid", F.inline("arp_cache"))
        .filter(F.col("mac").isNotNull())
        .groupBy("snapshot_id", "mac", "host_uuid")
        .agg(
            F.count("*").alias("mac_count"),
            F.min("address").alias("address"),
            F.count_distinct("address").alias("address_count"),
        )
        .filter(F.col("mac_count") > threshold)
    )


def summarize_connected_sockets(snapshots: DataFrame) -> DataFrame:
    """Return each host's distinct sockets that have a path or a remote address, with first and last seen times."""
    return (
        snapshots.select("host_uuid", "taken_at", F.inline("open_sockets"))
        .filter((F.col("socket_path") != "") | (F.col("remote_address") != ""))
        .groupBy("host_uuid", *_SOCKET_FIELDS)
        .agg(
            F.min("taken_at").alias("first_seen"), F.max("taken_at").alias("last_seen")
        )
    )


def host_listening_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which process and user own each listening port in every snapshot."""
    return find_port_owners(distinct_snapshots(read_snapshots(spark, data_dir)))


def host_arp_macs(spark: SparkSession, data_dir: str, more_than: int = 0) -> DataFrame:
    """Count ARP cache entries per MAC address to help detect shared addresses."""
    return count_mac_addresses(
        distinct_snapshots(read_snapshots(spark, data_dir)), more_than
    )


def host_open_sockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each host's connected or named sockets across all snapshots."""
    return summarize_connected_sockets(read_snapshots(spark, data_dir))
