"""Read and deduplicate host snapshots, and query their nested lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.ranking import latest_per_key
from tidemill.sources.tables import read_table

SNAPSHOT_ORDER = ("taken_at", "snapshot_id")
SNAPSHOT_SCHEMA = """
    snapshot_id bigint, host_uuid string, taken_at timestamp,
    hostname string, cpu_brand string, physical_memory bigint,
    user_accounts array<struct<uid: int, gid: int, username: string>>,
    user_groups array<struct<gid: int, groupname: string>>,
    logged_in_users array<struct<username: string, login_time: bigint>>,
    known_hosts array<struct<uid: int, host_key: string>>,
    processes array<struct<pid: int, uid: int, process_name: string, process_path: string>>,
    listening_ports array<struct<pid: int, port: int, protocol: int>>,
    open_sockets array<struct<
        pid: int, family: int, protocol: int, local_address: string, local_port: int,
        remote_address: string, remote_port: int, socket_path: string>>,
    arp_cache array<struct<address: string, mac: string>>,
    launch_items array<struct<
        item_name: string, item_path: string, program: string, program_arguments: string,
        run_at_load: string, keep_alive: string>>,
    kernel_extensions array<struct<item_name: string, item_path: string>>
"""


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `host_snapshots` table, which may contain duplicate deliveries of a snapshot."""
    return read_table(spark, data_dir, "host_snapshots")


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by `snapshot_id`."""
    return snapshots.dropDuplicates(["snapshot_id"])


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each host."""
    return latest_per_key(snapshots, ["host_uuid"], SNAPSHOT_ORDER)


def join_snapshot_lists(
    snapshots: DataFrame, left_col: str, right_col: str, join_key: str
) -> DataFrame:
    """Inner join two lists on `join_key` within each snapshot, as the structs `entry` (left) and `match` (right).

    Both lists are exploded in a single scan of the snapshots, then grouped by snapshot and join key.
    """

    def tag_entries(list_col: str, side: str, other_side: str) -> Column:
        def to_keyed_struct(entry: Column) -> Column:
            sides = {side: entry, other_side: F.lit(None)}
            return F.struct(
                entry[join_key].alias("_key"),
                sides["entry"].alias("entry"),
                sides["match"].alias("match"),
            )

        return F.transform(list_col, to_keyed_struct)

    tagged_entries = F.concat(
        tag_entries(left_col, "entry", "match"),
        tag_entries(right_col, "match", "entry"),
    )
    return (
        snapshots.select("snapshot_id", "host_uuid", F.inline(tagged_entries))
        .dropna(subset="_key")
        .groupBy("snapshot_id", "host_uuid", "_key")
        .agg(
            F.collect_list("entry").alias("entry"),
            F.collect_list("match").alias("match"),
        )
        .withColumn("entry", F.explode("entry"))
        .withColumn("match", F.explode("match"))
    )


def latest_user() -> Column:
    """Return the username of the snapshot's latest login. Null times sort last; ties go to the smallest username."""
    valid_logins = F.filter(
        "logged_in_users", lambda login: login["username"].isNotNull()
    )
    # Bitwise NOT reverses the sort order of the login times and, unlike negation, cannot overflow.
    sort_keys = F.transform(
        valid_logins,
        lambda login: F.struct(
            login["login_time"].isNull(),
            F.bitwise_not(login["login_time"]),
            login["username"].alias("username"),
        ),
    )
    return F.array_min(sort_keys)["username"]
