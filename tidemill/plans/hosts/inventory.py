"""System information, user accounts and startup items from each host's latest snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.arrays import drop_nulls
from tidemill.functions.text import like_ignoring_case
from tidemill.plans.hosts.snapshots import (
    latest_snapshots,
    latest_user,
    join_snapshot_lists,
    read_snapshots,
)

# LIKE patterns for the startup audit: system executables, a known backdoor, and the vendor's own extensions.
SYSTEM_EXECUTABLE = "/System/%"
LAUNCHPORT_PATH = "%org.example.launchport.plist"
VENDOR_EXTENSION = "com.example%"


def get_system_info(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's hardware details, latest user and logged-in usernames."""
    usernames = F.array_sort(F.array_distinct(drop_nulls("logged_in_users.username")))
    system_cols = ["host_uuid", "taken_at", "hostname", "cpu_brand", "physical_memory"]
    return snapshots.select(
        *system_cols, latest_user().alias("latest_user"), usernames.alias("usernames")
    )


def join_primary_groups(snapshots: DataFrame) -> DataFrame:
    """Join user accounts to groups on `gid` within each snapshot."""
    account_groups = join_snapshot_lists(
        snapshots, "user_accounts", "user_groups", "gid"
    )
    return account_groups.select(
        "host_uuid", "entry.uid", "entry.username", "entry.gid", "match.groupname"
    )


def summarize_trusted_keys(snapshots: DataFrame) -> DataFrame:
    """Return the number of trusted remote host keys and the minimum key per host and username."""
    account_keys = join_snapshot_lists(snapshots, "user_accounts", "known_hosts", "uid")
    return account_keys.groupBy("host_uuid", "entry.username").agg(
        F.count("*").alias("key_count"), F.min("match.host_key").alias("host_key")
    )


def _build_finding(
    rule: str, condition: Column, item: Column, detail: Column
) -> Column:
    return F.when(
        condition,
        F.struct(
            F.lit(rule).alias("rule"),
            item["item_name"].alias("item_name"),
            detail.alias("detail"),
        ),
    )


def _check_system_daemon(item: Column) -> Column:
    executable = F.concat(item["program"], item["program_arguments"])
    is_always_on = (item["run_at_load"] == "true") & (item["keep_alive"] == "true")
    return _build_finding(
        "system_daemon",
        is_always_on & like_ignoring_case(executable, SYSTEM_EXECUTABLE),
        item,
        executable,
    )


def _check_launchport(item: Column) -> Column:
    return _build_finding(
        "launchport",
        like_ignoring_case(item["item_path"], LAUNCHPORT_PATH),
        item,
        item["item_path"],
    )


def _check_third_party_extension(item: Column) -> Column:
    return _build_finding(
        "foreign_extension",
        ~like_ignoring_case(item["item_name"], VENDOR_EXTENSION),
        item,
        item["item_path"],
    )


def audit_startup_items(snapshots: DataFrame) -> DataFrame:
    """Audit launch items and kernel extensions in a single pass, returning one row per item and matching `rule`."""
    findings = F.concat(
        drop_nulls(F.transform("launch_items", _check_system_daemon)),
        drop_nulls(F.transform("launch_items", _check_launchport)),
        drop_nulls(F.transform("kernel_extensions", _check_third_party_extension)),
    )
    return snapshots.select("host_uuid", F.inline(findings))


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current system information and logged-in users of every host."""
    return get_system_info(latest_snapshots(read_snapshots(spark, data_dir)))


def host_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current user accounts of every host to their primary groups."""
    return join_primary_groups(latest_snapshots(read_snapshots(spark, data_dir)))


def host_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the remote host keys that each user of each host currently trusts."""
    return summarize_trusted_keys(latest_snapshots(read_snapshots(spark, data_dir)))


def host_startup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag always-on system daemons, a known backdoor and third-party kernel extensions on every host."""
    return audit_startup_items(latest_snapshots(read_snapshots(spark, data_dir)))
