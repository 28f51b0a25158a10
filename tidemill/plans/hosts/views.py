"""Ad-hoc SQL over the whole fleet, with each snapshot list exposed as a temp view."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemill.functions.arrays import drop_nulls
from tidemill.plans.hosts.snapshots import latest_snapshots, read_snapshots

# Deduplicate both sides first to avoid join fan-out for users with many processes.
PROCESS_OWNERS_SQL = """
    SELECT process_name, username, count(DISTINCT host_uuid) AS hosts
    FROM (SELECT DISTINCT host_uuid, uid, process_name FROM processes)
    JOIN (SELECT DISTINCT host_uuid, uid, username FROM user_accounts) USING (host_uuid, uid)
    GROUP BY process_name, username
"""


def query_hosts(
    snapshots: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL against one temp view per list (such as `processes`), plus `system_info` for the other columns.

    Every view includes `snapshot_id`, `host_uuid` and `taken_at`. Ids are local to a host, so include
    `snapshot_id` or `host_uuid` in the join keys.
    """
    list_cols = [
        field.name
        for field in snapshots.schema
        if isinstance(field.dataType, ArrayType)
    ]
    snapshots.drop(*list_cols).createOrReplaceTempView("system_info")
    for name in list_cols:
        snapshots.select(
            "snapshot_id", "host_uuid", "taken_at", F.inline(drop_nulls(name))
        ).createOrReplaceTempView(name)
    return snapshots.sparkSession.sql(statement, args=dict(parameters or {}))


def fleet_process_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts currently running each process under each username, to help detect rare combinations."""
    return query_hosts(
        latest_snapshots(read_snapshots(spark, data_dir)), PROCESS_OWNERS_SQL
    )
