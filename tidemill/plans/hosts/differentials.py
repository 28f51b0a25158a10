"""Differential logs: entries added or removed between consecutive snapshots of a host."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import time_bucket
from tidemill.operators.changes import aggregate_row_deltas
from tidemill.operators.sequences import with_previous
from tidemill.plans.hosts.snapshots import (
    SNAPSHOT_ORDER,
    distinct_snapshots,
    latest_user,
    read_snapshots,
)
from tidemill.sources.exports import write_parquet
from tidemill.sources.tables import read_or_empty
from tidemill.workspace import new_temp_path

PROCESS_FIELDS = ("pid", "process_name", "process_path")
PORT_FIELDS = ("port", "protocol")

_METADATA_COLUMNS = ("host_uuid", "taken_at", "username")

# Sort each host's history in time buckets of this size, so a high-volume host is spread across tasks to limit skew.
_TIME_BUCKET_SECONDS = 4 * 3600


def _with_change_sign(list_col: str, sign: int) -> Column:
    return F.struct(F.col(list_col).alias("entries"), F.lit(sign).alias("change"))


def diff_snapshot_lists(
    snapshots: DataFrame, list_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return the entries `added` to or `removed` from a list at each snapshot, with the host and its latest user.

    Lists are compared as multisets of `fields`. A null list means it could not be read, so that
    snapshot is skipped rather than treated as removing every entry.
    """
    valid_snapshots = distinct_snapshots(
        snapshots.filter(F.col(list_col).isNotNull())
        .withColumn("username", latest_user())
        .select("snapshot_id", *_METADATA_COLUMNS, list_col)
    )
    bucket = time_bucket(F.col("taken_at"), _TIME_BUCKET_SECONDS)
    signed_lists = F.array(
        _with_change_sign(list_col, 1), _with_change_sign(f"previous.{list_col}", -1)
    )
    deltas = (
        with_previous(
            valid_snapshots, ["host_uuid"], SNAPSHOT_ORDER, bucket, [list_col]
        )
        .select("snapshot_id", *_METADATA_COLUMNS, F.inline(signed_lists))
        .withColumn("entry", F.explode("entries"))
        .filter(F.col("entry").isNotNull())
    )
    entry_fields = [
        F.col("entry")[name].alias(
            f"entry_{name}" if name in _METADATA_COLUMNS else name
        )
        for name in fields
    ]
    return aggregate_row_deltas(
        deltas.select("snapshot_id", *entry_fields, *_METADATA_COLUMNS, "change")
    )


def log_list_changes(
    snapshots: DataFrame, list_col: str, fields: Sequence[str], log_path: str
) -> DataFrame:
    """Rebuild the differential log for one list at `log_path` and return its contents."""
    changes = diff_snapshot_lists(snapshots, list_col, fields)
    write_parquet(changes, log_path)
    return read_or_empty(snapshots.sparkSession, log_path, changes.schema)


def host_process_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Log the processes that started or stopped on each host."""
    folder = folder or new_temp_path(spark, "process-changes")
    return log_list_changes(
        read_snapshots(spark, data_dir), "processes", PROCESS_FIELDS, folder
    )


def host_port_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports on which each host started or stopped listening, regardless of the owning process."""
    return diff_snapshot_lists(
        read_snapshots(spark, data_dir), "listening_ports", PORT_FIELDS
    )
