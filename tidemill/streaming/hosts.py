"""Maintain a table of recent snapshots for each host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.functions.times import seconds_between
from tidemill.operators.distribution import join_lookup
from tidemill.plans.hosts.snapshots import distinct_snapshots
from tidemill.sources.versioned import KeyedTable
from tidemill.streaming.runner import for_each_batch

EXPIRY_SECONDS = 3600


def with_age(snapshots: DataFrame) -> DataFrame:
    """Add `age_seconds`: the age of each snapshot relative to its host's latest snapshot."""
    latest_per_host = snapshots.groupBy("host_uuid").agg(
        F.max("taken_at").alias("newest")
    )
    age = seconds_between(F.col("taken_at"), F.col("newest"))
    return (
        join_lookup(snapshots, latest_per_host, ["host_uuid"])
        .withColumn("age_seconds", age)
        .drop("newest")
    )


def open_recent_snapshot_table(
    spark: SparkSession, path: str, expiry_seconds: int = EXPIRY_SECONDS
) -> KeyedTable:
    """Open the table of snapshots within `expiry_seconds` of each host's latest, by event time rather than wall clock.

    A host's latest snapshot is always retained, so late data cannot restore expired rows. The table
    covers only this short retention window and is compacted on every batch, which drops expired rows immediately.
    """

    def merge(snapshots: DataFrame) -> DataFrame:
        return distinct_snapshots(
            with_age(snapshots)
            .filter(F.col("age_seconds") <= expiry_seconds)
            .drop("age_seconds")
        )

    return KeyedTable(spark, path, merge, max_pending=0)


def build_snapshot_writer(
    snapshots: DataFrame, snapshot_table: KeyedTable
) -> DataStreamWriter:
    """Upsert incoming snapshots into `snapshot_table`, evicting any that expire as a result."""
    return for_each_batch(
        snapshots, lambda batch_df, _: snapshot_table.upsert(batch_df)
    )
