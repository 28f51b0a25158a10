"""Running hit counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.plans.stores.writes import is_op, filter_keyed_writes
from tidemill.sources.messages import deduplicate_by_id
from tidemill.sources.versioned import KeyedTable
from tidemill.streaming.runner import upsert_into


def open_hit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of `hits` and `last_hit` per key. Both increase monotonically, so the maximum is the latest value."""

    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("item_key").agg(
            F.max("hits").alias("hits"), F.max("last_hit").alias("last_hit")
        )

    return KeyedTable(spark, path, merge)


def build_hit_count_writer(
    writes: DataFrame, hit_table: KeyedTable, redelivery_window: str | None = None
) -> DataStreamWriter:
    """Count increments per counter, deduplicated by `op_id`, and upsert the changed counts after each batch.

    Deduplication shuffles on the evenly distributed ID, and counts are partially aggregated within
    each task before their shuffle, so a hot key does not become a bottleneck.
    """
    is_hit = (F.col("store_name") == "counters") & is_op("incr")
    increments = (
        filter_keyed_writes(writes)
        .filter(is_hit)
        .select("op_id", "op_time", "item_key")
    )
    counts = (
        deduplicate_by_id(increments, "op_id", "op_time", redelivery_window)
        .groupBy("item_key")
        .agg(F.count("*").alias("hits"), F.max("op_time").alias("last_hit"))
    )
    return upsert_into(counts, hit_table)
