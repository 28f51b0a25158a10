"""Load the record files listed in messages into the keyed item store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.functions.links import split_bucket_uri
from tidemill.operators.distribution import join_lookup
from tidemill.operators.filters import filter_by_keys
from tidemill.plans.patients.items import ItemStore, to_items
from tidemill.sources.messages import filter_by_exchange, deduplicate_messages
from tidemill.streaming.runner import for_each_batch_job, read_batches, write_batch

_LOG_SCHEMA = "message_id bigint, load_no int, bucket string, file_path string, status string, items_put bigint"

# Takes a DataFrame with a `file_path` column and returns the items in those files.
FileOpener = Callable[[DataFrame], DataFrame]


def parse_file_lists(messages: DataFrame) -> DataFrame:
    """Explode each comma-separated body into one row per entry, in LIFO order: `load_no` 1 is the last entry."""
    entries = messages.select(
        "*", F.posexplode(F.reverse(F.split("body", ","))).alias("position", "uri")
    )
    (bucket, path), load_no = split_bucket_uri(F.col("uri")), F.col("position") + 1
    return entries.select(
        "message_id",
        load_no.alias("load_no"),
        bucket.alias("bucket"),
        path.alias("file_path"),
        F.array(F.unix_micros("published_at"), "message_id", load_no).alias(
            "put_order"
        ),
    )


def read_archived_files(records: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the items for `paths` from an archive table of all files' records, matching on `source_file`."""
    return to_items(filter_by_keys(records, "source_file", paths.select("file_path")))


def load_listed_files(
    entries: DataFrame, items: DataFrame, bucket: str, store: ItemStore
) -> DataFrame:
    """Upsert `items` from the listed files in `bucket` into the store and return each entry's load status.

    A file listed more than once is ordered by its latest `put_order`. An entry's `status` is loaded,
    missing or malformed; missing and malformed entries do not affect the others.
    """
    entries_by_file = entries.filter(F.col("bucket") == bucket).groupBy(
        F.col("file_path").alias("source_file")
    )
    store.put(
        join_lookup(
            items,
            entries_by_file.agg(F.max("put_order").alias("put_order")),
            ["source_file"],
            "inner",
        )
    )
    item_counts = items.groupBy(
        F.lit(bucket).alias("bucket"), F.col("source_file").alias("file_path")
    ).agg(F.count_if(store.has_key).alias("items_put"))
    status = (
        F.when(F.col("bucket").isNull(), "malformed")
        .when(F.col("items_put").isNull(), "missing")
        .otherwise("loaded")
    )
    return join_lookup(entries, item_counts, ["bucket", "file_path"]).select(
        *entries.drop("put_order").columns,
        status.alias("status"),
        F.coalesce("items_put", F.lit(0)).alias("items_put"),
    )


def build_file_list_writer(
    deliveries: DataFrame,
    open_files: FileOpener,
    bucket: str,
    store: ItemStore,
    output_dir: str,
) -> DataStreamWriter:
    """Load the files listed in messages on the `file_lists` exchange, in publication order.

    The load status of each entry and any items rejected for a missing key are written under `output_dir`.
    """

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        items = open_files(entries.filter(F.col("bucket") == bucket))
        write_batch(items.filter(~store.has_key), f"{output_dir}/rejects", batch_id)
        write_batch(
            load_listed_files(entries, items, bucket, store),
            f"{output_dir}/loads",
            batch_id,
        )

    return for_each_batch_job(
        parse_file_lists(
            deduplicate_messages(filter_by_exchange(deliveries, "file_lists"))
        ),
        process_batch,
    )


def read_load_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-entry load statuses written by `build_file_list_writer`."""
    return read_batches(spark, f"{output_dir}/loads", _LOG_SCHEMA)
