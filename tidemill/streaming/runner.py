"""Helpers for streaming sources, sinks and query execution."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemill.session import configure_session
from tidemill.sources.exports import write_parquet
from tidemill.sources.tables import read_or_empty
from tidemill.sources.versioned import KeyedTable
from tidemill.workspace import cached, materialize, scratch_scope

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query. It triggers every `interval`, such as "1 minute", or uses `availableNow` by default."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all input that has arrived since the checkpoint, then return."""
    start(writer, checkpoint_path).awaitTermination()


def run_concurrently(
    writers: Mapping[str, DataStreamWriter], interval: str | None = None
) -> None:
    """Run `writers`, keyed by checkpoint path, concurrently until all terminate. If one fails, stop the others."""
    with ExitStack() as stack:
        active_queries = []
        for checkpoint_path, writer in writers.items():
            active_queries.append(start(writer, checkpoint_path, interval))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to `handler`, caching it for writes to multiple sinks."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)


def for_each_batch_job(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like `for_each_batch`, for a `handler` that joins the batch with large tables or needs scratch tables.

    Spark disables adaptive query execution (AQE), and therefore skew join handling, in stateful streams.
    To work around this, the batch is materialized and read back in the session that defined the stream.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(materialize(batch_df, "batch", spark), batch_id)

    return df.writeStream.foreachBatch(process_batch)


def upsert_into(changes: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's new and updated rows into a keyed table."""
    return changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten on replay."""
    write_parquet(df, f"{path}/batch_no={batch_id}")


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Read the partition written by `write_batch` for one micro-batch."""
    return spark.read.parquet(f"{path}/batch_no={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all partitions written by `write_batch`."""
    return read_or_empty(spark, path, schema).drop("batch_no")
