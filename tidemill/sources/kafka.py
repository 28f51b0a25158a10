"""Kafka source for broker deliveries. Reading a topic requires the `spark-sql-kafka-0-10` connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import decode_text
from tidemill.session import configure_session

RECORDS_PER_BATCH = 50_000_000

_OFFSET_BITS = 48


def to_deliveries(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message jobs' schema: topic to `exchange_name` and key to `routing_key`.

    Producers that may send duplicates set a non-negative `message_id` header. Any other record gets
    a negative ID, derived from its partition and offset, that is unique within its topic.
    """
    header_id = F.get(
        F.filter("headers", lambda header: header["key"] == "message_id"), 0
    )["value"]
    packed_offset = F.shiftleft(
        F.col("partition").cast("bigint"), _OFFSET_BITS
    ) + F.col("offset")
    return records.select(
        F.coalesce(
            header_id.cast("string").try_cast("bigint"), -1 - packed_offset
        ).alias("message_id"),
        F.col("timestamp").alias("published_at"),
        F.col("topic").alias("exchange_name"),
        F.coalesce(decode_text(F.col("key")), F.lit("")).alias("routing_key"),
        decode_text(F.col("value")).alias("body"),
    )


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic's deliveries from the earliest offset. `options` are passed to the connector."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "includeHeaders": True,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": RECORDS_PER_BATCH,
    }
    return to_deliveries(
        configure_session(spark)
        .readStream.format("kafka")
        .options(**default_options | options)
        .load()
    )
