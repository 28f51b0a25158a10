"""Read broker messages. Delivery is at-least-once, so rows that share a `message_id` are duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.functions.arrays import expand_struct
from tidemill.sources.tables import read_table

MESSAGE_SCHEMA = "message_id bigint, published_at timestamp, exchange_name string, routing_key string, body string"


def filter_by_exchange(deliveries: DataFrame, exchange: str) -> DataFrame:
    """Return the deliveries for one exchange, including duplicates."""
    return deliveries.filter(F.col("exchange_name") == exchange)


def deduplicate_by_id(
    df: DataFrame, id_col: str, time_col: str, redelivery_window: str | None = None
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ID.

    By default a stream keeps every ID in state, so duplicates are dropped however late they arrive.
    If the producer bounds redelivery, a `redelivery_window` such as "7 days" sets a watermark that
    evicts older IDs; rows that arrive behind the watermark are then dropped too.
    """
    if redelivery_window and df.isStreaming:
        return df.withWatermark(
            time_col, redelivery_window
        ).dropDuplicatesWithinWatermark([id_col])
    return df.dropDuplicates([id_col])


def deduplicate_messages(
    deliveries: DataFrame, redelivery_window: str | None = None
) -> DataFrame:
    """Deduplicate deliveries by `message_id`."""
    return deduplicate_by_id(
        deliveries, "message_id", "published_at", redelivery_window
    )


def read_deliveries(spark: SparkSession, data_dir: str, exchange: str) -> DataFrame:
    """Read the raw deliveries for one exchange from `queue_messages`."""
    return filter_by_exchange(read_table(spark, data_dir, "queue_messages"), exchange)


def read_messages(spark: SparkSession, data_dir: str, exchange: str) -> DataFrame:
    """Read the deduplicated messages for one exchange from `queue_messages`."""
    return deduplicate_messages(read_deliveries(spark, data_dir, exchange))


def with_parsed_body(messages: DataFrame) -> DataFrame:
    """Add `content`: the body parsed as JSON, or null if it is missing or malformed."""
    return messages.withColumn("content", js.parse(F.col("body")))


def with_string_fields(messages: DataFrame, **fields: str) -> DataFrame:
    """Extract a column from the JSON body for each `column=field` keyword. Non-string values become null."""
    field_cols = [
        js.string_field(F.col("content"), field).alias(name)
        for name, field in fields.items()
    ]
    return with_parsed_body(messages).select(
        *messages.columns, expand_struct(F.struct(*field_cols))
    )
