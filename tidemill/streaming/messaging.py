"""Store, fan out and route broker messages exactly once, regardless of redelivery."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.functions import json_values as js
from tidemill.plans.messages.routing import route_by_topic
from tidemill.sources.messages import deduplicate_messages, with_parsed_body
from tidemill.sources.tables import read_or_empty
from tidemill.streaming.runner import for_each_batch, read_batches, write_batch

PUBLICATION_FIELDS = ("user_id", "description")
PUBLICATION_SUBSCRIBERS = ("archive", "feed", "search")

_PUBLICATION_SCHEMA = "message_id bigint, outcome string, user_id string, description string, document string"
_SUBSCRIPTION_SCHEMA = "message_id bigint, published_at timestamp, body string"
_ROUTED_SCHEMA = "message_id bigint, routing_key string, body string, queue_name string"


def validate_publications(messages: DataFrame) -> DataFrame:
    """Return each message's validation `outcome` (stored, missing_field or malformed) and raw body as `document`."""
    content = F.col("content")
    has_missing_field = reduce(
        or_, [js.field(content, name).isNull() for name in PUBLICATION_FIELDS]
    )
    outcome = (
        F.when(~js.is_object(content), "malformed")
        .when(has_missing_field, "missing_field")
        .otherwise("stored")
    )
    field_cols = [
        F.when(~has_missing_field, js.string_field(content, name)).alias(name)
        for name in PUBLICATION_FIELDS
    ]
    return with_parsed_body(messages).select(
        "message_id",
        outcome.alias("outcome"),
        *field_cols,
        F.col("body").alias("document")
    )


def build_publication_writer(
    deliveries: DataFrame,
    documents: str,
    rejects_path: str,
    redelivery_window: str | None = None,
) -> DataStreamWriter:
    """Append publications that have the required fields to `documents`, and the rest to `rejects_path`."""

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("outcome") == "stored"
        write_batch(validated_df.filter(is_valid), documents, batch_id)
        write_batch(validated_df.filter(~is_valid), rejects_path, batch_id)

    return for_each_batch(
        validate_publications(deduplicate_messages(deliveries, redelivery_window)),
        process_batch,
    )


def read_publications(spark: SparkSession, table: str) -> DataFrame:
    """Read the documents or rejects table written by `build_publication_writer`."""
    return read_batches(spark, table, _PUBLICATION_SCHEMA)


def build_fan_out_writer(
    deliveries: DataFrame,
    output_paths: Sequence[str],
    redelivery_window: str | None = None,
) -> DataStreamWriter:
    """Copy every message to each subscriber's output. A batch interrupted between writes is replayed for all of them."""

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        for output in output_paths:
            write_batch(messages, output, batch_id)

    return for_each_batch(
        deduplicate_messages(
            deliveries.select("message_id", "published_at", "body"), redelivery_window
        ),
        process_batch,
    )


def read_subscription(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages written for one subscriber by `build_fan_out_writer`."""
    return read_batches(spark, output, _SUBSCRIPTION_SCHEMA)


def build_topic_routing_writer(
    deliveries: DataFrame,
    bindings: Mapping[str, Sequence[str]],
    target: str,
    redelivery_window: str | None = None,
) -> DataStreamWriter:
    """Route each message to every queue bound to its routing key, appending to `target` partitioned by queue."""
    routed_df = route_by_topic(
        deduplicate_messages(deliveries, redelivery_window), bindings
    )
    return (
        routed_df.writeStream.format("parquet")
        .partitionBy("queue_name")
        .option("path", target)
    )


def read_queues(spark: SparkSession, target: str) -> DataFrame:
    """Read the routed messages written by `build_topic_routing_writer`."""
    return read_or_empty(spark, target, _ROUTED_SCHEMA).select(
        "queue_name", "message_id", "routing_key", "body"
    )
