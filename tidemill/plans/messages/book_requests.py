"""Validate readers' book requests and upsert the valid ones by request id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import EMAIL_PATTERN, empty_to_null, is_full_match
from tidemill.operators.ranking import latest_per_key
from tidemill.sources.exports import write_parquet
from tidemill.sources.messages import read_messages, with_string_fields
from tidemill.sources.versioned import KeyedTable
from tidemill.workspace import materialize, new_temp_path

_VERSION_ORDER = ("updated_at", "message_id")


def open_request_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores the latest accepted version of each request."""
    return KeyedTable(
        spark,
        path,
        lambda versions: latest_per_key(versions, ["request_uuid"], _VERSION_ORDER),
    )


def validate_requests(messages: DataFrame) -> DataFrame:
    """Parse each message's request fields and add a rejection `reason`, which is null for valid requests."""
    raw_requests = messages.select(
        "message_id", F.col("published_at").alias("updated_at"), "body"
    )
    requests = with_string_fields(
        raw_requests, request_uuid="uuid", title="title", email="email"
    )
    rejection_reason = (
        F.when(F.col("request_uuid").isNull(), "no_uuid")
        .when(
            ~is_full_match(F.coalesce("email", F.lit("")), EMAIL_PATTERN), "bad_email"
        )
        .when(empty_to_null(F.col("title")).isNull(), "no_title")
    )
    return requests.withColumn("reason", rejection_reason)


def upsert_requests(
    messages: DataFrame, table: KeyedTable, rejects_path: str
) -> DataFrame:
    """Upsert the valid messages and overwrite `rejects_path` with the rejected ones.

    Returns one row per request with its latest accepted values in this batch and its accepted
    and rejected message counts.
    """
    validated = materialize(validate_requests(messages), "book-requests")
    is_valid = F.col("reason").isNull()
    write_parquet(
        validated.filter(~is_valid).select("message_id", "reason", "body"), rejects_path
    )
    table.upsert(validated.filter(is_valid).drop("reason", "body"))
    summary = (
        validated.filter(F.col("request_uuid").isNotNull())
        .groupBy("request_uuid")
        .agg(
            F.max(F.when(is_valid, F.struct(*_VERSION_ORDER, "title", "email"))).alias(
                "last"
            ),
            F.count_if(is_valid).alias("accepted"),
            F.count_if(~is_valid).alias("rejected"),
        )
    )
    return summary.select(
        "request_uuid",
        "last.title",
        "last.email",
        "last.updated_at",
        "accepted",
        "rejected",
    )


def book_request_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert book requests by id, accepting only those with a valid email address and a title."""
    folder = folder or new_temp_path(spark, "book-requests")
    messages = read_messages(spark, data_dir, "book_requests")
    return upsert_requests(
        messages, open_request_table(spark, f"{folder}/table"), f"{folder}/rejects"
    )
