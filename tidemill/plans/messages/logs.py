"""Search application logs by time range and parse their lines into fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import extract_glob_fields
from tidemill.sources.exports import write_json
from tidemill.sources.messages import deduplicate_messages, read_deliveries
from tidemill.workspace import materialize, new_temp_path

# Log line format: "[TYPE] text".
LINE_GLOB = "[*] *"
LINE_FIELDS = ("logging_type", "logging_message")


def search_log(
    deliveries: DataFrame,
    first_second: int,
    last_second: int,
    glob: str = LINE_GLOB,
    names: Sequence[str] = LINE_FIELDS,
) -> DataFrame:
    """Return the lines published in an inclusive range of epoch seconds, with one column per `*` in the glob.

    Lines that do not match the glob are kept with null fields. The time filter is pushed down to the scan.
    """
    published_at = F.col("published_at")
    start = F.timestamp_seconds(F.lit(first_second))
    end = F.timestamp_seconds(F.lit(last_second + 1))
    fields = [
        field.alias(name)
        for field, name in zip(
            extract_glob_fields(F.col("body"), glob), names, strict=True
        )
    ]
    return deduplicate_messages(
        deliveries.filter((published_at >= start) & (published_at < end))
    ).select(
        "message_id",
        published_at,
        F.unix_seconds(published_at).alias("epoch_seconds"),
        F.col("body").alias("log_line"),
        *fields,
    )


def export_field_records(lines: DataFrame, folder: str) -> None:
    """Write each line as a JSON record that lists its columns as `field`/`value` string pairs."""
    pairs = [
        F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value"))
        for name in lines.columns
    ]
    write_json(lines.select(F.array(*pairs).alias("fields")), folder)


def log_window_parse(
    spark: SparkSession,
    data_dir: str,
    first_second: int = 1_740_981_600,
    last_second: int = 1_741_197_600,
    folder: str | None = None,
) -> DataFrame:
    """Query the log for a time range, parse each line into type and message, and export the result."""
    folder = folder or new_temp_path(spark, "log-results")
    lines = materialize(
        search_log(read_deliveries(spark, data_dir, "logs"), first_second, last_second),
        "log-lines",
    )
    export_field_records(lines, folder)
    return lines
