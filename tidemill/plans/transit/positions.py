"""Ingestion of the position reports that vehicles send roughly every 30 seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import is_valid_position
from tidemill.functions.times import format_utc_date, utc_hour_text
from tidemill.sources.database import Database
from tidemill.sources.delimited import TextLayout, read_delimited
from tidemill.sources.tables import read_or_empty

POSITION_SCHEMA = """
    latitude double, longitude double, time_received timestamp, vehicle_id bigint,
    distance_along_trip double, inferred_direction_id int, inferred_phase string,
    inferred_route_id string, inferred_trip_id string,
    next_scheduled_stop_distance double, next_scheduled_stop_id string
"""
REPORT_SCHEMA = f"{POSITION_SCHEMA}, report_hour string, report_date string"


def filter_valid_reports(positions: DataFrame) -> DataFrame:
    """Keep reports with valid coordinates and add `report_hour` and `report_date` in UTC."""
    received_at = F.col("time_received")
    return positions.filter(
        is_valid_position(F.col("latitude"), F.col("longitude"))
    ).withColumns(
        {
            "report_hour": utc_hour_text(received_at),
            "report_date": format_utc_date(received_at),
        }
    )


def load_position_reports(
    spark: SparkSession,
    folder: str,
    target: str,
    database: Database | None = None,
    layout: TextLayout = TextLayout(),
    rejects: str | None = None,
) -> None:
    """Append the valid reports in a folder of position files to the reports table, without a shuffle.

    `target` is a table name if `database` is given, otherwise a Parquet folder partitioned by date. A
    corrupt record fails the whole load, unless a `rejects` table is provided to quarantine it.
    """
    reports = filter_valid_reports(
        read_delimited(spark, folder, POSITION_SCHEMA, layout, rejects)
    )
    if database:
        database.append(reports, target)
    else:
        reports.write.mode("append").partitionBy("report_date").parquet(target)


def read_position_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read the Parquet reports table at `target`."""
    return read_or_empty(spark, target, REPORT_SCHEMA)
