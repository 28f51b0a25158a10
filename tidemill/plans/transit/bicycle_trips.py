"""Bicycle hire trips, ingested from a directory tree of CSV exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_integer
from tidemill.functions.text import empty_to_null
from tidemill.operators.ranking import top_n_overall
from tidemill.sources.delimited import read_by_header, records_by_header
from tidemill.sources.files import stored_files, filter_by_suffix

# Column names and SQL types of a trip export; tripduration is in seconds.
TRIP_COLUMNS = {
    "tripduration": "bigint",
    "starttime": "timestamp_ntz",
    "stoptime": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_station_latitude": "double",
    "start_station_longitude": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_station_latitude": "double",
    "end_station_longitude": "double",
    "bikeid": "bigint",
    "usertype": "string",
    "birth_year": "bigint",
    "gender": "string",
    "customer_plan": "string",
}
_ROUTE_COLUMNS = ["start_station_name", "end_station_name"]


def _cast_column(name: str, sql_type: str) -> Column:
    text = empty_to_null(F.col(name))
    return (
        parse_integer(text) if sql_type == "bigint" else text.try_cast(sql_type)
    ).alias(name)


def _cast_trip_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "file_path",
        *[_cast_column(name, sql_type) for name, sql_type in TRIP_COLUMNS.items()]
    )


def read_trips(files: DataFrame) -> DataFrame:
    """Parse the CSV files in `files` into typed trips with their `file_path`. Unparseable values become null."""
    return _cast_trip_columns(
        records_by_header(filter_by_suffix(files, ".csv"), list(TRIP_COLUMNS), ",")
    )


def read_trip_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read trips like `read_trips`, from a directory tree whose files may be too large for a single task."""
    return _cast_trip_columns(
        read_by_header(spark, root, ".csv", list(TRIP_COLUMNS), ",")
    )


def find_popular_routes(trips: DataFrame, count: int) -> DataFrame:
    """Return the top `count` station pairs by trip count, with their source file count and mean duration."""
    routes = (
        trips.dropna(subset=_ROUTE_COLUMNS)
        .groupBy(*_ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("file_path").alias("files"),
            F.avg("tripduration").alias("avg_seconds"),
        )
    )
    return top_n_overall(
        routes, [F.desc("trips"), *_ROUTE_COLUMNS], count, "route_rank"
    )


def trip_popular_routes(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the most popular station pairs in the trip exports under `analytics/`."""
    return find_popular_routes(
        read_trips(stored_files(spark, data_dir, "analytics/")), count
    )
