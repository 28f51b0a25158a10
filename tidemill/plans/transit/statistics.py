"""Distance, speed and activity metrics for the fleet.

Most metrics are derived from legs. A point is a report with a vehicle, a trip, a timestamp and a finite
distance; points of a trip with the same timestamp are deduplicated to the maximum distance. A leg connects
two consecutive points of a trip, unless the distance decreases between them.
"""

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import is_finite
from tidemill.functions.times import time_bucket, seconds_between, format_utc_date
from tidemill.operators.sequences import with_previous
from tidemill.plans.transit.positions import POSITION_SCHEMA, filter_valid_reports
from tidemill.sources.database import Database
from tidemill.sources.delimited import TextLayout, read_delimited
from tidemill.sources.exports import write_parquet
from tidemill.sources.tables import read_table
from tidemill.workspace import materialize

SPEED_LIMIT_MPS = 15.0
SPEED_WINDOW = "5 minutes"
TRIP_KEY_COLUMNS = ("vehicle_id", "inferred_trip_id")

# Trips are sorted within time buckets of this length, so a skewed trip is spread across tasks.
_TIME_BUCKET_SECONDS = 900

# Maps each output table of a statistics run to the column summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    "day_summary": "vehicles",
    "speed_excesses": "excess_legs",
    "average_speed": "avg_speed_mps",
    "distance_traveled": "distance_m",
}


def get_trip_points(positions: DataFrame) -> DataFrame:
    """Return the reports that have a vehicle, a trip, a timestamp and a finite distance."""
    points = positions.filter(is_finite(F.col("distance_along_trip"))).dropna(
        subset=[*TRIP_KEY_COLUMNS, "time_received"]
    )
    return points.select(*TRIP_KEY_COLUMNS, "time_received", "distance_along_trip")


def build_trip_legs(positions: DataFrame) -> DataFrame:
    """Return one row per leg, with `vehicle_id`, `ended_at`, `metres` and `seconds`."""
    received_at = F.col("time_received")
    points = (
        get_trip_points(positions)
        .groupBy(*TRIP_KEY_COLUMNS, received_at)
        .agg(F.max("distance_along_trip").alias("distance"))
    )
    point_pairs = with_previous(
        points,
        TRIP_KEY_COLUMNS,
        ["time_received"],
        time_bucket(received_at, _TIME_BUCKET_SECONDS),
        ["time_received", "distance"],
    )
    return point_pairs.filter(F.col("distance") >= F.col("previous.distance")).select(
        "vehicle_id",
        received_at.alias("ended_at"),
        (F.col("distance") - F.col("previous.distance")).alias("metres"),
        seconds_between(F.col("previous.time_received"), received_at).alias("seconds"),
    )


def _build_travel_aggregations() -> list:
    return [
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("distance_m"),
        (F.sum("metres") / F.sum("seconds")).alias("avg_speed_mps"),
    ]


def day_summary(positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Aggregate distinct vehicles, distinct next stops, distance in metres and average speed per UTC date."""
    daily_activity = (
        positions.filter(F.col("time_received").isNotNull())
        .groupBy(format_utc_date(F.col("time_received")).alias("report_date"))
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count_distinct("next_scheduled_stop_id").alias("stops"),
        )
    )
    daily_travel = legs.groupBy(
        format_utc_date(F.col("ended_at")).alias("report_date")
    ).agg(*_build_travel_aggregations())
    return daily_activity.join(daily_travel, "report_date", "left").fillna(
        {"distance_m": 0.0}
    )


def speed_excesses(legs: DataFrame, limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Return each vehicle's five-minute windows, by leg end time, in which a leg exceeded `limit_mps`."""
    speed = F.col("metres") / F.col("seconds")
    return (
        legs.groupBy(
            "vehicle_id",
            F.window("ended_at", SPEED_WINDOW)["start"].alias("window_start"),
        )
        .agg(
            F.count("*").alias("legs"),
            F.count_if(speed > limit_mps).alias("excess_legs"),
            F.max(speed).alias("max_speed_mps"),
        )
        .filter("excess_legs > 0")
    )


def aggregate_vehicle_travel(legs: DataFrame) -> DataFrame:
    """Aggregate leg count, total distance and time-weighted average speed per vehicle."""
    return legs.groupBy("vehicle_id").agg(
        F.count("metres").alias("legs"), *_build_travel_aggregations()
    )


def aggregate_hourly_route_stats(positions: DataFrame) -> DataFrame:
    """Count valid reports and their distinct vehicles, trips and stops per route and UTC hour.

    Spark partitions distinct counts by the counted value, so a busy route does not overload a single task.
    """
    group_keys = ["inferred_route_id", "report_hour"]
    valid_reports = filter_valid_reports(positions).filter(
        F.col("time_received").isNotNull()
    )
    report_counts = valid_reports.groupBy(
        *group_keys, *TRIP_KEY_COLUMNS, "next_scheduled_stop_id"
    ).count()
    return report_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("inferred_trip_id").alias("trips"),
        F.count_distinct("next_scheduled_stop_id").alias("stops"),
    )


def aggregate_hourly_ingestion_stats(reports: DataFrame) -> DataFrame:
    """Aggregate row count, distinct vehicles and latest received time per hour of the reports table."""
    return reports.groupBy("report_hour", "report_date").agg(
        F.count("*").alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.max("time_received").alias("last_received"),
    )


@dataclass(frozen=True)
class StatisticsConfig:
    """Configuration for a statistics run. If `database` is set, the output tables are also copied there."""

    input_path: str
    output_path: str
    layout: TextLayout = TextLayout()
    speed_limit_mps: float = SPEED_LIMIT_MPS
    database: Database | None = None

    @classmethod
    def from_json(cls, text: str) -> "StatisticsConfig":
        """Parse a JSON object keyed by field name, with `layout` and `database` as nested objects."""
        settings = json.loads(text)
        layout = settings.pop("layout", {})
        database = settings.pop("database", None)
        return cls(
            **settings,
            layout=TextLayout(**layout),
            database=Database(**database) if database else None,
        )


def run_statistics(spark: SparkSession, config: StatisticsConfig) -> DataFrame:
    """Write the four statistics tables from position files, and return a control total for each.

    The parsed positions and the legs are materialized once and reused across the tables.
    """
    required_columns = [
        *TRIP_KEY_COLUMNS,
        "time_received",
        "distance_along_trip",
        "next_scheduled_stop_id",
    ]
    parsed = read_delimited(spark, config.input_path, POSITION_SCHEMA, config.layout)
    positions = materialize(parsed.select(required_columns), "positions")
    legs = materialize(build_trip_legs(positions), "legs")
    tables = {
        "day_summary": day_summary(positions, legs),
        "speed_excesses": speed_excesses(legs, config.speed_limit_mps),
        "average_speed": aggregate_vehicle_travel(legs).select(
            "vehicle_id", "avg_speed_mps"
        ),
        "distance_traveled": aggregate_vehicle_travel(legs).select(
            "vehicle_id", "distance_m"
        ),
    }
    control_totals = []
    for name, df in tables.items():
        folder = f"{config.output_path}/{name}"
        write_parquet(df, folder)
        written_df = spark.read.schema(df.schema).parquet(folder)
        if config.database:
            config.database.replace(written_df, name)
        total = F.coalesce(
            F.sum(CONTROL_TOTAL_COLUMNS[name]).cast("double"), F.lit(0.0)
        )
        control_totals.append(
            written_df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                total.alias("total"),
            )
        )
    return reduce(DataFrame.unionByName, control_totals)


def transit_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day of `vehicle_positions` for the whole fleet."""
    positions = read_table(spark, data_dir, "vehicle_positions")
    return day_summary(positions, build_trip_legs(positions))


def transit_speed_excesses(
    spark: SparkSession, data_dir: str, limit_mps: float = SPEED_LIMIT_MPS
) -> DataFrame:
    """Find the five-minute windows in which a vehicle exceeded the speed limit."""
    return speed_excesses(
        build_trip_legs(read_table(spark, data_dir, "vehicle_positions")), limit_mps
    )


def transit_vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and average speed for every reporting vehicle, including those with no legs."""
    positions = read_table(spark, data_dir, "vehicle_positions")
    vehicle_ids = positions.select("vehicle_id").dropna()
    return aggregate_vehicle_travel(
        build_trip_legs(positions).unionByName(vehicle_ids, allowMissingColumns=True)
    )


def transit_route_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly activity of each route."""
    return aggregate_hourly_route_stats(
        read_table(spark, data_dir, "vehicle_positions")
    )
