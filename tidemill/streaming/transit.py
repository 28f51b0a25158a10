"""Ingest streaming position reports and detect speeding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.functions.times import seconds_between
from tidemill.operators.ranking import latest_per_key
from tidemill.plans.transit.positions import POSITION_SCHEMA, filter_valid_reports
from tidemill.plans.transit.statistics import (
    SPEED_LIMIT_MPS,
    SPEED_WINDOW,
    TRIP_KEY_COLUMNS,
    get_trip_points,
)
from tidemill.session import configure_session
from tidemill.sources.delimited import CORRUPT_RECORD, TextLayout, split_corrupt
from tidemill.sources.versioned import KeyedTable
from tidemill.streaming.runner import FILES_PER_BATCH

_TRIP_WINDOW_KEY_COLUMNS = (*TRIP_KEY_COLUMNS, "window_start")


def read_position_stream(
    spark: SparkSession,
    path: str,
    layout: TextLayout = TextLayout(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream position reports from the delimited files arriving in a directory.

    A header mismatch or corrupt record fails the query before the batch commits, with an error naming the file.
    """
    reader = configure_session(spark).readStream.options(
        **layout.reader_options(), maxFilesPerTrigger=files_per_batch
    )
    return reader.csv(path, schema=POSITION_SCHEMA, mode="FAILFAST")


def read_position_stream_with_rejects(
    spark: SparkSession,
    path: str,
    layout: TextLayout = TextLayout(),
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[DataFrame, DataFrame]:
    """Read incoming files as two streams: well-formed reports and the raw text of corrupt records.

    Only a header mismatch fails the streams.
    """
    reader = configure_session(spark).readStream.options(
        **layout.reader_options(), maxFilesPerTrigger=files_per_batch
    )
    return split_corrupt(
        reader.csv(path, schema=f"{POSITION_SCHEMA}, {CORRUPT_RECORD} string")
    )


def position_loader(positions: DataFrame, target: str) -> DataStreamWriter:
    """Append every valid report, however late, to the reports table exactly once. The query is stateless."""
    return (
        filter_valid_reports(positions)
        .writeStream.format("parquet")
        .partitionBy("report_date")
        .option("path", target)
    )


def open_speeding_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that keeps the reading with the most `reports` per trip window. A null speed is a tombstone."""

    def merge(readings: DataFrame) -> DataFrame:
        return latest_per_key(readings, _TRIP_WINDOW_KEY_COLUMNS, ["reports"]).filter(
            F.col("speed_mps").isNotNull()
        )

    return KeyedTable(spark, path, merge)


def _upsert_speeding_changes(readings: DataFrame, excesses: KeyedTable) -> None:
    """Upsert speeding violations, writing tombstones only for windows already in the table."""
    existing_df = excesses.read() if excesses.exists() else readings.limit(0)
    joined_df = readings.join(
        existing_df.select(*_TRIP_WINDOW_KEY_COLUMNS, F.lit(True).alias("stored")),
        list(_TRIP_WINDOW_KEY_COLUMNS),
        "left",
    )
    excesses.upsert(
        joined_df.filter(F.col("speed_mps").isNotNull() | F.col("stored")).drop(
            "stored"
        )
    )


def speed_monitor(
    positions: DataFrame,
    excesses: KeyedTable,
    limit_mps: float = SPEED_LIMIT_MPS,
    lateness: str | None = None,
) -> DataStreamWriter:
    """Track speeding violations in `excesses`, measured between each trip's first and last report per five-minute window.

    A late report can add, update or retract a violation. Each window keeps two points in state. State is kept
    indefinitely unless `lateness`, such as "2 days", sets a watermark that evicts old windows and drops their reports.
    """
    points = get_trip_points(
        positions.withWatermark("time_received", lateness) if lateness else positions
    )
    time = F.col("time_received").alias("time")
    distance = F.col("distance_along_trip")
    windows = points.groupBy(
        *TRIP_KEY_COLUMNS, F.window("time_received", SPEED_WINDOW)
    ).agg(
        F.min(F.struct(time, (-distance).alias("negated_distance"))).alias("first"),
        F.max(F.struct(time, distance.alias("distance"))).alias("last"),
        F.count("*").alias("reports"),
    )
    metres_travelled = F.col("last.distance") + F.col("first.negated_distance")
    speed = F.try_divide(
        metres_travelled, seconds_between(F.col("first.time"), F.col("last.time"))
    )
    violation_speed = F.when(speed > limit_mps, speed).alias("speed_mps")
    readings = windows.select(
        *TRIP_KEY_COLUMNS,
        F.col("window.start").alias("window_start"),
        violation_speed,
        "reports",
    )
    return readings.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: _upsert_speeding_changes(batch_df, excesses)
    )
