"""Query timing for benchmarking SQL statements, table layouts or clusters."""

import time
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.distribution import estimate_size_bytes
from tidemill.sources.tables import run_sql
from tidemill.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class QueryTiming:
    """The duration of each query phase and the size of the result as Parquet."""

    open_seconds: float
    execute_seconds: float
    fetch_seconds: float
    total_seconds: float
    rows: int
    result_bytes: int


def time_query(spark: SparkSession, data_dir: str, statement: str) -> QueryTiming:
    """Time opening the tables, materializing the full result, and reading it back in parallel."""
    with scratch_scope(spark):
        started_at = time.perf_counter()
        result = run_sql(spark, data_dir, statement)
        opened_at = time.perf_counter()
        materialized = materialize(result, "answer")
        executed_at = time.perf_counter()
        observation = Observation()
        materialized.observe(observation, F.count("*").alias("rows")).write.format(
            "noop"
        ).mode("append").save()
        fetched_at = time.perf_counter()
        durations = (
            opened_at - started_at,
            executed_at - opened_at,
            fetched_at - executed_at,
            fetched_at - started_at,
        )
        return QueryTiming(
            *durations,
            rows=observation.get["rows"],
            result_bytes=estimate_size_bytes(materialized)
        )
