"""Spark session configuration. Session defaults apply only to keys that are not already set."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Settings the jobs rely on, including in sessions supplied by the caller.
JOB_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of treating the object as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which generated code for wide tables easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state can outgrow the heap, so store it in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Arrow batches sent to Python hold up to 10,000 rows, which is tens of megabytes for documents or long vectors.
WIDE_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}

# Additional defaults for sessions created by this library.
STANDALONE_SESSION_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Static settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing Python call sites slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of a streaming load generates more classes than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `JOB_SETTINGS` as defaults. Called automatically by the table, folder and stream readers."""
    return _apply_default_settings(spark, JOB_SETTINGS)


def configure_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Apply `WIDE_ROW_SETTINGS` as defaults. Called automatically by the weighting, search and clustering operators."""
    return _apply_default_settings(spark, WIDE_ROW_SETTINGS)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(
    app_name: str = "tidemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    return _apply_default_settings(
        configure_session(spark), STANDALONE_SESSION_SETTINGS
    )
