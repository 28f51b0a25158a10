"""Data quality reports on completeness, duplicates and cardinality in the warehouse tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators import profiling
from tidemill.operators.distribution import repartition_if_small
from tidemill.plans.providers.extracts import PROVIDER_KEY
from tidemill.sources.exports import read_csv, write_csv
from tidemill.sources.tables import read_table
from tidemill.workspace import new_temp_path

WIDE_TABLES = ("provider_report", "concepts", "vehicle_positions")

# Maps each table whose size is tracked to the column monitored for completeness.
TRACKED_COLUMNS = {
    "provider_report": "hcp_overview_npi",
    "concepts": "standard_concept",
    "vocabularies": "vocabulary_ref",
    "vehicle_positions": "vehicle_id",
}


def _union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    labeled_profiles = [
        profile.select(F.lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    ]
    return reduce(DataFrame.unionByName, labeled_profiles)


def _export_and_read_csv(df: DataFrame, folder: str) -> DataFrame:
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema)


def export_null_columns(df: DataFrame, folder: str) -> DataFrame:
    """Write the null count of each column that contains nulls to CSV and return the exported data."""
    return _export_and_read_csv(profiling.null_columns(df), folder)


def export_row_null_counts(df: DataFrame, folder: str) -> DataFrame:
    """Write every row to CSV with its null or NaN count as `null_fields` and return the exported data."""
    missing_count = profiling.count_missing_values(df, nan_is_missing=True)
    return _export_and_read_csv(
        repartition_if_small(df).withColumn("null_fields", missing_count), folder
    )


def provider_null_columns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the provider report columns that contain nulls, by descending null count."""
    folder = folder or new_temp_path(spark, "null-columns")
    return export_null_columns(read_table(spark, data_dir, "provider_report"), folder)


def provider_row_null_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add a count of missing fields to every provider row."""
    folder = folder or new_temp_path(spark, "null-rows")
    return export_row_null_counts(
        read_table(spark, data_dir, "provider_report"), folder
    )


def provider_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers with multiple rows and count how many of those rows are exact duplicates."""
    return profiling.find_duplicate_keys(
        read_table(spark, data_dir, "provider_report"), [PROVIDER_KEY]
    )


def provider_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the provider report."""
    return profiling.estimate_column_cardinality(
        read_table(spark, data_dir, "provider_report")
    )


def null_histograms(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WIDE_TABLES
) -> DataFrame:
    """Compute a histogram of null fields per row for each of the given tables."""
    return _union_profiles(
        {
            name: profiling.null_histogram(read_table(spark, data_dir, name))
            for name in tables
        }
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = TRACKED_COLUMNS
) -> DataFrame:
    """For each of the given tables, count its rows, its columns and the populated values in its tracked column."""
    return _union_profiles(
        {
            name: profiling.compute_row_counts(
                read_table(spark, data_dir, name), column
            )
            for name, column in columns.items()
        }
    )


def providers_missing_field(
    spark: SparkSession, data_dir: str, column: str = "hcp_overview_npi"
) -> DataFrame:
    """List the providers with rows where `column` is null, so that the values can be backfilled."""
    incomplete_rows = read_table(spark, data_dir, "provider_report").filter(
        profiling.column_named(column).isNull()
    )
    return incomplete_rows.groupBy(PROVIDER_KEY).agg(
        F.count("*").alias("incomplete_rows")
    )
