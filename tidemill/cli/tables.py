"""Commands that read and modify a versioned table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemill.cli.arguments import write_or_show
from tidemill.operators import changes
from tidemill.sources.versioned import VersionedTable


def upsert_rows(spark: SparkSession, table: str, rows: str, keys: str) -> None:
    """Upsert rows from a Parquet table on the comma-separated key columns, creating the target table if needed."""
    changes.upsert_by_key(
        VersionedTable(spark, table), spark.read.parquet(rows), keys.split(",")
    )


def update_rows(spark: SparkSession, table: str, rows: str, keys: str) -> None:
    """Update rows matched on the comma-separated key columns, setting only the columns in the Parquet source."""
    updated_count = changes.update_by_key(
        VersionedTable(spark, table), spark.read.parquet(rows), keys.split(",")
    )
    print(f"{updated_count} rows updated")


def delete_rows(spark: SparkSession, table: str, condition: str) -> None:
    """Delete the rows that match a SQL condition."""
    print(
        f"{changes.delete_where(VersionedTable(spark, table), F.expr(condition))} rows deleted"
    )


def show_table(
    spark: SparkSession,
    table: str,
    output: str | None = None,
    output_format: str = "parquet",
) -> None:
    """Show or export the current version of a table."""
    write_or_show(VersionedTable(spark, table).read(), output, output_format)


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print the table folders that contain only superseded or expired rows and can be deleted."""
    for folder in VersionedTable(spark, table).superseded_folders():
        print(folder)


COMMANDS = (upsert_rows, update_rows, delete_rows, show_table, list_superseded)
