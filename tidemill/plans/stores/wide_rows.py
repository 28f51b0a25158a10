"""Wide-column rows, which hold any number of named cells per row key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.distribution import join_lookup
from tidemill.operators.nesting import sorted_lists
from tidemill.operators.ranking import latest_per_key
from tidemill.plans.stores.writes import (
    WRITE_ORDER,
    is_after,
    is_op,
    filter_keyed_writes,
    write_order_key,
    read_store_writes,
)
from tidemill.sources.versioned import VersionedTable
from tidemill.workspace import new_temp_path


def get_current_cells(writes: DataFrame) -> DataFrame:
    """Return the latest value of each cell, ignoring puts that precede the row's most recent delete."""
    puts = (
        filter_keyed_writes(writes)
        .filter(is_op("put"))
        .dropna(subset=["field_name", "op_value"])
    )
    deletes = (
        filter_keyed_writes(writes)
        .filter(is_op("delete"))
        .groupBy("item_key")
        .agg(F.max(write_order_key()).alias("last_delete"))
    )
    return (
        join_lookup(
            latest_per_key(puts, ["item_key", "field_name"], WRITE_ORDER),
            deletes,
            ["item_key"],
        )
        .filter(is_after(write_order_key(), F.col("last_delete")))
        .select("item_key", "field_name", F.col("op_value").alias("cell_value"))
    )


def store_rows(writes: DataFrame, table: VersionedTable) -> None:
    """Write one record per cell to avoid oversized rows, sorted by key so that scans can skip most of the table."""
    table.replace(get_current_cells(writes).orderBy("item_key", "field_name"))


def scan_rows(table: VersionedTable, prefix: str) -> DataFrame:
    """Return the stored rows whose key starts with `prefix`, each with its `cells` sorted by name."""
    matching_cells = table.read().filter(F.col("item_key").startswith(prefix))
    return sorted_lists(
        matching_cells, "item_key", F.struct("field_name", "cell_value"), "cells"
    )


def wide_row_scan(
    spark: SparkSession, data_dir: str, prefix: str = "row", folder: str | None = None
) -> DataFrame:
    """Build the wide-column table from cell writes and row deletes, and scan it by key prefix."""
    folder = folder or new_temp_path(spark, "wide-rows")
    table = VersionedTable(spark, folder)
    store_rows(read_store_writes(spark, data_dir, "cells"), table)
    return scan_rows(table, prefix)
