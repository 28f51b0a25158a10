"""Merge a change log of upserts, column updates and deletes into a keyed table of persons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.operators.changes import diff_tables
from tidemill.plans.graph.elements import nodes, read_graph
from tidemill.plans.stores.writes import (
    is_after,
    is_op,
    write_order_key,
    read_store_writes,
)
from tidemill.sources.exports import write_json
from tidemill.sources.versioned import VersionedTable
from tidemill.workspace import materialize, new_temp_path

UPDATABLE_COLUMNS = ("node_name", "city")


def _last(condition: Column, *values: Column | str) -> Column:
    return F.max(F.when(condition, F.struct(write_order_key().alias("at"), *values)))


def compact_changes(writes: DataFrame) -> DataFrame:
    """Compact the change log to each person's latest upsert or delete and the latest update to each column."""
    content = F.col("content")
    replaces_row = is_op("delete") | (is_op("upsert") & js.is_object(content))
    upsert_columns = [
        js.string_field(content, "node_name").alias("node_name"),
        js.as_integer(js.field(content, "age"), "int").alias("age"),
        js.string_field(content, "city").alias("city"),
    ]
    latest_updates = [
        _last(is_op("update") & (F.col("field_name") == name), "op_value").alias(
            f"{name}_update"
        )
        for name in UPDATABLE_COLUMNS
    ]
    return (
        writes.filter(F.col("node_id").isNotNull())
        .withColumn("content", F.when(is_op("upsert"), js.parse(F.col("op_value"))))
        .groupBy(F.col("node_id").alias("person_id"))
        .agg(
            _last(replaces_row, "op", *upsert_columns).alias("replacement"),
            *latest_updates,
        )
    )


def apply_changes(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `compact_changes`, adding each row's `effect`: inserted, replaced, updated, deleted or kept."""
    replaced_at = F.col("replacement.at")
    merged_values = {
        name: F.when(replaced_at.isNull(), F.col(name)).otherwise(
            F.col(f"replacement.{name}")
        )
        for name in ("node_name", "age", "city")
    }
    change_times = [replaced_at["op_time"]]
    for name in UPDATABLE_COLUMNS:
        update = F.col(f"{name}_update")
        should_update = is_after(update["at"], replaced_at)
        merged_values[name] = F.when(should_update, update["op_value"]).otherwise(
            merged_values[name]
        )
        change_times.append(F.when(should_update, update["at"]["op_time"]))
    changed_at = F.greatest(*change_times)
    existed = F.col("existed").isNotNull()
    last_op = F.col("replacement.op")
    effect = (
        F.when(~existed, "inserted")
        .when(last_op == "delete", "deleted")
        .when(last_op == "upsert", "replaced")
        .when(changed_at.isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        persons.withColumn("existed", F.lit(True))
        .join(changes, "person_id", "full")
        .filter(existed | (last_op == "upsert"))
        .select(
            "person_id",
            *[value.alias(name) for name, value in merged_values.items()],
            changed_at.alias("changed_at"),
            effect.alias("effect"),
        )
    )


def merge_persons(
    persons: DataFrame, writes: DataFrame, target: VersionedTable, report_path: str
) -> None:
    """Write the merged persons as the next version of `target`, and `rows_affected` per effect to `report_path`."""
    merged = apply_changes(
        persons, materialize(compact_changes(writes), "person-changes")
    )
    write_json(
        merged.groupBy("effect").agg(F.count("*").alias("rows_affected")), report_path
    )
    target.replace(merged.filter(F.col("effect") != "deleted").drop("effect"))


def person_changes_apply(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the logged person changes to the Person nodes of the graph and return the merged table."""
    folder = folder or new_temp_path(spark, "persons")
    persons = nodes(read_graph(spark, data_dir), "Person", "person_id")
    table = VersionedTable(spark, f"{folder}/table")
    merge_persons(
        persons,
        read_store_writes(spark, data_dir, "persons"),
        table,
        f"{folder}/report",
    )
    return table.read()


def person_table_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the logged person changes as a diff of added and removed rows."""
    original = nodes(read_graph(spark, data_dir), "Person", "person_id").drop(
        "element_label"
    )
    merged = apply_changes(
        original, compact_changes(read_store_writes(spark, data_dir, "persons"))
    )
    return diff_tables(
        original, merged.filter(F.col("effect") != "deleted").select(original.columns)
    )
