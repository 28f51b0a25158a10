"""Create the tasks that notify load workers of uploaded release files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.ranking import latest_per_key
from tidemill.sources.tables import read_table
from tidemill.sources.versioned import KeyedTable
from tidemill.workspace import new_temp_path

# Task lifecycle statuses, and the document type for each upload folder.
TASK_STATUSES = ("Pending", "Running", "Succeeded", "Failed")
DOCUMENT_TYPES = {"vocabularies/": "vocabulary", "concepts/": "concepts"}

DEFAULT_RUN_TIME = datetime(2025, 3, 6, tzinfo=UTC)


def build_pending_tasks(files: DataFrame, run_time: datetime) -> DataFrame:
    """Build a Pending task and its queue `message` for each file in an upload folder.

    The UUID is derived from the file ID and run time rather than generated randomly, so retries
    and reruns refer to the same task.
    """
    created_at = F.lit(run_time)
    document_type = F.coalesce(
        *[
            F.when(F.col("file_path").startswith(prefix), type_name)
            for prefix, type_name in DOCUMENT_TYPES.items()
        ]
    )
    task_uuid = F.left(
        F.sha2(F.concat_ws(":", F.unix_micros(created_at), "file_id"), 256), F.lit(32)
    )
    tasks = files.select(
        "file_id",
        document_type.alias("document_type"),
        task_uuid.alias("task_uuid"),
        F.lit("Pending").alias("status"),
        created_at.alias("created_at"),
        F.lit(None).cast("timestamp").alias("last_update_date"),
    ).filter(F.col("document_type").isNotNull())
    return tasks.withColumn(
        "message",
        F.to_json(
            F.struct(F.col("task_uuid").alias("uuid"), "file_id", "document_type")
        ),
    )


def open_task_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the task table, which keeps the latest update per `task_uuid`, or the initial row if never updated."""
    return KeyedTable(
        spark,
        path,
        lambda versions: latest_per_key(versions, ["task_uuid"], ["last_update_date"]),
    )


def record_outcomes(table: KeyedTable, outcomes: DataFrame) -> None:
    """Update the `status` and `last_update_date` of registered tasks by `task_uuid`; unknown tasks are ignored."""
    registered = table.read()
    updates = outcomes.select("task_uuid", "status", "last_update_date")
    updated = registered.drop("status", "last_update_date").join(updates, "task_uuid")
    clamped_update_time = F.greatest("last_update_date", "created_at")
    table.upsert(
        updated.withColumn("last_update_date", clamped_update_time).select(
            registered.columns
        )
    )


def submit_tasks(
    files: DataFrame, run_time: datetime, table: KeyedTable, queue_path: str
) -> None:
    """Register this run's tasks, then publish their messages to `queue_path`.

    Registering first ensures that workers never receive an unknown task. A rerun does not reset any
    task; it republishes the same message IDs, which consumers treat as redeliveries.
    """
    tasks = build_pending_tasks(files, run_time)
    table.upsert(tasks)
    tasks.select(
        F.xxhash64("task_uuid").alias("message_id"),
        F.col("created_at").alias("published_at"),
        F.lit("tasks").alias("exchange_name"),
        F.col("document_type").alias("routing_key"),
        F.col("message").alias("body"),
    ).write.mode("append").parquet(queue_path)


def task_submit(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Create and enqueue one load task per stored vocabulary or concept file."""
    folder = folder or new_temp_path(spark, "tasks")
    table = open_task_table(spark, f"{folder}/table")
    submit_tasks(
        read_table(spark, data_dir, "stored_files"), run_time, table, f"{folder}/queue"
    )
    return table.read()
