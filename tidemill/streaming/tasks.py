"""Run load tasks and track their status."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.operators.distribution import join_lookup
from tidemill.operators.filters import filter_by_keys
from tidemill.plans.terminology.tasks import TASK_STATUSES, record_outcomes
from tidemill.plans.terminology.vocabularies import (
    VocabularyTable,
    from_faultless_files,
    vocabulary_records,
)
from tidemill.sources.messages import (
    filter_by_exchange,
    deduplicate_messages,
    with_string_fields,
)
from tidemill.sources.versioned import KeyedTable
from tidemill.streaming.runner import (
    for_each_batch_job,
    read_batch,
    read_batches,
    upsert_into,
    write_batch,
)

_RESULT_SCHEMA = """
    message_id bigint, task_uuid string, file_id string, status string, new_refs bigint, last_update_date timestamp
"""


def _get_loadable_files(
    files: DataFrame, records: DataFrame, initial_df: DataFrame | None
) -> DataFrame:
    """Return the files with no invalid records. `new_refs` counts each file's distinct refs not in `initial_df`."""
    existing_refs = (records.limit(0) if initial_df is None else initial_df).select(
        "vocabulary_ref", F.lit(True).alias("known")
    )
    return (
        join_lookup(records, existing_refs.distinct(), ["vocabulary_ref"])
        .unionByName(files.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("missing_field").alias("bad_records"),
            F.count_distinct(
                F.when(F.col("known").isNull(), F.col("vocabulary_ref"))
            ).alias("new_refs"),
        )
        .filter("bad_records = 0")
    )


def run_load_tasks(
    tasks: DataFrame, files: DataFrame, vocabulary_table: VocabularyTable
) -> DataFrame:
    """Load each requested vocabulary file once, failing files with invalid records, and return every task's result.

    `new_refs` counts a file's refs that are not in the table's initial rows. Unlike the number of rows
    inserted by an individual task, this does not depend on task arrival order.
    """
    requested_files = filter_by_keys(files, "file_id", tasks.select("file_id"))
    records = vocabulary_records(requested_files)
    vocabulary_table.insert_unknown(from_faultless_files(records))
    return join_lookup(
        tasks,
        _get_loadable_files(requested_files, records, vocabulary_table.initial),
        ["file_id"],
    ).select(
        "message_id",
        "task_uuid",
        "file_id",
        F.when(F.col("new_refs").isNull(), "Failed")
        .otherwise("Succeeded")
        .alias("status"),
        F.coalesce("new_refs", F.lit(0)).alias("new_refs"),
        F.current_timestamp().alias("last_update_date"),
    )


def build_task_writer(
    deliveries: DataFrame,
    open_files: Callable[[], DataFrame],
    vocabulary_table: VocabularyTable,
    output_dir: str,
    task_table: KeyedTable | None = None,
) -> DataStreamWriter:
    """Run tasks from the `tasks` exchange, writing results and malformed messages under `output_dir`.

    `open_files` is called on every batch to pick up files uploaded after the query started. If
    `task_table` is provided, each registered task's row is also updated with its result.
    """

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        is_valid_task = F.col("task_uuid").isNotNull() & F.col("file_id").isNotNull()
        write_batch(
            messages.filter(~is_valid_task).select("message_id", "body"),
            f"{output_dir}/rejects",
            batch_id,
        )
        write_batch(
            run_load_tasks(
                messages.filter(is_valid_task), open_files(), vocabulary_table
            ),
            f"{output_dir}/results",
            batch_id,
        )
        if task_table:
            record_outcomes(
                task_table,
                read_batch(messages.sparkSession, f"{output_dir}/results", batch_id),
            )

    messages = deduplicate_messages(filter_by_exchange(deliveries, "tasks"))
    return for_each_batch_job(
        with_string_fields(messages, task_uuid="uuid", file_id="file_id"), process_batch
    )


def read_task_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-message results written by `build_task_writer`: Succeeded, Failed or Rejected."""
    rejected_df = read_batches(
        spark, f"{output_dir}/rejects", "message_id bigint"
    ).withColumns({"status": F.lit("Rejected"), "new_refs": F.lit(0)})
    return read_batches(spark, f"{output_dir}/results", _RESULT_SCHEMA).unionByName(
        rejected_df, allowMissingColumns=True
    )


def open_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each task's earliest `registration` and latest `progress` event."""

    def merge(events: DataFrame) -> DataFrame:
        return events.groupBy("task_uuid").agg(
            F.min("registration").alias("registration"),
            F.max("progress").alias("progress"),
        )

    return KeyedTable(spark, path, merge)


def build_status_writer(
    deliveries: DataFrame, status_table: KeyedTable
) -> DataStreamWriter:
    """Upsert events from the `task_events` exchange into `status_table`, ignoring unknown statuses.

    No streaming state is needed: duplicates do not affect the table's min/max merge. Registration and
    progress are stored separately, so a late Pending event never overwrites progress.
    """
    events = with_string_fields(
        filter_by_exchange(deliveries, "task_events"),
        task_uuid="uuid",
        status="status",
        task_type="type",
    )
    is_pending = F.col("status") == "Pending"
    changes = events.filter(
        F.col("task_uuid").isNotNull() & F.col("status").isin(*TASK_STATUSES)
    ).select(
        "task_uuid",
        F.when(is_pending, F.struct("published_at", "message_id", "task_type")).alias(
            "registration"
        ),
        F.when(~is_pending, F.struct("published_at", "message_id", "status")).alias(
            "progress"
        ),
    )
    return upsert_into(changes, status_table)


def get_current_statuses(status_table: KeyedTable) -> DataFrame:
    """Return each task's type, current status, registration time and last progress update time."""
    return status_table.read().select(
        "task_uuid",
        "registration.task_type",
        F.coalesce("progress.status", F.lit("Pending")).alias("status"),
        F.col("registration.published_at").alias("registered_at"),
        F.col("progress.published_at").alias("last_update_date"),
    )
