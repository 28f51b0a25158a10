"""Run vocabulary load tasks end to end, from submission to recorded outcome."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.terminology.tasks import (
    DEFAULT_RUN_TIME,
    open_task_table,
    submit_tasks,
)
from tidemill.plans.terminology.vocabularies import VocabularyTable
from tidemill.sources.files import stored_files
from tidemill.sources.messages import MESSAGE_SCHEMA
from tidemill.sources.tables import read_table
from tidemill.streaming.runner import run_available_now, read_parquet_stream
from tidemill.streaming.tasks import build_task_writer
from tidemill.workspace import new_temp_path


def task_queue_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Submit a task per vocabulary file, run the worker to consume the queue, and read each outcome from the task table.

    Rerunning with the same `folder` and `run_time` resumes from the checkpoint.
    """
    folder = folder or new_temp_path(spark, "task-run")
    files = stored_files(spark, data_dir, "vocabularies/")
    task_table = open_task_table(spark, f"{folder}/tasks")
    vocabularies = VocabularyTable(
        spark, f"{folder}/vocabularies", read_table(spark, data_dir, "vocabularies")
    )
    submit_tasks(files, run_time, task_table, f"{folder}/queue")
    messages = read_parquet_stream(spark, f"{folder}/queue", MESSAGE_SCHEMA)
    run_available_now(
        build_task_writer(
            messages, lambda: files, vocabularies, f"{folder}/worker", task_table
        ),
        f"{folder}/checkpoint",
    )
    vocabulary_count = (
        F.lit(vocabularies.read().count()).cast("bigint").alias("vocabulary_rows")
    )
    return task_table.read().select(
        "file_id",
        "task_uuid",
        "status",
        "created_at",
        "last_update_date",
        vocabulary_count,
    )
