"""Tests for vocabulary and concept loads, compared with a record-by-record load of the same files."""

import json
import re

import pytest

from tests.support import (
    assert_rows,
    at,
    create_files_df,
    read_file_rows,
    parse_release_rows,
    collect_sorted_rows,
    read_table_rows,
)
from tidemill.plans.terminology import task_runs, tasks

FIELD_NAMES = ["ref", "name", "url", "version", "description", "status"]


def make_vocabulary_file(*refs: str) -> str:
    return "header\n" + "".join(
        f"{ref}\tName\thttps://example.org\t1\tAbout\tA\n" for ref in refs
    )


def make_concept_line(
    code: str, domain: str = "Drug", standard: str = "Standard"
) -> str:
    return f"DX\tT1\t{code}\t1\tV\t{domain}\t\t\t\t{standard}\n"


def test_task_submit(spark, data_dir):
    submitted_df = tasks.task_submit(spark, data_dir)
    document_types = {"vocabularies/": "vocabulary", "concepts/": "concepts"}
    expected = [
        (file["file_id"], document_type, "Pending", at(3 * 86_400), None)
        for folder, document_type in document_types.items()
        for file in read_file_rows(data_dir, folder)
    ]
    assert_rows(submitted_df.drop("task_uuid", "message"), expected)
    rows = submitted_df.collect()
    assert len(
        {row.task_uuid for row in rows if re.fullmatch("[0-9a-f]{32}", row.task_uuid)}
    ) == len(rows)
    for row in rows:
        assert json.loads(row.message) == {
            "uuid": row.task_uuid,
            "file_id": row.file_id,
            "document_type": row.document_type,
        }


def test_resubmission_redelivers_without_duplicating_tasks(spark, tmp_path):
    files_df = create_files_df(
        spark, {"vocabularies/a": "", "concepts/b": "", "other/c": ""}
    )
    task_table = tasks.open_task_table(spark, f"{tmp_path}/tasks")
    for _ in range(2):
        tasks.submit_tasks(files_df, at(0), task_table, f"{tmp_path}/queue")
    tasks_df = task_table.read()
    assert tasks_df.count() == 2
    published_df = spark.read.parquet(f"{tmp_path}/queue").distinct()
    assert collect_sorted_rows(published_df.select("body")) == collect_sorted_rows(
        tasks_df.select("message")
    )


def test_task_queue_run_returns_one_status_row_per_task(spark, data_dir, tmp_path):
    rows_by_file = {
        file["file_id"]: parse_release_rows(file, 6)
        for file in read_file_rows(data_dir, "vocabularies/")
    }
    valid_file_ids = {
        file_id for file_id, rows in rows_by_file.items() if all(map(all, rows))
    }
    existing_refs = [
        row["vocabulary_ref"] for row in read_table_rows(data_dir, "vocabularies")
    ]
    total = len(existing_refs) + len(
        {row[0] for file_id in valid_file_ids for row in rows_by_file[file_id]}
        - set(existing_refs)
    )
    result_df = task_runs.task_queue_run(spark, data_dir, folder=str(tmp_path))
    assert_rows(
        result_df.selectExpr(
            "file_id", "status", "last_update_date >= created_at", "vocabulary_rows"
        ),
        [
            (
                file_id,
                "Succeeded" if file_id in valid_file_ids else "Failed",
                True,
                total,
            )
            for file_id in rows_by_file
        ],
    )
    assert_rows(
        task_runs.task_queue_run(spark, data_dir, folder=str(tmp_path)),
        collect_sorted_rows(result_df),
    )
