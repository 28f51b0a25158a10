"""Helpers for building test inputs and comparing Spark results with pure-Python or DuckDB references."""

import csv
import io
import json
import math
import string
import tracemalloc
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tidemill.sources.messages import MESSAGE_SCHEMA

FILE_SCHEMA = "file_id string, file_path string, modified_at timestamp, file_size bigint, file_bytes binary"


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after a fixed UTC midnight."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def save_tables(folder: Path, **tables: DataFrame) -> str:
    """Write each DataFrame to `folder` as a Parquet file and return the directory path."""
    folder.mkdir(exist_ok=True)
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{table_name}.parquet")
    return str(folder)


def create_files_df(
    spark, contents: Mapping[str, bytes | str], modified_at: datetime = at(0)
) -> DataFrame:
    """Create a DataFrame of files from a path-to-content mapping, encoding strings as UTF-8."""
    encoded = {
        path: content.encode() if isinstance(content, str) else content
        for path, content in contents.items()
    }
    return spark.createDataFrame(
        [(path, path, modified_at, len(data), data) for path, data in encoded.items()],
        FILE_SCHEMA,
    )


def create_documents_df(spark, *texts: str | None) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    rows = [(doc_id, text, "test") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def create_messages_df(
    spark, exchange: str, bodies: Iterable, first_id: int = 1
) -> DataFrame:
    """Create one message per body at one-second intervals, JSON-encoding bodies other than strings and None."""
    payloads = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return spark.createDataFrame(
        [
            (i, at(i), exchange, "", payload)
            for i, payload in enumerate(payloads, first_id)
        ],
        MESSAGE_SCHEMA,
    )


def read_file_rows(data_dir, prefix: str, suffix: str = "") -> list[dict]:
    """Read the stored files whose paths match `prefix` and `suffix`, sorted by path."""
    files = read_table_rows(data_dir, "stored_files")
    matches = [
        file
        for file in files
        if file["file_path"].startswith(prefix) and file["file_path"].endswith(suffix)
    ]
    return sorted(matches, key=lambda file: file["file_path"])


def read_message_rows(data_dir, exchange: str) -> list[dict]:
    """Read the messages for an exchange, deduplicated by `message_id`."""
    deliveries = read_table_rows(data_dir, "queue_messages")
    return list(
        {
            row["message_id"]: row
            for row in deliveries
            if row["exchange_name"] == exchange
        }.values()
    )


def read_store_writes(data_dir, store: str) -> list[dict]:
    """Read a store's writes, deduplicated by `op_id`, in the order they are applied (`op_time`, then `op_id`)."""
    writes = {
        row["op_id"]: row
        for row in read_table_rows(data_dir, "store_ops")
        if row["store_name"] == store
    }
    return sorted(writes.values(), key=lambda row: (row["op_time"], row["op_id"]))


def read_stored_concepts(data_dir) -> dict[tuple, list]:
    """Map each concept key to the values of its row with the lowest `concept_row_id`."""
    rows = sorted(
        read_table_rows(data_dir, "concepts"), key=lambda row: -row["concept_row_id"]
    )
    return {tuple(row.values())[1:7]: list(row.values()) for row in rows}


def parse_release_rows(file: dict, num_cols: int) -> list[list]:
    """Parse a tab-separated release file with the csv module into rows of `num_cols` trimmed fields."""
    reader = csv.reader(
        io.StringIO(file["file_bytes"].decode("latin-1"), newline=""), delimiter="\t"
    )
    rows = [row for row in reader if row][1:]
    return [
        [
            field.strip(string.whitespace) or None
            for field in (row + [""] * num_cols)[:num_cols]
        ]
        for row in rows
    ]


def parse_json_object(text) -> dict | None:
    """Parse `text` as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_typed_value(value, expected_type: type, *path: str):
    """Return the value at `path` in parsed JSON if its type is exactly `expected_type`, otherwise None."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(entry) for entry in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(entry) for entry in value)
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(_sort_key(entry) for entry in value)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, also converting nested arrays and structs to tuples."""
    return sorted(_normalize_value(df.toArrow().to_pylist()), key=_sort_key)


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    """Assert that `df` has exactly the expected rows in any order, comparing doubles to nine significant digits."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(_normalize_value(list(expected)), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def assert_matches_sql(df: DataFrame, query: str, data_dir) -> None:
    """Assert that `df` has the same columns and rows as DuckDB's result for `query` over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows(df, expected.to_pylist())


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def spy_on_joins(spark, monkeypatch, column: str) -> list[DataFrame]:
    """Patch `DataFrame.join` and return a list that captures the result of each join whose right side has `column`."""
    df_class, joins = type(spark.range(0)), []
    original_join = df_class.join

    def record_join(left: DataFrame, right: DataFrame, *args) -> DataFrame:
        joined_df = original_join(left, right, *args)
        if column in right.columns:
            joins.append(joined_df)
        return joined_df

    monkeypatch.setattr(df_class, "join", record_join)
    return joins


def spy_on_udfs(monkeypatch, target, name: str) -> list[Callable]:
    """Patch `target.<name>` and return a list that captures each Python function passed to Spark through it."""
    original, udfs = getattr(target, name), []

    def record_udfs(*args):
        udfs.extend(filter(callable, args))
        return original(*args)

    monkeypatch.setattr(target, name, record_udfs)
    return udfs


def measure_peak_memory_mb(func: Callable) -> tuple:
    """Call `func` and return its result and the peak memory, in MiB, used by Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
