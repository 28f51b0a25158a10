"""Tests for provider extracts and profiles that have no SQL equivalent, and for the patient item store."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, collect_sorted_rows, read_table_rows
from tidemill.operators.profiling import estimate_column_cardinality
from tidemill.operators.ranking import sample_distinct
from tidemill.plans.patients import items
from tidemill.plans.providers import facilities, profiles, report_requests
from tidemill.sources.tables import read_table


def test_sample_distinct_is_uniform_and_ignores_order_and_duplicates(spark):
    df = spark.range(10_000)
    sample = collect_sorted_rows(sample_distinct(df, "id", 1000, seed=1))
    assert sample == collect_sorted_rows(
        sample_distinct(df.union(spark.range(100)).repartition(5), "id", 1000, seed=1)
    )
    assert sample != collect_sorted_rows(sample_distinct(df, "id", 1000, seed=2))
    assert all(
        200 <= count <= 300
        for count in Counter(value // 2500 for _, value in sample).values()
    )


def test_null_counts_with_different_column_order_across_files(spark, tmp_path):
    table = pa.table({"a": [None, None, 1], "b": [1, 2, 3]})
    (tmp_path / "wide.parquet").mkdir()
    for column_order in ("ab", "ba"):
        pq.write_table(
            table.select(list(column_order)),
            tmp_path / "wide.parquet" / f"{column_order}.parquet",
        )
    null_counts_df = profiles.export_null_columns(
        read_table(spark, str(tmp_path), "wide"), f"{tmp_path}/out"
    )
    assert_rows(null_counts_df, [("a", 4, 1)])


@pytest.mark.parametrize("leading", ["id % 2", "struct(id, 1)"], ids=["flat", "nested"])
@pytest.mark.parametrize("partitions", [[], ["day"]], ids=["whole", "partitioned"])
def test_null_counts_for_spark_written_table(spark, tmp_path, leading, partitions):
    columns = [
        f"{leading} AS first",
        "nullif(id % 5, 0) AS day",
        "nullif(id % 4, 0) AS a",
        "nullif(id, 7) AS b",
    ]
    spark.range(100, numPartitions=3).selectExpr(columns).write.partitionBy(
        partitions
    ).save(f"{tmp_path}/wide.parquet")
    null_counts_df = profiles.export_null_columns(
        read_table(spark, str(tmp_path), "wide"), f"{tmp_path}/out"
    )
    assert_rows(null_counts_df, [("a", 25, 1), ("day", 20, 2), ("b", 1, 3)])


def test_provider_column_cardinality(spark, data_dir):
    report = read_table_rows(data_dir, "provider_report")
    profile = collect_sorted_rows(profiles.provider_column_cardinality(spark, data_dir))
    assert [name for name, _, _ in profile] == sorted(report[0])
    for name, non_null_count, estimate in profile:
        values = [repr(row[name]) for row in report if row[name] is not None]
        assert non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_cardinality_estimates_ignore_duplicates(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "id % 3000 AS `a.b`", "id % 900 AS c", "CAST(NULL AS string) AS d"
    )
    estimates = collect_sorted_rows(
        estimate_column_cardinality(df).drop("filled_count")
    )
    assert estimates == collect_sorted_rows(
        estimate_column_cardinality(df.union(df).repartition(7)).drop("filled_count")
    )
    assert dict(estimates) == pytest.approx(
        {"id": 200_000, "a.b": 3000, "c": 900, "d": 0}, rel=0.05
    )


@pytest.mark.parametrize(
    ("operator", "field", "value"),
    [
        (1, 48, "true"),
        (2, 5, ["Nurse", 1]),
        (2, 5, "Nurse"),
        (3, 9, True),
        (4, 25, None),
        (5, 25, "x"),
        (3, 25, 1),
        (4, 0, "x"),
    ],
)
def test_invalid_report_filters_are_rejected(
    spark, small_data_dir, operator, field, value
):
    request = {
        "tables": [
            {
                "id": 1,
                "fields": [1],
                "filters": [{"operatorId": operator, "fieldId": field, "value": value}],
            }
        ]
    }
    with pytest.raises(report_requests.InvalidRequestError):
        report_requests.report_request_run(spark, small_data_dir, [json.dumps(request)])


def test_index_batches_include_all_documents_and_respect_size_limit(
    spark, small_data_dir, tmp_path
):
    report_df = read_table(spark, small_data_dir, "provider_report")
    documents_df = facilities.export_index_documents(
        report_df, str(tmp_path / "out"), batch_bytes=400
    )
    batches = [file.read_bytes() for file in tmp_path.glob("out/part-*")]
    assert all(len(batch) <= 400 or len(json.loads(batch)) == 1 for batch in batches)
    exported = [
        (json.dumps(document, separators=(",", ":")),)
        for batch in batches
        for document in json.loads(batch)
    ]
    assert_rows(documents_df.select("document"), exported)


def test_patient_items_load(spark, data_dir):
    records = sorted(
        read_table_rows(data_dir, "patient_records"),
        key=lambda row: (row["source_file"], row["row_no"]),
    )
    expected = {
        row["encrypted_key"]: (
            row["source_file"],
            str(row["row_no"]),
            json.loads(json.dumps(row["patients"], default=str)),
        )
        for row in records
        if row["encrypted_key"]
    }
    actual = collect_sorted_rows(items.patient_items_load(spark, data_dir))
    assert len(actual) == len(expected) and "null" not in [row[3] for row in actual]
    assert {
        key: (file, row_no, patients_json and json.loads(patients_json))
        for key, file, row_no, patients_json in actual
    } == expected


def test_load_items_is_idempotent_for_arbitrary_schema(spark, tmp_path):
    rows = [("k", i, {"a": i}, b"\xff") for i in range(11)] + [
        ("", 0, None, None),
        (None, 0, None, None),
    ]
    records_df = spark.createDataFrame(
        rows, "encrypted_key string, n int, tags map<string,int>, raw binary"
    )
    records_df.coalesce(1).write.parquet(f"{tmp_path}/in")
    store = items.ItemStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        items.load_items(
            items.read_record_files(spark, f"{tmp_path}/in"),
            store,
            f"{tmp_path}/rejects",
        )
        expected_item = {
            "encrypted_key": "k",
            "n": "10",
            "tags": '{"a":10}',
            "raw": "/w==",
        }
        assert_rows(
            store.read().select("row_no", "item"), [(11, list(expected_item.items()))]
        )
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 2


def test_item_store_preserves_per_file_schema_and_upserts_corrected_files(
    spark, tmp_path
):
    store = items.ItemStore(spark, f"{tmp_path}/store", "key")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    pq.write_table(
        pa.table({"key": ["b"], "x": ["text"], "y": [1.5]}), input_dir / "b[1]*.parquet"
    )
    for value in (2, 1):
        pq.write_table(pa.table({"key": ["a"], "x": [value]}), input_dir / "a.parquet")
        store.put(items.read_record_files(spark, str(input_dir)))
        actual = {row.item_key: row.item for row in store.read().collect()}
        assert actual == {
            "a": {"key": "a", "x": str(value)},
            "b": {"key": "b", "x": "text", "y": "1.5"},
        }
    (input_dir / "notes.txt").write_text("no table")
    with pytest.raises(ValueError, match="notes.txt is not a Parquet file"):
        items.read_record_files(spark, str(input_dir))
