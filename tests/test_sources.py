"""Tests for readers and writers, using randomly generated edge-case strings."""

import csv
import io
import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, collect_sorted_rows, save_tables
from tidemill import workspace
from tidemill.operators.ranking import latest_per_key
from tidemill.sources import exports, filesystem
from tidemill.sources.files import read_folder
from tidemill.sources.kafka import to_deliveries
from tidemill.sources.objects import list_objects
from tidemill.sources.tables import run_sql
from tidemill.sources.versioned import KeyedTable, VersionedTable

EDGE_CASE_FRAGMENTS = [
    "a",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "é",
    "null",
    "\t",
    "\x00",
    "'",
    "\ufeff",
    "😀",
]


@pytest.fixture
def awkward_table(spark):
    rng = random.Random(1)

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))
        )

    numbers = [0.1, 1e-300, math.nan, math.inf, -math.inf, None]
    rows = [
        (
            random_text(),
            random_text(),
            rng.choice(numbers),
            date(2025, 3, 4),
            at(0.000001),
            True,
        )
        for _ in range(3000)
    ]
    rows += [(None,) * 6, ("x" * 100_000, "", None, None, None, False)]
    return spark.createDataFrame(
        rows,
        "a string, b string, number double, day date, time timestamp, flag boolean",
    )


def test_csv_round_trips_and_overwrites_previous_export(spark, tmp_path, awkward_table):
    for df in (awkward_table.select("a"), awkward_table):
        exports.write_csv(df, f"{tmp_path}/out")
        assert_rows(
            exports.read_csv(spark, f"{tmp_path}/out", df.schema),
            collect_sorted_rows(df),
        )


def test_json_round_trips_and_preserves_all_keys(spark, tmp_path, awkward_table):
    exports.write_json(awkward_table, f"{tmp_path}/out")
    assert_rows(
        exports.read_json(spark, f"{tmp_path}/out", awkward_table.schema),
        collect_sorted_rows(awkward_table),
    )
    lines = [
        line
        for file in tmp_path.glob("out/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert all(
        list(json.loads(line, parse_constant=pytest.fail)) == awkward_table.columns
        for line in lines
    )


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unmanaged_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.write_parquet(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_folder_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "in put" / "sub").mkdir(parents=True)
    (tmp_path / "in put" / "top.txt").write_bytes(b"1")
    (tmp_path / "in put" / "sub" / "a b%20.txt").write_bytes(b"22")
    files_df = read_folder(spark, f"{tmp_path}/in put").select(
        "file_path", "file_size", "file_bytes"
    )
    assert_rows(files_df, [("top.txt", 1, b"1"), ("sub/a b%20.txt", 2, b"22")])
    assert_rows(
        read_folder(spark, f"{tmp_path}/in put", "sub/").select("file_path"),
        [("sub/a b%20.txt",)],
    )


@pytest.mark.parametrize("folders_per_task", [0, 16])
def test_listing_includes_hidden_and_empty_entries(spark, tmp_path, folders_per_task):
    (tmp_path / "a" / "_b" / "empty").mkdir(parents=True)
    for name, content in {"a/_b/.c": b"1", "a/zero.csv": b"", "ab é.gz": b"22"}.items():
        (tmp_path / name).write_bytes(content)
    entries_under_a = [
        ("a/", True, 0),
        ("a/_b/", True, 0),
        ("a/_b/empty/", True, 0),
        ("a/_b/.c", False, 1),
        ("a/zero.csv", False, 0),
    ]
    for prefix, expected in {
        "": [*entries_under_a, ("ab é.gz", False, 2)],
        "a/": entries_under_a,
        "a/z": entries_under_a[-1:],
        "no/x": [],
    }.items():
        assert_rows(
            list_objects(spark, str(tmp_path), prefix, folders_per_task).drop(
                "modified_at"
            ),
            expected,
        )
    files_df = read_folder(spark, str(tmp_path), folder_markers=True).select(
        "file_path", "file_bytes"
    )
    assert_rows(
        files_df,
        [
            ("a/_b/.c", b"1"),
            ("a/_b/empty/", b""),
            ("a/zero.csv", b""),
            ("ab é.gz", b"22"),
        ],
    )


def test_sql_parameters_are_bound_as_literals(spark, tmp_path):
    # The second name simulates a SQL injection attempt.
    names_df = spark.createDataFrame([("plain",), ("' OR '1'='1",)], "name string")
    result_df = run_sql(
        spark,
        save_tables(tmp_path, names=names_df),
        "SELECT * FROM Names WHERE name = :n",
        {"n": "' OR '1'='1"},
    )
    assert_rows(result_df, [("' OR '1'='1",)])


def test_run_sql_accepts_catalog_schema_as_data_dir(spark):
    spark.sql("CREATE SCHEMA depot")
    spark.range(3).write.saveAsTable("depot.crates")
    assert_rows(
        run_sql(spark, "catalog:spark_catalog.depot", "SELECT max(id) FROM crates"),
        [(2,)],
    )


def test_converts_kafka_records_to_deliveries(spark):
    schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        headers array<struct<key: string, value: binary>>
    """
    records = [
        (
            b"kern.info",
            b"up\xff",
            "logs",
            0,
            0,
            at(1),
            [("trace", b"9"), ("message_id", b"42")],
        ),
        (None, None, "logs", 0, 5, at(2), None),
        (None, b"", "logs", 1, 5, at(3), []),
    ]
    expected = [
        (42, at(1), "logs", "kern.info", "up\ufffd"),
        (-6, at(2), "logs", "", None),
        (-6 - 2**48, at(3), "logs", "", ""),
    ]
    assert_rows(to_deliveries(spark.createDataFrame(records, schema)), expected)


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    assert not table.exists()
    table.replace(spark.range(3))
    original_df = table.read()
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(original_df.selectExpr("6 div id AS id"))
    assert_rows(table.read(), [(0,), (1,), (2,)])
    table.replace(original_df.filter("id = 1"))
    assert_rows(VersionedTable(spark, f"{tmp_path}/table").read(), [(1,)])
    assert original_df.count() == 3


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: latest_per_key(df, ["id"], ["version"]),
        max_pending=2,
    )
    for version in range(5):
        table.upsert(
            spark.range(version, version + 2).withColumn("version", F.lit(version))
        )
        assert_rows(
            table.read(), [(key, min(key, version)) for key in range(version + 2)]
        )
        assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize(("size", "full_versions"), [(10, 2), (100_000, 1)])
def test_small_upserts_do_not_rewrite_large_keyed_table(
    spark, tmp_path, size, full_versions
):
    table = KeyedTable(spark, str(tmp_path), lambda df: df.distinct())
    for batch_df in (spark.range(size), *[spark.range(-1, 1, numPartitions=1)] * 9):
        table.upsert(batch_df)
    assert table.read().count() == size + 1
    assert len(list(tmp_path.glob("*-full"))) == full_versions


def test_keyed_table_deletes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = KeyedTable(spark, str(tmp_path), lambda df: df.distinct(), max_pending=0)
    for size in range(1, 5):
        table.upsert(spark.range(size))
    assert table.read().count() == 4
    assert sorted(int(folder.name.split("-")[0]) for folder in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert table.superseded_folders() == [
        f"file:{folder}" for folder in sorted(tmp_path.iterdir())[:2]
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(2), "outer")
    with workspace.scratch_scope(spark):
        inner_file = workspace.materialize(spark.range(2), "inner").inputFiles()[0]
    assert outer_df.count() == 2 and not filesystem.exists(spark, inner_file)
