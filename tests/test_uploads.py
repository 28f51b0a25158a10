"""Tests for ID lists, manifests and trip exports."""

import csv
import io
import re
from collections import defaultdict
from statistics import fmean

from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    create_files_df,
    read_file_rows,
    collect_sorted_rows,
)
from tidemill.plans.transit import bicycle_trips
from tidemill.plans.uploads import id_lists
from tidemill.session import temporary_settings
from tidemill.sources.files import read_visible_lines
from tidemill.sources.objects import object_content

UUID = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
SAMPLE_UUID = "00000000-0000-4000-8000-00000000abcd"


def test_id_list_check(spark, data_dir):
    expected = []
    for file in read_file_rows(data_dir, "groups/"):
        fields = next(
            csv.reader(io.StringIO(file["file_bytes"].decode(), newline="")), []
        )
        match_status = "match" if fields and UUID.fullmatch(fields[0]) else "no_match"
        status = {0: "empty", 1: match_status}.get(len(fields), "several_columns")
        expected.append((file["file_path"], status, fields[0] if fields else None))
    assert_rows(id_lists.id_list_check(spark, data_dir), expected)


def test_id_list_bad_lines(spark, data_dir):
    expected = [
        (file["file_path"], line_no, line.decode(), bool(UUID.match(line.decode())))
        for file in read_file_rows(data_dir, "groups/")
        for line_no, line in enumerate(file["file_bytes"].splitlines(), start=1)
        if not UUID.fullmatch(line.decode())
    ]
    assert_rows(id_lists.id_list_bad_lines(spark, data_dir), expected)


def test_validate_first_records_handles_csv_edge_cases(spark):
    contents = {
        "blank": f"\r\n{SAMPLE_UUID}",
        "quoted": f'"{SAMPLE_UUID}"',
        "empty field": '""\n',
        "comma": '"a,\nb"',
        "two": ",x",
    }
    expected = [
        ("blank", "empty", None),
        ("quoted", "match", SAMPLE_UUID),
        ("empty field", "no_match", ""),
        ("comma", "no_match", "a,\nb"),
        ("two", "several_columns", ""),
    ]
    assert_rows(
        id_lists.validate_first_records(create_files_df(spark, contents)), expected
    )


def test_find_invalid_lines_reports_empty_lines_and_invalid_utf8(spark):
    # The last file intentionally contains invalid UTF-8.
    files_df = create_files_df(
        spark,
        {
            "none": "",
            "one": "\n",
            "mixed": f"{SAMPLE_UUID}\r\n\n{SAMPLE_UUID}\r",
            "bytes": b"a\xff",
        },
    )
    expected = [
        ("one", 1, "", False),
        ("mixed", 2, "", False),
        ("mixed", 3, SAMPLE_UUID + "\r", True),
        ("bytes", 1, "a�", False),
    ]
    assert_rows(id_lists.find_invalid_lines(files_df), expected)


def test_trip_popular_routes(spark, data_dir):
    trips_by_route = defaultdict(list)
    for file in read_file_rows(data_dir, "analytics/", ".csv"):
        for trip in csv.DictReader(
            io.StringIO(file["file_bytes"].decode(), newline="")
        ):
            route = trip["start_station_name"], trip["end_station_name"]
            trips_by_route[route].append((file["file_path"], trip["tripduration"]))
    expected = []
    ranked_routes = sorted(
        filter(all, trips_by_route),
        key=lambda route: (-len(trips_by_route[route]), route),
    )
    for rank, route in enumerate(ranked_routes[:10], start=1):
        paths, durations = zip(*trips_by_route[route])
        seconds = [
            int(duration)
            for duration in durations
            if re.fullmatch("-?[0-9]+", duration)
        ]
        expected.append(
            (
                rank,
                *route,
                len(paths),
                len(set(paths)),
                fmean(seconds) if seconds else None,
            )
        )
    assert_rows(bicycle_trips.trip_popular_routes(spark, data_dir), expected)


def test_trip_columns_are_resolved_from_each_file_header(spark):
    contents = {
        "a.csv": "end_station_name,start_station_name,tripduration\nB,A,10\nB,A, 20\nB,A,1.5\nB,,5\n",
        "b.csv": "start_station_name,end_station_name\nA,B\nB,A",
        "c.txt": "start_station_name,end_station_name\nA,B",
    }
    routes_df = bicycle_trips.find_popular_routes(
        bicycle_trips.read_trips(create_files_df(spark, contents)), 10
    )
    assert_rows(routes_df, [(1, "A", "B", 4, 2, 10.0), (2, "B", "A", 1, 1, None)])


def test_partitioned_read_of_large_trip_exports_matches_whole_file_read(
    spark, tmp_path, monkeypatch
):
    header = "end_station_name,start_station_name,tripduration\r\n"
    large_csv = (
        "\n"
        + header
        + "".join(f'"B, ""{i % 7}""",5" A,{i}\r\n' for i in range(4000))
        + header
    )
    contents = {
        "2025/large + 100%.csv": large_csv,
        "_hidden.csv": header + "B,A,1",
        "empty.csv": "",
        "other.txt": large_csv,
    }
    contents["broken.csv"] = (
        'start_station_name,end_station_name\n"two\nlines",B\nA,"never closed\nA,B'
    )
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())

    def read_small_files_only(spark, root, path):
        return object_content(
            spark,
            root,
            F.when(path.contains("large"), "must not be read whole").otherwise(path),
        )

    for module in ("files", "delimited"):
        monkeypatch.setattr(
            f"tidemill.sources.{module}.object_content", read_small_files_only
        )
    expected = collect_sorted_rows(
        bicycle_trips.read_trips(create_files_df(spark, contents))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = read_visible_lines(spark, f"{tmp_path}/2025", ".csv")
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 8
        assert_rows(bicycle_trips.read_trip_folder(spark, str(tmp_path)), expected)
    assert len(expected) == 4004
