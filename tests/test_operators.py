"""Tests for generic operators: correctness and skew handling when one hot key holds a third of the rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, get_final_plan, collect_sorted_rows
from tidemill.operators import changes, paging, profiling
from tidemill.operators.distribution import TILE_COLUMNS, join_lookup, assign_tiles
from tidemill.operators.filters import build_equality_filter, filter_by_keys
from tidemill.operators.numbering import add_row_numbers
from tidemill.operators.ranking import latest_per_key
from tidemill.operators.sequences import with_previous
from tidemill.session import temporary_settings
from tidemill.sources.versioned import VersionedTable


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def stored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        spark.createDataFrame(
            [(1, "a", 0), (2, "b", 5), (3, None, 0)], "id int, name string, score int"
        )
    )
    return table


def test_row_numbers_are_consecutive_and_duplicates_span_partitions(spark, skewed):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = add_row_numbers(skewed.select("key"), ["key"], "no", start=0)
    assert_rows(
        numbered_df,
        [
            (key, row_number)
            for row_number, (key,) in enumerate(
                collect_sorted_rows(skewed.select("key"))
            )
        ],
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(numbered_df.select(F.input_file_name()))
            ).values()
        )
        < 7000
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_final_plan(
        latest_per_key(skewed, ["key"], ["id"])
    )


def test_join_lookup_splits_hot_key_when_joining_aggregate(spark, skewed):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with temporary_settings(spark, skew_settings):
        joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
    assert_rows(
        joined_df.groupBy("count").agg(F.count("*")), [(10_000, 10_000), (1, 20_000)]
    )


def test_tiles_cover_each_pair_once_and_have_bounded_size(spark):
    left_df = spark.range(300).selectExpr("id AS a", "if(id < 200, 0, id) AS key")
    right_df = spark.range(300).selectExpr("id AS b", "if(id < 100, 0, id) AS key")
    left_tiled_df, right_tiled_df = assign_tiles(
        left_df, right_df, "key", "a", "b", side_rows=25
    )
    pairs_df = left_tiled_df.join(right_tiled_df, ["key", *TILE_COLUMNS])
    assert_rows(
        pairs_df.select("a", "b"),
        collect_sorted_rows(left_df.join(right_df, "key").select("a", "b")),
    )
    assert (
        max(
            Counter(collect_sorted_rows(pairs_df.select("key", *TILE_COLUMNS))).values()
        )
        < 3 * 25 * 25
    )


@pytest.mark.parametrize("stretch", [1, 10, 10_000])
def test_with_previous_matches_lag_across_time_buckets(spark, stretch):
    rng = random.Random(1)
    points = [
        (rng.choice(["a", "b", None]), time, rng.choice([1, None]))
        for time in rng.sample(range(900), 300)
    ]
    df = spark.createDataFrame(points, "key string, time int, value int")
    expected_df = df.withColumn(
        "previous",
        F.lag(F.struct("value")).over(Window.partitionBy("key").orderBy("time")),
    )
    assert_rows(
        with_previous(
            df, ["key"], ["time"], F.floor(F.col("time") / stretch), ["value"]
        ),
        collect_sorted_rows(expected_df),
    )


def test_shallow_deep_and_keyset_pagination_are_consistent(spark):
    df = spark.range(paging.SHALLOW_PAGING_MAX_ROWS + 25).repartition(4)
    assert_rows(paging.page(df, ["id"], 0, 2, first_page=0), [(1, 0), (2, 1)])
    assert_rows(paging.page(df, ["id"], 2, 2), [(3, 2), (4, 3)])
    last_page_ids = [(i,) for i in range(10_020, 10_025)]
    assert_rows(paging.page(df, ["id"], 1003, 10).select("id"), last_page_ids)
    assert_rows(
        paging.paginate(df, ["id"], 10).filter("page_no = 1003").select("id"),
        last_page_ids,
    )
    assert_rows(paging.get_page_after(df, "id", 10_019, 10), last_page_ids)
    with pytest.raises(ValueError):
        paging.page(df, ["id"], 0, 10)


def test_profiling_handles_special_column_names_and_wide_tables(spark):
    df = spark.createDataFrame(
        [(None, math.nan, ""), (None, None, "null")],
        "`a.b` int, `c``` double, d string",
    )
    assert_rows(profiling.null_columns(df), [("a.b", 2, 1), ("c`", 1, 2)])
    assert_rows(
        df.select(profiling.count_missing_values(df, nan_is_missing=True)), [(2,), (2,)]
    )
    wide_df = spark.range(2).selectExpr(*[f"nullif(id, 0) AS c{i}" for i in range(600)])
    assert_rows(profiling.null_histogram(wide_df), [(0, 1, 600), (600, 1, 600)])


def test_equality_filter_ignores_none_but_not_zero(stored):
    assert_rows(
        stored.read().filter(build_equality_filter(name=None, score=0)).select("id"),
        [(1,), (3,)],
    )


@pytest.mark.parametrize("listed_keys", [1, 10])
def test_filter_by_keys_pushes_down_small_key_sets_and_joins_large_ones(
    spark, stored, listed_keys
):
    keys_df = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "any string")
    filtered_df = filter_by_keys(stored.read(), "name", keys_df, listed_keys)
    assert_rows(filtered_df, [(1, "a", 0)])
    assert ("PushedFilters: [In(name" in get_final_plan(filtered_df)) == (
        listed_keys == 10
    )


def test_upsert_replaces_whole_rows_and_inserts_new_keys(spark, stored):
    changes.upsert_by_key(
        stored,
        spark.createDataFrame([(1, None, 7), (9, "x", 9)], stored.read().schema),
        ["id"],
    )
    assert_rows(stored.read(), [(1, None, 7), (2, "b", 5), (3, None, 0), (9, "x", 9)])


@pytest.mark.parametrize("change", [changes.upsert_by_key, changes.update_by_key])
def test_upsert_and_update_reject_duplicate_keys(stored, change):
    with pytest.raises(ValueError, match="each key once"):
        change(stored, stored.read(), ["score"])
    assert stored.read().count() == 3


def test_delete_keeps_rows_where_condition_is_null(stored):
    condition = build_equality_filter(name="a", score=0)
    assert [changes.delete_where(stored, condition) for _ in range(2)] == [1, 0]
    assert_rows(stored.read(), [(2, "b", 5), (3, None, 0)])


def test_update_sets_nulls_and_ignores_unmatched_keys(spark, stored):
    before_df = stored.read()
    updates_df = spark.createDataFrame(
        [(1, None), (9, "x"), (None, "y")], "id int, name string"
    )
    assert changes.update_by_key(stored, updates_df, ["id"]) == 1
    assert_rows(
        changes.diff_tables(before_df, stored.read()),
        [(1, "a", 0, "removed", 1), (1, None, 0, "added", 1)],
    )


def test_diff_tables_counts_duplicate_rows(spark):
    before_df, after_df = (
        spark.createDataFrame([(value,) for value in values], "v int")
        for values in ([1, None], [None] * 3)
    )
    assert_rows(
        changes.diff_tables(before_df, after_df),
        [(1, "removed", 1), (None, "added", 2)],
    )
