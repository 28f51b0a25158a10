"""Tests for streaming jobs, covering restarts, replayed batches, redeliveries and late data."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows, at, get_final_plan, create_messages_df
from tidemill.plans.patients.items import ItemStore
from tidemill.plans.stores.writes import WRITE_SCHEMA
from tidemill.plans.transit.positions import POSITION_SCHEMA, read_position_reports
from tidemill.sources.messages import MESSAGE_SCHEMA
from tidemill.streaming import counters, file_lists, hosts, messaging, tasks, transit
from tidemill.streaming.runner import (
    for_each_batch_job,
    run_available_now,
    read_parquet_stream,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to the input directory, then restart the job from its checkpoint and process all available data."""

    def append_and_run(make_job, df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        run_available_now(
            make_job(read_parquet_stream(spark, f"{tmp_path}/inbox", df.schema)),
            f"{tmp_path}/checkpoint",
        )

    return append_and_run


@pytest.fixture
def feed_until_crash(feed, monkeypatch):
    """Like `feed`, but fail the job right after the nth call to a write function, before the batch is committed."""

    def run_with_failure(make_job, df, target, write_name, fail_on_call=1):
        original_write = getattr(target, write_name)
        calls = []

        def write_then_fail(*args):
            calls.append(original_write(*args))
            if len(calls) == fail_on_call:
                raise ConnectionError("A stop made up for the test.")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up for the test"
        ):
            patch.setattr(target, write_name, write_then_fail)
            feed(make_job, df)

    return run_with_failure


def create_positions_df(spark, *reports: tuple):
    rows = [
        (
            latitude,
            1.0,
            at(second),
            vehicle_id,
            float(metres),
            0,
            None,
            None,
            "trip",
            None,
            None,
        )
        for vehicle_id, second, metres, latitude in reports
    ]
    return spark.createDataFrame(rows, POSITION_SCHEMA)


def test_stateful_stream_batches_use_adaptive_query_execution(spark, feed):
    plans = []

    def make_job(stream_df):
        return for_each_batch_job(
            stream_df.distinct(),
            lambda batch_df, _: plans.append(
                get_final_plan(batch_df.join(batch_df, "id"))
            ),
        )

    feed(make_job, spark.range(3))
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]


def test_position_loader_appends_once_and_preserves_duplicates(spark, tmp_path, feed):
    def make_job(stream_df):
        return transit.position_loader(stream_df, f"{tmp_path}/reports")

    feed(
        make_job,
        create_positions_df(
            spark, (1, 90_000, 0, 5.0), (1, 90_000, 0, 5.0), (2, 0, 0, 91.0)
        ),
    )
    feed(make_job, create_positions_df(spark, (3, 0, 0, 0.0)))
    expected = [(1, "2025-03-04 01:00:00")] * 2 + [(3, "2025-03-03 00:00:00")]
    assert_rows(
        read_position_reports(spark, f"{tmp_path}/reports").select(
            "vehicle_id", "report_hour"
        ),
        expected,
    )


def test_late_reports_add_and_retract_speeding_records(
    spark, tmp_path, feed, feed_until_crash
):
    table = transit.open_speeding_table(spark, f"{tmp_path}/excesses")

    def make_job(stream_df):
        return transit.speed_monitor(stream_df, table)

    initial_df = create_positions_df(
        spark,
        (1, 200, 100, 1.0),
        (1, 210, 300, 1.0),
        (2, 10, 900, 1.0),
        (3, 90_000, 0, 1.0),
    )
    feed_until_crash(make_job, initial_df, table, "upsert")
    assert_rows(table.read().drop("reports"), [(1, "trip", at(0), 20.0)])
    feed(make_job, create_positions_df(spark, (4, 0, 0, 1.0)))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/excesses/*").select("vehicle_id").distinct(),
        [(1,)],
    )
    feed(
        make_job,
        create_positions_df(
            spark, (1, 0, 0, 1.0), (2, 0, 0, 1.0), (2, 0, 500, 1.0), (2, 300, 9000, 1.0)
        ),
    )
    assert_rows(table.read().drop("reports"), [(2, "trip", at(0), 40.0)])


def test_watermark_closes_old_speed_windows(spark, tmp_path, feed):
    table = transit.open_speeding_table(spark, f"{tmp_path}/excesses")

    def make_job(stream_df):
        return transit.speed_monitor(stream_df, table, lateness="1 hour")

    feed(
        make_job,
        create_positions_df(
            spark, (1, 200, 100, 1.0), (1, 210, 300, 1.0), (3, 90_000, 0, 1.0)
        ),
    )
    feed(make_job, create_positions_df(spark, (1, 0, 0, 1.0)))
    assert_rows(table.read().drop("reports"), [(1, "trip", at(0), 20.0)])


def test_caller_provided_session_uses_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    transit.read_position_stream(session, str(tmp_path))
    assert session.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )


def test_late_pending_event_does_not_revert_task_status(spark, tmp_path, feed):
    table = tasks.open_status_table(spark, f"{tmp_path}/statuses")

    def make_job(stream_df):
        return tasks.build_status_writer(stream_df, table)

    events = [
        {"uuid": "a", "status": status, "type": "x"}
        for status in ("Running", "Failed", "Pending", "done")
    ]
    feed(make_job, create_messages_df(spark, "task_events", events[1:2], first_id=2))
    feed(
        make_job,
        create_messages_df(
            spark, "task_events", [*events, {"uuid": "b", "status": "Pending"}]
        ),
    )
    assert_rows(
        tasks.get_current_statuses(table),
        [("a", "x", "Failed", at(3), at(2)), ("b", None, "Pending", at(5), None)],
    )


def test_file_list_load_continues_after_missing_file(
    spark, tmp_path, feed, feed_until_crash
):
    rows = [
        ("a", 9, "k"),
        ("a", 10, "k"),
        ("a", 11, ""),
        ("b", 1, None),
        ("unlisted", 1, "j"),
    ]
    records_df = spark.createDataFrame(
        rows, "source_file string, row_no int, encrypted_key string"
    )
    store = ItemStore(spark, f"{tmp_path}/items")

    def make_job(stream_df):
        return file_lists.build_file_list_writer(
            stream_df,
            partial(file_lists.read_archived_files, records_df),
            "in",
            store,
            f"{tmp_path}/log",
        )

    messages_df = create_messages_df(
        spark, "file_lists", ["s3://in/a,,s3://other/a,s3://in/b", None, "s3://in/a"]
    )
    feed_until_crash(make_job, messages_df.filter("message_id = 1"), store, "put")
    feed(make_job, messages_df)
    expected = [
        (1, 1, "loaded", 0),
        (1, 2, "missing", 0),
        (1, 3, "malformed", 0),
        (1, 4, "loaded", 2),
        (3, 1, "loaded", 2),
    ]
    assert_rows(
        file_lists.read_load_log(spark, f"{tmp_path}/log").drop("bucket", "file_path"),
        expected,
    )
    assert_rows(
        store.read().select("source_file", "row_no", "item_key"), [("a", 10, "k")]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/log/rejects")
        .select("source_file", "row_no")
        .distinct(),
        [("a", 11), ("b", 1)],
    )


def test_publications_are_stored_or_rejected_exactly_once(
    spark, tmp_path, feed, feed_until_crash
):
    def make_job(stream_df):
        return messaging.build_publication_writer(
            stream_df, f"{tmp_path}/documents", f"{tmp_path}/rejects"
        )

    valid_body = json.dumps({"user_id": None, "description": "d", "extra": 1})
    messages_df = create_messages_df(
        spark, "publications", [valid_body, {"user_id": "u"}, "[]", valid_body]
    )
    feed_until_crash(
        make_job, messages_df.filter("message_id < 3"), messaging, "write_batch"
    )
    feed(make_job, messages_df)
    stored_df, rejected_df = (
        messaging.read_publications(spark, f"{tmp_path}/{name}")
        for name in ("documents", "rejects")
    )
    assert_rows(
        stored_df,
        [(message_id, "stored", None, "d", valid_body) for message_id in (1, 4)],
    )
    assert_rows(
        rejected_df.drop("document"),
        [(2, "missing_field", None, None), (3, "malformed", None, None)],
    )


@pytest.mark.parametrize("redelivery_window", [None, "1 day"])
def test_fan_out_recovers_from_crash_between_subscribers(
    spark, tmp_path, feed, feed_until_crash, redelivery_window
):
    output_paths = [f"{tmp_path}/first", f"{tmp_path}/second"]

    def make_job(stream_df):
        return messaging.build_fan_out_writer(
            stream_df, output_paths, redelivery_window
        )

    feed_until_crash(
        make_job,
        create_messages_df(spark, "news", ["a", None]),
        messaging,
        "write_batch",
    )
    assert [
        messaging.read_subscription(spark, path).count() for path in output_paths
    ] == [2, 0]
    feed(make_job, create_messages_df(spark, "news", ["a", None, "c"]))
    for path in output_paths:
        assert_rows(
            messaging.read_subscription(spark, path),
            [(1, at(1), "a"), (2, at(2), None), (3, at(3), "c")],
        )


def test_message_is_routed_once_when_multiple_bindings_match(spark, tmp_path, feed):
    def make_job(stream_df):
        return messaging.build_topic_routing_writer(
            stream_df, {"both": ["a.*", "*.b"], "none": []}, f"{tmp_path}/queues"
        )

    rows = [
        (i, at(i), "logs", routing_key, None)
        for i, routing_key in enumerate(["a.b", "a", "c.b"])
    ]
    feed(make_job, spark.createDataFrame(rows[:2], MESSAGE_SCHEMA))
    feed(make_job, spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert_rows(
        messaging.read_queues(spark, f"{tmp_path}/queues"),
        [("both", 0, "a.b", None), ("both", 2, "c.b", None)],
    )


@pytest.mark.parametrize("redelivery_window", [None, "1 day"])
def test_hit_counter_applies_each_increment_exactly_once(
    spark, tmp_path, feed, feed_until_crash, redelivery_window
):
    table = counters.open_hit_table(spark, f"{tmp_path}/hits")

    def make_job(stream_df):
        return counters.build_hit_count_writer(stream_df, table, redelivery_window)

    writes = [
        ("incr", "a"),
        ("incr", "a"),
        ("decr", "a"),
        ("incr", None),
        ("incr", "a"),
        ("incr", "b"),
    ]
    rows = [
        (i, at(-i), "counters", op, key, None, None, None, None)
        for i, (op, key) in enumerate(writes)
    ]
    feed_until_crash(
        make_job, spark.createDataFrame(rows[:3] * 2, WRITE_SCHEMA), table, "upsert"
    )
    assert_rows(table.read(), [("a", 2, at(0))])
    feed(make_job, spark.createDataFrame(rows, WRITE_SCHEMA))
    assert_rows(table.read(), [("a", 3, at(0)), ("b", 1, at(-5))])


def test_redelivery_does_not_restore_expired_snapshot(spark, tmp_path, feed):
    table = hosts.open_recent_snapshot_table(spark, f"{tmp_path}/recent")

    def make_job(stream_df):
        return hosts.build_snapshot_writer(stream_df, table)

    rows = [(1, "a", at(0)), (2, "b", at(0)), (3, "a", at(0.5)), (4, "a", at(3600.5))]
    for batch_rows in (rows[:2], rows[2:], rows):
        feed(
            make_job,
            spark.createDataFrame(
                batch_rows, "snapshot_id bigint, host_uuid string, taken_at timestamp"
            ),
        )
    assert_rows(table.read(), rows[1:])
