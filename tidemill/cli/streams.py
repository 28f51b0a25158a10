"""Streaming commands that read from `inbox`: a folder or, for broker messages, also `kafka://HOST:PORT`.

Each command stores its tables and checkpoint under `home`. It processes all available data and stops,
or keeps running with `--every` as the trigger interval. Rerun it to resume from the checkpoint.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemill.cli.arguments import write_or_show
from tidemill.plans.hosts.snapshots import SNAPSHOT_SCHEMA
from tidemill.plans.messages.routing import LOG_BINDINGS
from tidemill.plans.patients.items import ItemStore, read_listed_files
from tidemill.plans.stores.writes import WRITE_SCHEMA
from tidemill.plans.terminology.tasks import open_task_table
from tidemill.plans.terminology.vocabularies import VocabularyTable
from tidemill.plans.transit.statistics import SPEED_LIMIT_MPS
from tidemill.sources.delimited import TextLayout
from tidemill.sources.files import read_folder, read_folder_stream
from tidemill.sources.kafka import read_topic_stream
from tidemill.sources.messages import MESSAGE_SCHEMA, filter_by_exchange
from tidemill.streaming import (
    concepts,
    counters,
    file_lists,
    hosts,
    messaging,
    tasks,
    transit,
)
from tidemill.streaming.runner import run_concurrently, start, read_parquet_stream

_KAFKA_PREFIX = "kafka://"

# Readers for the keyed tables these commands maintain, by folder name.
_KEYED_TABLES = {
    "concepts": lambda spark, path: concepts.open_concept_table(spark, path).read(),
    "statuses": lambda spark, path: tasks.get_current_statuses(
        tasks.open_status_table(spark, path)
    ),
    "hits": lambda spark, path: counters.open_hit_table(spark, path).read(),
    "items": lambda spark, path: ItemStore(spark, path).read(),
    "excesses": lambda spark, path: transit.open_speeding_table(spark, path).read(),
    "recent": lambda spark, path: hosts.open_recent_snapshot_table(spark, path).read(),
}


def _run_stream(writer: DataStreamWriter, home: str, every: str | None) -> None:
    start(writer, f"{home}/checkpoint", every).awaitTermination()


def _read_delivery_stream(spark: SparkSession, inbox: str, exchange: str) -> DataFrame:
    if inbox.startswith(_KAFKA_PREFIX):
        return read_topic_stream(spark, inbox.removeprefix(_KAFKA_PREFIX), exchange)
    return filter_by_exchange(
        read_parquet_stream(spark, inbox, MESSAGE_SCHEMA), exchange
    )


def _run_position_stream(
    spark: SparkSession,
    make_job: Callable[[DataFrame], DataStreamWriter],
    inbox: str,
    home: str,
    quoted_line_breaks: bool,
    rejects: str | None,
    every: str | None,
) -> None:
    layout = TextLayout(quoted_line_breaks=quoted_line_breaks)
    if rejects:
        valid_df, corrupt_df = transit.read_position_stream_with_rejects(
            spark, inbox, layout
        )
        rejects_writer = corrupt_df.writeStream.format("parquet").option(
            "path", rejects
        )
        run_concurrently(
            {
                f"{home}/checkpoint": make_job(valid_df),
                f"{home}/rejects-checkpoint": rejects_writer,
            },
            every,
        )
    else:
        _run_stream(
            make_job(transit.read_position_stream(spark, inbox, layout)), home, every
        )


def _read_optional_table(spark: SparkSession, folder: str | None) -> DataFrame | None:
    return spark.read.parquet(folder) if folder else None


def stream_positions(
    spark: SparkSession,
    inbox: str,
    home: str,
    quoted_line_breaks: bool = False,
    rejects: str | None = None,
    every: str | None = None,
) -> None:
    """Append valid reports from incoming position files to HOME/reports, and corrupt records to REJECTS."""
    build_writer = partial(transit.position_loader, target=f"{home}/reports")
    _run_position_stream(
        spark, build_writer, inbox, home, quoted_line_breaks, rejects, every
    )


def stream_speeds(
    spark: SparkSession,
    inbox: str,
    home: str,
    limit: float = SPEED_LIMIT_MPS,
    lateness: str | None = None,
    quoted_line_breaks: bool = False,
    rejects: str | None = None,
    every: str | None = None,
) -> None:
    """Write speeding events from incoming position files to HOME/excesses, and corrupt records to REJECTS."""
    speeding_table = transit.open_speeding_table(spark, f"{home}/excesses")
    build_writer = partial(
        transit.speed_monitor,
        excesses=speeding_table,
        limit_mps=limit,
        lateness=lateness,
    )
    _run_position_stream(
        spark, build_writer, inbox, home, quoted_line_breaks, rejects, every
    )


def stream_concepts(
    spark: SparkSession,
    inbox: str,
    home: str,
    initial: str | None = None,
    initial_vocabularies: str | None = None,
    every: str | None = None,
) -> None:
    """Merge incoming concept files into HOME/concepts, HOME/domains and HOME/vocabularies.

    The tables are seeded from the initial Parquet tables, if given.
    """
    concept_table = concepts.open_concept_table(
        spark, f"{home}/concepts", _read_optional_table(spark, initial)
    )
    vocabulary_table = VocabularyTable(
        spark, f"{home}/vocabularies", _read_optional_table(spark, initial_vocabularies)
    )
    dimensions = concepts.Dimensions(f"{home}/domains", vocabulary_table)
    if initial:
        dimensions.register_domains(spark.read.parquet(initial))
    _run_stream(
        concepts.build_concept_writer(
            read_folder_stream(spark, inbox),
            concept_table,
            f"{home}/rejects",
            dimensions,
        ),
        home,
        every,
    )


def stream_tasks(
    spark: SparkSession,
    inbox: str,
    home: str,
    uploads: str,
    task_table: str | None = None,
    initial: str | None = None,
    every: str | None = None,
) -> None:
    """Load the uploaded vocabulary file for each task message into HOME/vocabularies, and update the task's row.

    Concept tasks are skipped.
    """
    vocabulary_table = VocabularyTable(
        spark, f"{home}/vocabularies", _read_optional_table(spark, initial)
    )
    read_files = partial(read_folder, spark, uploads, "vocabularies/")
    deliveries_df = _read_delivery_stream(spark, inbox, "tasks").filter(
        "routing_key != 'concepts'"
    )
    task_registry = open_task_table(spark, task_table) if task_table else None
    _run_stream(
        tasks.build_task_writer(
            deliveries_df, read_files, vocabulary_table, home, task_registry
        ),
        home,
        every,
    )


def show_tasks(spark: SparkSession, task_table: str, output: str | None = None) -> None:
    """Show or export the submitted tasks with their current status."""
    write_or_show(open_task_table(spark, task_table).read(), output)


def stream_statuses(
    spark: SparkSession, inbox: str, home: str, every: str | None = None
) -> None:
    """Track the status of every load task in HOME/statuses."""
    status_table = tasks.open_status_table(spark, f"{home}/statuses")
    _run_stream(
        tasks.build_status_writer(
            _read_delivery_stream(spark, inbox, "task_events"), status_table
        ),
        home,
        every,
    )


def stream_file_lists(
    spark: SparkSession,
    inbox: str,
    home: str,
    bucket: str,
    bucket_root: str,
    every: str | None = None,
) -> None:
    """Load the Parquet files listed in incoming messages into HOME/items, reading the bucket from `bucket_root`."""
    store = ItemStore(spark, f"{home}/items")
    read_files = partial(read_listed_files, bucket_root)
    deliveries_df = _read_delivery_stream(spark, inbox, "file_lists")
    _run_stream(
        file_lists.build_file_list_writer(
            deliveries_df, read_files, bucket, store, home
        ),
        home,
        every,
    )


def stream_publications(
    spark: SparkSession,
    inbox: str,
    home: str,
    redelivery_window: str | None = None,
    every: str | None = None,
) -> None:
    """Store publication messages in HOME/documents, and incomplete ones in HOME/rejects."""
    deliveries_df = _read_delivery_stream(spark, inbox, "publications")
    _run_stream(
        messaging.build_publication_writer(
            deliveries_df, f"{home}/documents", f"{home}/rejects", redelivery_window
        ),
        home,
        every,
    )


def stream_fan_out(
    spark: SparkSession,
    inbox: str,
    home: str,
    exchange: str,
    subscribers: str,
    redelivery_window: str | None = None,
    every: str | None = None,
) -> None:
    """Fan out an exchange's messages to HOME/subscribers/NAME for each of the comma-separated subscribers."""
    output_paths = [f"{home}/subscribers/{name}" for name in subscribers.split(",")]
    _run_stream(
        messaging.build_fan_out_writer(
            _read_delivery_stream(spark, inbox, exchange),
            output_paths,
            redelivery_window,
        ),
        home,
        every,
    )


def stream_topics(
    spark: SparkSession,
    inbox: str,
    home: str,
    bindings: str | None = None,
    redelivery_window: str | None = None,
    every: str | None = None,
) -> None:
    """Route log messages to HOME/queues. `bindings` is a JSON object mapping queue names to lists of patterns."""
    deliveries_df = _read_delivery_stream(spark, inbox, "logs")
    queue_bindings = json.loads(bindings) if bindings else LOG_BINDINGS
    _run_stream(
        messaging.build_topic_routing_writer(
            deliveries_df, queue_bindings, f"{home}/queues", redelivery_window
        ),
        home,
        every,
    )


def stream_hits(
    spark: SparkSession,
    inbox: str,
    home: str,
    redelivery_window: str | None = None,
    every: str | None = None,
) -> None:
    """Maintain a running count of incoming increments per key in HOME/hits."""
    hit_table = counters.open_hit_table(spark, f"{home}/hits")
    _run_stream(
        counters.build_hit_count_writer(
            read_parquet_stream(spark, inbox, WRITE_SCHEMA),
            hit_table,
            redelivery_window,
        ),
        home,
        every,
    )


def stream_snapshots(
    spark: SparkSession,
    inbox: str,
    home: str,
    expiry_seconds: int = hosts.EXPIRY_SECONDS,
    every: str | None = None,
) -> None:
    """Maintain each host's recent snapshots in HOME/recent."""
    snapshot_table = hosts.open_recent_snapshot_table(
        spark, f"{home}/recent", expiry_seconds
    )
    _run_stream(
        hosts.build_snapshot_writer(
            read_parquet_stream(spark, inbox, SNAPSHOT_SCHEMA), snapshot_table
        ),
        home,
        every,
    )


def show_state(
    spark: SparkSession,
    home: str,
    name: str,
    output: str | None = None,
    output_format: str = "parquet",
) -> None:
    """Show or export a state table under HOME: concepts, statuses, hits, items, excesses or recent."""
    if name not in _KEYED_TABLES:
        raise SystemExit(f"The name is one of {', '.join(_KEYED_TABLES)}.")
    write_or_show(_KEYED_TABLES[name](spark, f"{home}/{name}"), output, output_format)


COMMANDS = (
    stream_positions,
    stream_speeds,
    stream_concepts,
    stream_tasks,
    stream_statuses,
    stream_file_lists,
    stream_publications,
    stream_fan_out,
    stream_topics,
    stream_hits,
    stream_snapshots,
    show_tasks,
    show_state,
)
