"""Commands that load files into tables."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tidemill.cli.arguments import load_database_config, write_or_show, read_local_text
from tidemill.plans.patients import items
from tidemill.plans.terminology import concepts, database_load, tasks, vocabularies
from tidemill.plans.transit import positions, statistics
from tidemill.sources import objects
from tidemill.sources.delimited import TextLayout
from tidemill.sources.files import archive, read_folder, read_visible_files
from tidemill.sources.versioned import VersionedTable


def list_objects(
    spark: SparkSession, root: str, prefix: str = "", output: str | None = None
) -> None:
    """Show or export a recursive listing, including hidden and empty files and folders, and print the file count."""
    listing_df = objects.list_objects(spark, root, prefix)
    write_or_show(listing_df, output)
    print(f"{listing_df.filter('NOT is_folder').count()} files")


def archive_files(
    spark: SparkSession, folder: str, data_dir: str, visible_only: bool = False
) -> None:
    """Archive a folder tree to the data directory's stored_files table, which the file-parsing queries read.

    Empty files, empty folders and hidden paths are included unless `visible_only` is set.
    """
    files_df = (
        read_visible_files(spark, folder)
        if visible_only
        else read_folder(spark, folder, folder_markers=True)
    )
    archive(files_df, data_dir)


def load_positions(
    spark: SparkSession,
    folder: str,
    target: str,
    database: str | None = None,
    quoted_line_breaks: bool = False,
    rejects: str | None = None,
) -> None:
    """Append position reports to a Parquet table, or to a database table if a JSON database config is given.

    A corrupt record fails the load unless a rejects table is specified.
    """
    layout = TextLayout(quoted_line_breaks=quoted_line_breaks)
    positions.load_position_reports(
        spark,
        folder,
        target,
        load_database_config(database) if database else None,
        layout,
        rejects,
    )


def transit_statistics(spark: SparkSession, config_file: str) -> None:
    """Write the four transit statistics tables using a JSON config file, and show their control totals."""
    config = statistics.StatisticsConfig.from_json(read_local_text(config_file))
    statistics.run_statistics(spark, config).show()


def load_vocabularies(
    spark: SparkSession, folder: str, table: str, logs: str, strict: bool = False
) -> None:
    """Insert new vocabularies from a folder into the table. In strict mode, an invalid record fails its whole file."""
    files_df = read_folder(spark, folder)
    target = vocabularies.VocabularyTable(spark, table)
    if strict:
        write_or_show(
            vocabularies.load_vocabularies_strictly(files_df, target), f"{logs}/files"
        )
    else:
        write_or_show(
            vocabularies.load_vocabularies(files_df, target, f"{logs}/errors"),
            f"{logs}/records",
        )


def load_concepts(
    spark: SparkSession, folder: str, table: str, logs: str, initial: str | None = None
) -> None:
    """Upsert a folder of concept files into the table and log the load. A new table is seeded from `initial`."""
    files_df = read_folder(spark, folder)
    target = VersionedTable(spark, table)
    if target.exists():
        current_df = target.read()
    else:
        current_df = (
            spark.read.parquet(initial)
            if initial
            else spark.createDataFrame([], concepts.CONCEPT_SCHEMA)
        )
    concepts.upsert_concepts(files_df, current_df, target, f"{logs}/rejects")
    write_or_show(
        concepts.account_for_load(
            files_df, current_df, f"{logs}/results", f"{logs}/errors"
        ),
        f"{logs}/files",
    )


def load_terminology(
    spark: SparkSession,
    database: str,
    vocabulary_folder: str,
    concept_folder: str,
    rejects: str,
) -> None:
    """Load release files into the vocabularies and concepts tables of the database configured in a JSON file."""
    release_dfs = read_folder(spark, vocabulary_folder), read_folder(
        spark, concept_folder
    )
    database_load.load_terminology(
        load_database_config(database), *release_dfs, rejects
    ).show()


def register_dimensions(
    spark: SparkSession,
    folder: str,
    concept_table: str,
    vocabulary_table: str,
    registry: str,
) -> None:
    """Register new domains and vocabularies found in a folder of concept files. Run this before loading the files."""
    existing_dfs = (
        VersionedTable(spark, concept_table).read(),
        vocabularies.VocabularyTable(spark, vocabulary_table).read(),
    )
    concepts.register_dimensions(
        concepts.new_dimensions(read_folder(spark, folder), *existing_dfs), registry
    )


def submit_tasks(
    spark: SparkSession,
    uploads: str,
    task_table: str,
    queue: str,
    run_time: str | None = None,
) -> None:
    """Register and publish a load task per uploaded release file. Reruns with the same ISO run time are idempotent."""
    run_timestamp = datetime.fromisoformat(run_time) if run_time else datetime.now(UTC)
    tasks.submit_tasks(
        read_folder(spark, uploads),
        run_timestamp,
        tasks.open_task_table(spark, task_table),
        queue,
    )


def load_items(
    spark: SparkSession, files: str, store: str, rejects: str, key: str = items.ITEM_KEY
) -> None:
    """Load rows from Parquet files into a key-value store, with values stored as strings."""
    items.load_items(
        items.read_record_files(spark, files),
        items.ItemStore(spark, store, key),
        rejects,
    )


COMMANDS = (
    list_objects,
    archive_files,
    load_positions,
    transit_statistics,
    load_vocabularies,
    load_concepts,
    load_terminology,
    register_dimensions,
    submit_tasks,
    load_items,
)
