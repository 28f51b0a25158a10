"""Query and export commands that do not modify source tables."""

import inspect
import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from tidemill.cli.arguments import load_database_config, write_or_show, read_local_text
from tidemill.operators import profiling
from tidemill.operators.paging import get_page_after
from tidemill.plans.catalog import discover_named_queries
from tidemill.plans.hosts.differentials import log_list_changes
from tidemill.plans.hosts.snapshots import (
    distinct_snapshots,
    latest_snapshots,
    read_snapshots,
)
from tidemill.plans.hosts.views import query_hosts
from tidemill.plans.providers import (
    extracts,
    facilities,
    profiles,
    report_requests,
    timing,
)
from tidemill.plans.transit import bicycle_trips
from tidemill.plans.uploads.manifests import write_manifests
from tidemill.sources.exports import write_csv
from tidemill.sources.files import read_folder
from tidemill.sources.tables import read_table, run_sql


def list_queries() -> None:
    """List the named queries with their descriptions."""
    for name, query_fn in sorted(discover_named_queries().items()):
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    parameters: str = "{}",
    folder: str | None = None,
    output: str | None = None,
    output_format: str = "parquet",
) -> None:
    """Run a named query against a data directory.

    `parameters` is a JSON object of keyword arguments. The result is written to `output`, and any
    intermediate tables, exports or logs are written to `folder`.
    """
    query_fn = discover_named_queries().get(name)
    if query_fn is None:
        raise SystemExit(f"There is no query {name}; list-queries shows them all.")
    query_kwargs = json.loads(parameters) | ({"folder": folder} if folder else {})
    if (
        unknown_params := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(
            f"The query {name} does not take {', '.join(sorted(unknown_params))}."
        )
    write_or_show(query_fn(spark, data_dir, **query_kwargs), output, output_format)


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: str = "{}",
    output: str | None = None,
    output_format: str = "csv",
) -> None:
    """Run SQL against the tables in a data directory. `parameters` is a JSON object of values for :name markers."""
    write_or_show(
        run_sql(spark, data_dir, statement, json.loads(parameters)),
        output,
        output_format,
    )


def host_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    history: bool = False,
    output: str | None = None,
    output_format: str = "json",
) -> None:
    """Run SQL against the processes, accounts, sockets and other lists in each host's latest snapshot or history."""
    select_snapshots = distinct_snapshots if history else latest_snapshots
    write_or_show(
        query_hosts(select_snapshots(read_snapshots(spark, data_dir)), statement),
        output,
        output_format,
    )


def host_changes(
    spark: SparkSession, data_dir: str, list_name: str, fields: str, results_log: str
) -> None:
    """Log the entries added to or removed from a list in each snapshot, comparing the comma-separated fields."""
    log_list_changes(
        read_snapshots(spark, data_dir), list_name, fields.split(","), results_log
    )


def time_sql(spark: SparkSession, data_dir: str, statement: str) -> None:
    """Print the per-phase timings and result size of a SQL extract."""
    print(json.dumps(asdict(timing.time_query(spark, data_dir, statement))))


def export_csv(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    output: str,
    rows_per_file: int | None = None,
) -> None:
    """Run SQL against a data directory and export the result as CSV, optionally limiting the rows per file."""
    extracts.export_query(
        spark, data_dir, statement, output, rows_per_file=rows_per_file
    )


def export_from_database(
    spark: SparkSession,
    database: str,
    statement: str,
    output: str,
    split_column: str | None = None,
) -> None:
    """Export a database query result as CSV. `database` is a JSON file with the connection url and properties."""
    extracts.export_database_query(
        spark, load_database_config(database), statement, output, split_column
    )


def export_page(
    spark: SparkSession,
    data_dir: str,
    output: str,
    page_no: int = 1,
    page_size: int = 10,
) -> None:
    """Write one page of the provider report as a JSON array. Page numbers start at 1."""
    extracts.export_page(
        read_table(spark, data_dir, "provider_report"), output, page_no, page_size
    )


def run_request(
    spark: SparkSession,
    data_dir: str,
    request_file: str,
    output: str | None = None,
    output_format: str = "csv",
) -> None:
    """Run a report request from a JSON file against the provider report."""
    extract_df = report_requests.report_request_run(
        spark, data_dir, [read_local_text(request_file)]
    )
    write_or_show(extract_df.drop("request_no"), output, output_format)


def profile(spark: SparkSession, data_dir: str, table: str, output: str) -> None:
    """Write a table's null histogram, null columns and column cardinalities as CSV."""
    df = read_table(spark, data_dir, table)
    write_csv(
        profiles.null_histograms(spark, data_dir, [table]), f"{output}/null_histogram"
    )
    profiles.export_null_columns(df, f"{output}/null_columns")
    write_csv(profiling.estimate_column_cardinality(df), f"{output}/cardinality")


def manifests(
    spark: SparkSession,
    bucket: str,
    prefix: str,
    output: str,
    bucket_root: str | None = None,
) -> None:
    """Write a load manifest for each table delivered under a prefix. The bucket root defaults to s3a://BUCKET."""
    listing_df = read_folder(
        spark, bucket_root or f"s3a://{bucket}", prefix, folder_markers=True
    )
    write_manifests(listing_df, bucket, prefix, output)


def browse(
    spark: SparkSession,
    data_dir: str,
    table: str,
    key: str,
    after: str | None = None,
    page_size: int = 20,
) -> None:
    """Show a table's next page using keyset pagination on a unique key. Later pages cost no more than the first."""
    get_page_after(read_table(spark, data_dir, table), key, after, page_size).show(
        page_size, truncate=60
    )


def export_facilities(spark: SparkSession, data_dir: str, output: str) -> None:
    """Export the provider report's facilities as JSON batches of documents for upload to a search index."""
    facilities.export_index_documents(
        read_table(spark, data_dir, "provider_report"), output
    )


def popular_routes(
    spark: SparkSession, folder: str, count: int = 10, output: str | None = None
) -> None:
    """Find the station pairs with the most trips in a folder tree of bicycle trip exports."""
    write_or_show(
        bicycle_trips.find_popular_routes(
            bicycle_trips.read_trip_folder(spark, folder), count
        ),
        output,
    )


COMMANDS = (
    list_queries,
    query,
    sql,
    host_sql,
    host_changes,
    time_sql,
    export_csv,
    export_from_database,
    export_page,
    run_request,
    profile,
    manifests,
    browse,
    export_facilities,
    popular_routes,
)
