"""Read tables by name and query them with SQL.

A `data_dir` is either a directory that stores each table as a file or subdirectory `NAME.parquet`, or a
schema in the session catalog, such as `catalog:main.warehouse`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.session import configure_session
from tidemill.sources import filesystem

_CATALOG_PREFIX = "catalog:"
_PARQUET_SUFFIX = ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    if str(data_dir).startswith(_CATALOG_PREFIX):
        return configure_session(spark).table(
            f"{data_dir.removeprefix(_CATALOG_PREFIX)}.`{name}`"
        )
    return configure_session(spark).read.parquet(f"{data_dir}/{name}{_PARQUET_SUFFIX}")


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    if filesystem.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def list_table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the tables in `data_dir`."""
    if str(data_dir).startswith(_CATALOG_PREFIX):
        tables = spark.catalog.listTables(data_dir.removeprefix(_CATALOG_PREFIX))
        return [table.name for table in tables if not table.isTemporary]
    paths = filesystem.glob_paths(spark, f"{data_dir}/*{_PARQUET_SUFFIX}")
    return [path.rsplit("/", 1)[-1].removesuffix(_PARQUET_SUFFIX) for path in paths]


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement against the tables in `data_dir`. `:name` parameters are bound as values, never as SQL.

    Only tables whose names appear in the statement are registered, because reading a table lists all its files.
    """
    for name in list_table_names(spark, data_dir):
        if name.lower() in statement.lower():
            read_table(spark, data_dir, name).createOrReplaceTempView(f"`{name}`")
    return spark.sql(statement, args=dict(parameters or {}))
