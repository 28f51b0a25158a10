"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file rather than a folder."""
    file_system, path = _resolve_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """List the entry names in a folder. For a file, list its own name; for a missing path, return an empty list."""
    file_system, path = _resolve_path(spark, location)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path with its scheme, as it appears in file listings."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and created in this run."""
    file_system, path = _resolve_path(spark, folder)
    file_system.delete(path, True)
