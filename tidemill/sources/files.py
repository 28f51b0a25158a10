"""Files as DataFrame rows: `file_id`, `file_path`, `modified_at`, `file_size` and `file_bytes`.

File-parsing jobs accept this schema, so they work on both a directory tree and a table that
archives many small objects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import decode_text
from tidemill.session import configure_session
from tidemill.sources import filesystem
from tidemill.sources.exports import write_parquet
from tidemill.sources.objects import list_objects, object_content
from tidemill.sources.tables import read_table

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Target bytes read per task, and the estimated cost of opening a file, in bytes.
_BYTES_PER_TASK = 64 * 2**20
_OPEN_COST_BYTES = 2**18


def _select_file_columns(
    listing: DataFrame,
    path: Column,
    time_column: str,
    size_column: str,
    content: Column,
) -> DataFrame:
    files = listing.select(path, path, time_column, size_column, content)
    return files.toDF("file_id", "file_path", "modified_at", "file_size", "file_bytes")


def _to_relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    return F.substr(
        path, F.lit(len(filesystem.qualify_path(spark, root).rstrip("/")) + 2)
    )


def _normalize_listing(listing: DataFrame, root: str) -> DataFrame:
    path = _to_relative_path(listing.sparkSession, F.col("path"), root)
    return _select_file_columns(
        listing, path, "modificationTime", "length", F.col("content")
    )


def read_folder(
    spark: SparkSession, root: str, subfolder: str = "", folder_markers: bool = False
) -> DataFrame:
    """Read all files under `root`, or under one `subfolder` of it, with paths relative to `root`.

    Empty and hidden files are included. With `folder_markers`, each empty folder is also included as a
    path with a trailing slash. Contents are fetched only if `file_bytes` is used.
    """
    objects = list_objects(spark, root, subfolder and subfolder.rstrip("/") + "/")
    path = F.col("object_path")
    files = objects.filter(~F.col("is_folder"))
    if folder_markers:
        parent_paths = objects.select(
            F.regexp_replace(path, r"[^/]+/?\z", "").alias("object_path")
        ).distinct()
        files = files.unionByName(
            objects.filter("is_folder").join(parent_paths, "object_path", "left_anti")
        )
    file_count, estimated_bytes = files.agg(
        F.count("*"), F.sum(F.col("object_size") + _OPEN_COST_BYTES)
    ).first()
    num_partitions = max(
        (estimated_bytes or 0) // _BYTES_PER_TASK,
        min(file_count, spark.sparkContext.defaultParallelism),
        1,
    )
    content = object_content(spark, root, path)
    return _select_file_columns(
        files.repartition(num_partitions, path),
        path,
        "modified_at",
        "object_size",
        content,
    )


def read_visible_files(spark: SparkSession, root: str) -> DataFrame:
    """Read files like `read_folder`, from storage that only Spark can access. Skips empty and hidden files."""
    return _normalize_listing(
        configure_session(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root),
        root,
    )


def read_visible_lines(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Read the non-empty lines of non-hidden UTF-8 files ending in `suffix`. Large files are split across tasks.

    The columns are `file_path`, `line_text` and `place`, a per-file sort key valid only within a single read.
    """
    reader = configure_session(spark).read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{suffix}", lineSep="\n"
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = reader.text(root).select(
        _to_relative_path(spark, path, root).alias("file_path"),
        F.regexp_replace(decode_text(F.col("value")), r"\r\z", "").alias("line_text"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    return lines.filter(F.col("line_text") != "")


def read_folder_stream(
    spark: SparkSession, root: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream files as they arrive under `root`. Empty and hidden files are treated as not yet delivered."""
    reader = (
        configure_session(spark).readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    )
    return _normalize_listing(
        reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        ).load(root),
        root,
    )


def archive(files: DataFrame, data_dir: str) -> None:
    """Overwrite the `stored_files` table with `files`, sorted by path to enable data skipping on prefix filters."""
    write_parquet(files.orderBy("file_path"), f"{data_dir}/stored_files.parquet")


def stored_files(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Read the rows of the `stored_files` table whose path starts with `prefix`."""
    return read_table(spark, data_dir, "stored_files").filter(
        F.col("file_path").startswith(prefix)
    )


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return the files whose path ends with `suffix`."""
    return files.filter(F.col("file_path").endswith(suffix))


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode each UTF-8 file into one row per line: `file_path`, 1-based `line_no` and `line_text`.

    Lines end with LF or CRLF. A trailing newline does not add a row, and an empty file produces no rows.
    """
    text = F.regexp_replace(decode_text(F.col("file_bytes")), r"\r?\n\z", "")
    lines = F.when(F.length("file_bytes") > 0, F.split(text, r"\r?\n"))
    return files.select(
        "file_path", F.posexplode(lines).alias("position", "line_text")
    ).select(
        "file_path",
        (F.col("position") + 1).cast("bigint").alias("line_no"),
        "line_text",
    )
