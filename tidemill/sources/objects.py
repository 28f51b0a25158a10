"""List and read storage objects on the executors.

Spark's file readers skip empty files, directories, and names that start with a dot or an underscore.
These tasks access storage directly through PyArrow instead: a shared mount, S3, Google Cloud Storage or HDFS.
"""

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.session import configure_session
from tidemill.sources import filesystem
from tidemill.workspace import materialize

# Maximum number of subdirectories a task lists in addition to its input. The rest are deferred to the next pass.
FOLDERS_PER_TASK = 16

_SCHEMA = "object_path string, is_folder boolean, object_size bigint, modified_at timestamp, unlisted boolean"


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `filesystem.qualify_path` to a PyArrow filesystem and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri.rstrip("/"), safe=":/@"))
    )


def is_valid_relative_path(path: Column) -> Column:
    """Check that no component of a relative path is empty, `.`, `..`, over 255 bytes or contains a NUL."""
    has_valid_parts = F.forall(
        F.split(path, "/"),
        lambda part: ~part.isin("", ".", "..") & (F.octet_length(part) <= 255),
    )
    return has_valid_parts & ~F.contains(path, F.lit("\0"))


def list_objects(
    spark: SparkSession,
    root: str,
    prefix: str = "",
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Recursively list the files and directories under `root` whose relative `object_path` starts with `prefix`.

    The other columns are `is_folder`, `object_size` and `modified_at`. Directories have a trailing slash
    and size 0. The tree is traversed in passes, each distributing the pending directories across all cores.
    """
    if not filesystem.exists(configure_session(spark), root):
        raise FileNotFoundError(f"There is no folder {root}.")
    root_uri = filesystem.qualify_path(spark, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (storage, base_path), remaining_quota = open_storage(root_uri), folders_per_task
        for batch in batches:
            folders = batch["object_path"].to_pylist()
            while folders:
                folder, rows = folders.pop(), []
                for entry in storage.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
                ):
                    is_folder = entry.type == fs.FileType.Directory
                    path = folder + entry.base_name + "/" * is_folder
                    needs_listing = is_folder and (
                        path.startswith(prefix) or prefix.startswith(path)
                    )
                    if needs_listing and remaining_quota:
                        folders.append(path)
                        needs_listing = False
                        remaining_quota = remaining_quota - 1
                    rows.append(
                        (path, is_folder, entry.size or 0, entry.mtime, needs_listing)
                    )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(arrow_schema))
                )

    start_path = prefix[: prefix.rstrip("/").rfind("/") + 1]
    pending_folders = spark.range(1, numPartitions=1).select(
        F.lit(start_path).alias("object_path")
    )
    listings = []
    while True:
        listings.append(
            materialize(pending_folders.mapInArrow(walk_folders, _SCHEMA), "listing")
        )
        if listings[-1].where("unlisted").isEmpty():
            return (
                reduce(DataFrame.union, listings)
                .where(F.col("object_path").startswith(prefix))
                .drop("unlisted")
            )
        pending_folders = (
            listings[-1]
            .where("unlisted")
            .repartition(spark.sparkContext.defaultParallelism)
        )


def object_content(spark: SparkSession, root: str, path: Column) -> Column:
    """Return a binary column with the contents of the file at `path`, relative to `root`. Empty for directories."""
    root_uri = filesystem.qualify_path(spark, root)

    def read_objects(paths: pa.Array) -> pa.Array:
        storage, base_path = open_storage(root_uri)

        def read_file(path: str) -> bytes:
            with storage.open_input_file(f"{base_path}/{path}") as file:
                return file.read()

        return pa.array(
            [b"" if p.endswith("/") else read_file(p) for p in paths.to_pylist()],
            pa.binary(),
        )

    return F.arrow_udf(read_objects, "binary")(path)
