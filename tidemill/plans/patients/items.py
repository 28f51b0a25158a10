"""A key-value store of string-valued items, loaded from Parquet files with arbitrary schemas.

An items DataFrame has `source_file`, `row_no` and `item`, a map from the source file's column names to string values.
"""

import re
import time
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tidemill.operators.profiling import column_named
from tidemill.operators.ranking import latest_per_key
from tidemill.sources import filesystem
from tidemill.sources.exports import JSON_OPTIONS, write_parquet
from tidemill.sources.objects import is_valid_relative_path, list_objects, open_storage
from tidemill.sources.tables import read_or_empty, read_table
from tidemill.sources.versioned import KeyedTable
from tidemill.workspace import materialize, new_temp_path

ITEM_KEY = "encrypted_key"

_ITEM_SCHEMA = "source_file string, row_no bigint, item map<string, string>"
_PUT_ORDER = ("put_order", "source_file", "row_no")

# Maximum number of paths passed to a single Spark read.
_FILES_PER_READ = 10_000


def _field_to_string(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(value, JSON_OPTIONS)
    return (
        F.base64(value)
        if isinstance(field.dataType, BinaryType)
        else value.cast("string")
    )


def to_items(df: DataFrame, source_file: Column | None = None) -> DataFrame:
    """Convert rows to items, encoding nested values as JSON and binary values as Base64. Nulls are preserved.

    `source_file` defaults to the column of that name. If there is no `row_no` column, rows are numbered from 1 per file.
    """
    row_no = (
        F.col("row_no").try_cast("bigint")
        if "row_no" in df.columns
        else F.col("_metadata.row_index") + 1
    )
    return df.select(
        (F.col("source_file") if source_file is None else source_file).alias(
            "source_file"
        ),
        row_no.alias("row_no"),
        F.map_from_arrays(
            F.lit(df.columns), F.array(*map(_field_to_string, df.schema))
        ).alias("item"),
    )


def _with_schemas(paths: DataFrame, root: str) -> DataFrame:
    """Add a `schema` column from the footer of each `file_path`, or null if it is not a readable Parquet file."""

    def read_schemas(paths: pa.Array) -> pa.Array:
        storage, base_path = open_storage(root)

        def read_file_schema(path: str) -> str | None:
            try:
                is_file = storage.get_file_info(path).is_file
                return (
                    str(pa.struct(pq.read_schema(path, filesystem=storage)))
                    if is_file
                    else None
                )
            except pa.ArrowInvalid:
                return None

        return pa.array(
            [read_file_schema(f"{base_path}/{path}") for path in paths.to_pylist()],
            pa.string(),
        )

    valid_paths = paths.filter(is_valid_relative_path(F.col("file_path"))).distinct()
    repartitioned = valid_paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        repartitioned.withColumn(
            "schema", F.arrow_udf(read_schemas, "string")("file_path")
        ),
        "schemas",
    )


def _read_by_schema(files: DataFrame, root: str) -> DataFrame:
    """Group files by schema, then read each group and convert it to items separately."""
    spark = files.sparkSession
    staging_path = new_temp_path(files.sparkSession, "items")
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    for _, group in groupby(
        files.dropna().orderBy("schema", "file_path").toLocalIterator(),
        lambda file: file.schema,
    ):
        while batch := list(islice(group, _FILES_PER_READ)):
            escaped_paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{root}/{file.file_path}")
                for file in batch
            ]
            items = to_items(
                spark.read.parquet(*escaped_paths),
                F.substr(full_path, F.lit(len(root) + 2)),
            )
            items.write.mode("append").parquet(staging_path)
    return read_or_empty(spark, staging_path, _ITEM_SCHEMA)


def read_listed_files(root: str, paths: DataFrame) -> DataFrame:
    """Read items from the Parquet file at each `file_path` under `root`, skipping missing or invalid files."""
    root = filesystem.qualify_path(paths.sparkSession, root).rstrip("/")
    return _read_by_schema(_with_schemas(paths.select("file_path"), root), root)


def read_record_files(spark: SparkSession, location: str) -> DataFrame:
    """Read items from a Parquet file or directory tree, raising an error if any file is unreadable.

    Following the Parquet convention, names that start with a dot or an underscore are skipped.
    A `source_file` column in the data overrides the file's path.
    """
    root = filesystem.qualify_path(spark, location).rstrip("/")
    path = F.col("object_path")
    if filesystem.is_file(spark, root):
        root, _, file_name = root.rpartition("/")
        paths = spark.range(1).select(F.lit(file_name))
    else:
        paths = (
            list_objects(spark, root)
            .filter(~F.col("is_folder") & ~path.rlike(r"(\A|/)[._]"))
            .select(path)
        )
    files = _with_schemas(paths.toDF("file_path"), root)
    if unreadable := files.filter("schema IS NULL").take(1):
        raise ValueError(f"{root}/{unreadable[0].file_path} is not a Parquet file.")
    return _read_by_schema(files, root).withColumn(
        "source_file", F.coalesce("item.source_file", "source_file")
    )


class ItemStore(KeyedTable):
    """A last-write-wins store keyed by `item_key`, where each put replaces the entire item."""

    def __init__(self, spark: SparkSession, path: str, key: str = ITEM_KEY):
        super().__init__(
            spark, path, lambda puts: latest_per_key(puts, ["item_key"], _PUT_ORDER)
        )
        self._key = F.col("item")[key]
        self.has_key = F.coalesce(self._key != "", F.lit(False))

    def put(self, items: DataFrame) -> None:
        """Upsert the items that have a key, ordered by `put_order`, `source_file` and `row_no`.

        `put_order` is a numeric array that starts with a timestamp in microseconds and defaults to the current time.
        """
        put_order = (
            F.col("put_order")
            if "put_order" in items.columns
            else F.array(F.lit(time.time_ns() // 1000))
        )
        columns = (
            self._key.alias("item_key"),
            put_order.alias("put_order"),
            "source_file",
            "row_no",
            "item",
        )
        self.upsert(items.filter(self.has_key).select(*columns))


def load_items(items: DataFrame, store: ItemStore, rejects_path: str) -> None:
    """Upsert items into the store and overwrite the table at `rejects_path` with those that have no key."""
    write_parquet(items.filter(~store.has_key), rejects_path)
    store.put(items)


def patient_items_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load `patient_records` into an item store and return the store's contents."""
    folder = folder or new_temp_path(spark, "patient-items")
    store = ItemStore(spark, f"{folder}/items")
    load_items(
        to_items(read_table(spark, data_dir, "patient_records")),
        store,
        f"{folder}/rejects",
    )
    return store.read().select(
        [f"item.{name}" for name in (ITEM_KEY, "source_file", "row_no", "patients")]
    )
