"""CSV, JSON and Parquet exports that round-trip losslessly, written in parallel by the executors."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.sources import filesystem

_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 quoting, without the trimming and backslash escapes that Spark applies by default.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_OPTIONS,
}

JSON_OPTIONS = {"ignoreNullFields": "false", **_TIME_OPTIONS}

# Name prefixes of the data files, marker files and staging folders that a Spark job writes.
_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


def create_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer whose `save` overwrites the previous output in `folder`.

    Spark's overwrite mode clears any target folder, so this raises `FileExistsError` if the folder
    contains anything other than Spark output. This prevents data loss from a mistyped path.
    """
    for name in filesystem.list_entry_names(rows.sparkSession, folder):
        if not (name.startswith(_OUTPUT_PREFIXES) or "=" in name):
            raise FileExistsError(
                f"{folder} holds {name}, so it is not an earlier output and will not be replaced."
            )
    return rows.write.mode("overwrite").option("path", folder)


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Overwrite the output in `folder` with Parquet files."""
    create_overwrite_writer(rows, folder).save(format="parquet")


def write_csv(rows: DataFrame, folder: str, rows_per_file: int | None = None) -> None:
    """Overwrite the export in `folder` with UTF-8 CSV files, each with a header.

    Null is written as an empty field and an empty string as `""`. In a single-column export a null would
    produce a blank line, which CSV readers skip, so it is written as `\\N` instead.
    """
    writer = create_overwrite_writer(rows, folder).options(
        **CSV_OPTIONS, maxRecordsPerFile=rows_per_file or 0
    )
    writer.save(format="csv", nullValue="\\N" if len(rows.columns) == 1 else "")


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export written by `write_csv`."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # The reader distinguishes `""` from an empty field only when `nullValue` is non-empty.
    null_value = "\\N" if len(parsed_schema) == 1 else uuid.uuid4().hex
    return spark.read.options(**CSV_OPTIONS).csv(
        folder, schema=parsed_schema, multiLine=True, nullValue=null_value
    )


def write_json(rows: DataFrame, folder: str) -> None:
    """Overwrite the export in `folder` with JSON Lines files, preserving null fields."""
    create_overwrite_writer(rows, folder).save(format="json", **JSON_OPTIONS)


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export written by `write_json`, failing on malformed records."""
    return spark.read.options(**_TIME_OPTIONS).json(
        folder, schema=schema, mode="FAILFAST"
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object string, in the same format as `write_json`."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def write_json_batches(documents: DataFrame, folder: str, batch_bytes: int) -> None:
    """Write a column of JSON strings to files that each contain one JSON array of up to `batch_bytes`.

    A document that exceeds the limit is written to its own file.
    """

    def to_json_array(json_docs: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {"batch": pa.array([b"[" + b",".join(json_docs) + b"]"], pa.string())}
        )

    def batch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for json_doc in batch.column(0).cast(pa.binary()).to_pylist():
                if buffer and buffer_bytes + len(json_doc) + len(b"[]\n") > batch_bytes:
                    yield to_json_array(buffer)
                    buffer, buffer_bytes = [], 0
                buffer.append(json_doc)
                buffer_bytes += len(json_doc) + len(b",")
        if buffer:
            yield to_json_array(buffer)

    create_overwrite_writer(
        documents.mapInArrow(batch_by_size, "batch string"), folder
    ).save(format="text", maxRecordsPerFile=1)


def read_json_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON strings written by `write_json_batches` into a `document` column."""
    return spark.read.text(folder).select(
        F.explode(F.from_json("value", "array<string>")).alias("document")
    )
