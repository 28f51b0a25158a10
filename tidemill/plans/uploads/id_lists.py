"""Validation of uploaded ID lists, which should contain exactly one lowercase UUID per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.quoting import first_record, split_fields
from tidemill.functions.text import (
    UUID_PATTERN,
    decode_text,
    empty_to_null,
    is_full_match,
)
from tidemill.sources.files import explode_file_lines, stored_files

ID_LIST_PREFIX = "groups/"


def validate_first_records(files: DataFrame) -> DataFrame:
    """Classify each file by its first CSV record as `empty`, `several_columns`, `match` or `no_match`."""
    records = files.select(
        "file_path", first_record(decode_text(F.col("file_bytes")), ",").alias("record")
    )
    fields = records.select(
        "file_path", split_fields(empty_to_null(F.col("record")), ",").alias("fields")
    )
    first_field = F.get("fields", 0)
    status = (
        F.when(first_field.isNull(), "empty")
        .when(F.size("fields") > 1, "several_columns")
        .when(is_full_match(first_field, UUID_PATTERN), "match")
        .otherwise("no_match")
    )
    return fields.select(
        "file_path", status.alias("status"), first_field.alias("first_field")
    )


def find_invalid_lines(files: DataFrame) -> DataFrame:
    """Return the lines that are not exactly a UUID, flagging those that start with one."""
    line = F.col("line_text")
    return (
        explode_file_lines(files)
        .filter(~is_full_match(line, UUID_PATTERN))
        .withColumn("starts_with_uuid", line.rlike(rf"\A{UUID_PATTERN}"))
    )


def id_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the first record of each uploaded ID list is a single column containing a UUID."""
    return validate_first_records(stored_files(spark, data_dir, ID_LIST_PREFIX))


def id_list_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid line in the uploaded ID lists with its line number."""
    return find_invalid_lines(stored_files(spark, data_dir, ID_LIST_PREFIX))
