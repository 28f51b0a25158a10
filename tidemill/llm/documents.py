"""DataFrame helpers for batched text UDFs, document ID deduplication and broadcast hints."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.llm.arrays import run_bounds
from tidemill.operators.ranking import first_per_key
from tidemill.workspace import materialize

# Approximate text size per call. Bounds memory use, as batch functions need tens of bytes per input byte.
SLICE_BYTES = 2**19

# Row limit for broadcasting IDs. A hash table of this size takes under 50 MB.
BROADCAST_IDS = 1_000_000

# Measured size limit for broadcasting a table with text columns. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 128


def row_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split an Arrow batch into contiguous slices of at most `slice_bytes`, excluding each slice's first text."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(np.cumsum(byte_lengths + 1) // slice_bytes).tolist()
        )
    ]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Yield the full texts in each of the `row_slices`. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for row_slice in row_slices(texts, slice_bytes):
        yield [
            (text or b"").decode(errors="replace")
            for text in texts[row_slice].cast(pa.large_binary()).to_pylist()
        ]


def map_text_batches(
    text: Column | str,
    batch_fn: Callable[[list[str]], Mapping],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF and return a struct column with the given `schema`.

    `batch_fn` takes a list of texts and returns a mapping from field name to column values.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        tables = [
            pa.table(dict(batch_fn(batch)), arrow_schema)
            for batch in text_slices(texts, slice_bytes)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(process_batch, return_type)(text.cast("string"))


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def has_unique_ids(docs: DataFrame) -> bool:
    """Check that every `doc_id` is unique and non-null. Only that column is read."""
    return (
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .where("rows > 1 OR doc_id IS NULL")
        .isEmpty()
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by `doc_id`, keeping the row with the lexicographically greatest text.

    ID uniqueness is checked first, so the text is shuffled only if there are duplicates.
    """
    non_null_df = docs.where(F.col("doc_id").isNotNull())
    if has_unique_ids(non_null_df):
        return non_null_df
    struct_df = non_null_df.select("doc_id", F.struct("*").alias("row"))
    return first_per_key(
        struct_df, ["doc_id"], [F.desc("row.text"), F.to_json("row")]
    ).select("row.*")


def broadcast_if_few_rows(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized numeric table if it has at most `BROADCAST_IDS` rows."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def broadcast_if_small(rows: DataFrame, *texts: Column | str) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the size estimated from `texts` is at most `BROADCAST_BYTES`."""
    materialized_df = materialize(rows, "lookup")
    estimated_bytes = materialized_df.agg(
        F.sum(sum(map(F.octet_length, texts)) + _BYTES_PER_ROW)
    ).first()[0]
    return (
        F.broadcast(materialized_df)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for small but compute-heavy shuffles that must not be coalesced."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
