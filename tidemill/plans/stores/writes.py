"""Write log helpers. Writes are applied in order of time, then ID, and may have been delivered more than once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.tables import read_table

WRITE_ORDER = ("op_time", "op_id")
WRITE_SCHEMA = """
    op_id bigint, op_time timestamp, store_name string, op string, item_key string,
    field_name string, op_value string, node_id bigint, other_node_id bigint
"""


def read_store_writes(spark: SparkSession, data_dir: str, store_name: str) -> DataFrame:
    """Read the `store_ops` rows for the given store."""
    return read_table(spark, data_dir, "store_ops").filter(
        F.col("store_name") == store_name
    )


def is_op(*op_names: str) -> Column:
    """Check whether the write is one of the given operations."""
    return F.col("op").isin(*op_names)


def filter_keyed_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with a non-null `item_key`."""
    return writes.filter(F.col("item_key").isNotNull())


def write_order_key() -> Column:
    """Return a struct that sorts writes in the order they are applied."""
    return F.struct(*WRITE_ORDER)


def is_after(later: Column, earlier: Column) -> Column:
    """Check whether `later` is non-null and after `earlier`; a null `earlier` (no such event) precedes any value."""
    return later.isNotNull() & (earlier.isNull() | (later > earlier))
