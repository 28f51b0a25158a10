"""Consecutive row numbers and surrogate keys for tables of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.distribution import join_lookup
from tidemill.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, ordered by `order_by` and beginning at `start`.

    Rows are range-partitioned and numbered within each partition; only the partition counts are
    collected, to compute offsets. The sorted rows are materialized before counting, so a task retry
    cannot move a range boundary. Ties are broken by source partition id, which lets a large group
    of duplicates span several ranges.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumn("_place", F.monotonically_increasing_id()),
        "ordered",
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    # Pass the offsets as one JSON literal, which takes a single JVM call regardless of the partition count.
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        name, offset + F.col("_place") % (1 << _POSITION_BITS)
    ).drop("_place")


def add_group_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add zero-based bigint row numbers within each group. Unlike a window function, this lets a group span tasks."""
    numbered = add_row_numbers(df, [*keys, *order_by], name)
    offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    return (
        join_lookup(numbered, offsets, keys)
        .withColumn(name, F.col(name) - F.col("_start"))
        .drop("_start")
    )


def assign_new_ids(
    new_df: DataFrame, existing_df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign deterministic, sequential ids to `new_df`, starting after the maximum id in `existing_df`."""
    max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    return add_row_numbers(new_df, order_by, id_column, start=max_id + 1)
