"""Partitioning helpers for small inputs, skewed join keys and many-to-many joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ("tile_row", "tile_column")

# Rows per side of a tile. Generating the resulting four million pairs takes a few seconds.
TILE_ROWS = 2000

# Below this size per core, an input has too few Parquet row groups to keep every core busy.
_SMALL_BYTES_PER_CORE = 32 * 2**20

# Below this many compressed bytes, task startup overhead exceeds processing time.
_MIN_BYTES_PER_TASK = 2**17


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` (total file size for a scan) without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is small enough to shuffle at negligible cost on this cluster."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        not df.isStreaming and estimate_size_bytes(df) <= cores * _SMALL_BYTES_PER_CORE
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Large inputs already have many splits and are returned unchanged, without a shuffle.
    """
    if not is_small(df):
        return df
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(num_tasks) if num_tasks > 1 else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregate or lookup table on `keys` using null-safe equality.

    Adaptive query execution (AQE) handles join skew only if both sides come directly from a shuffle,
    which is not true of a side just grouped by the same key. The null-safe join gives that side its own
    shuffle, so Spark sees its actual size and either broadcasts it or splits the skewed partition.
    """
    key_aliases = {key: f"_per_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    side_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join, splitting each skewed key into tiles of about `side_rows` rows per side.

    Adds `TILE_COLUMNS` to both DataFrames. Each pair of left and right rows with equal keys falls in
    exactly one tile, so joining or co-grouping on the key and `TILE_COLUMNS` gives the same pairs as on
    the key alone, distributed across tasks. Other keys form a single tile and their rows are not replicated.

    The partition count is fixed because AQE would size partitions by their small input rather than
    by their much larger output.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_keys = left.select(key, F.lit(True).alias("_left")).unionByName(
        right.select(key, F.lit(False).alias("_left"))
    )
    skewed_keys = (
        all_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("_left") / side_rows).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / side_rows).alias("_columns"),
        )
        .filter(F.greatest("_rows", "_columns") > 1)
    )

    def add_salt(
        df: DataFrame,
        row_id: str,
        salt_axis: tuple[str, str],
        replica_axis: tuple[str, str],
    ) -> DataFrame:
        (salt_column, salt_count), (replica_column, replica_count) = (
            salt_axis,
            replica_axis,
        )
        return (
            join_lookup(df, skewed_keys, [key])
            .withColumn(
                salt_column,
                F.pmod(F.xxhash64(row_id), F.greatest(salt_count, F.lit(1))),
            )
            .withColumn(
                replica_column,
                F.explode(
                    F.sequence(F.lit(0), F.greatest(replica_count, F.lit(1)) - 1)
                ),
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, key, *TILE_COLUMNS)
        )

    row_axis = (TILE_COLUMNS[0], "_rows")
    column_axis = (TILE_COLUMNS[1], "_columns")
    return add_salt(left, left_id, row_axis, column_axis), add_salt(
        right, right_id, column_axis, row_axis
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    side_rows: int,
) -> DataFrame:
    """Inner join on `key`, salting skewed keys with `assign_tiles`."""
    left, right = assign_tiles(left, right, key, left_id, right_id, side_rows)
    return left.join(right, [key, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
