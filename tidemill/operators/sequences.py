"""A skew-resistant lag that avoids shuffling a key's entire history to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the key's preceding row, or null for its first row.

    `period` splits each key's history into buckets and must be non-decreasing in `order_by` order.
    The lag is first computed within each period. Only the first and last row of each period go through
    a second window over the whole key, which fills in the lag across period boundaries.
    """
    values = F.struct(*columns)
    window = Window.partitionBy(*keys, "_period").orderBy(*order_by)
    lagged = (
        df.withColumn("_period", period)
        .withColumns(
            {
                "previous": F.lag(values).over(window),
                "_last": F.lead(F.lit(False), 1, True).over(window),
            }
        )
        .drop("_period")
    )
    is_boundary = F.col("previous").isNull() | F.col("_last")
    prev = F.coalesce(
        "previous", F.lag(values).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        lagged.filter(~is_boundary)
        .unionByName(lagged.filter(is_boundary).withColumn("previous", prev))
        .drop("_last")
    )
