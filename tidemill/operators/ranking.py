"""Top-N, first and latest row selection, per group or across a whole DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a one-based rank in `rank_column`.

    Spark applies the rank limit both before and after the shuffle, so each task shuffles at most
    `n` rows per group and a skewed group is never sent to one task in full. This applies to limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1,000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, treating nulls as earliest."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows with a one-based rank. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*")
    )


def top_k_hits(
    scored_df: DataFrame, request_id: str, item_id: str, k: int
) -> DataFrame:
    """Return the `k` items with the highest `score` for each request, ranked in `hit_rank`.

    Scores are compared at nine decimal places and ties are broken by ascending id, so
    floating-point summation order does not affect the ranking.
    """
    order_by = [F.round("score", SCORE_DECIMALS).desc(), item_id]
    other_columns = [
        name for name in scored_df.columns if name not in (request_id, item_id)
    ]
    hits = top_n_per_group(scored_df, [request_id], order_by, k, "hit_rank")
    return hits.select(request_id, "hit_rank", item_id, *other_columns)


def sample_distinct(df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """Uniformly sample `n` distinct non-null values, numbered by `draw_no`.

    Sampling uses a seeded hash of each value, so it is independent of row order and duplicates.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return top_n_overall(
        values, [F.xxhash64(F.lit(seed), column), column], n, "draw_no"
    )
