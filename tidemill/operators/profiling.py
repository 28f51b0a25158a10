"""Completeness and uniqueness profiles of wide tables, each computed in a single scan.

Expressions over all columns are built as SQL strings, which take one JVM call regardless of the column count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidemill.operators.ranking import top_n_overall

# 2^14 HyperLogLog registers give distinct count estimates a standard error of about 0.8%.
_SKETCH = "hll_sketch_agg(CASE WHEN {0} IS NOT NULL THEN xxhash64({0}) END, 14)"

# A merged sketch is estimated from its registers alone, so the self-union makes the result independent of row order.
_DISTINCT_ESTIMATE = f"hll_sketch_estimate(hll_union({_SKETCH}, {_SKETCH}))"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots or backticks."""
    return F.col(_quote_identifier(name))


def _build_sum_expr(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum so the expression tree stays shallow with thousands of columns."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_build_sum_expr(terms[:middle])} + {_build_sum_expr(terms[middle:])})"


def count_missing_values(df: DataFrame, nan_is_missing: bool = False) -> Column:
    """Count the null values in each row, including NaNs if `nan_is_missing` is set."""
    flags = []
    for field in df.schema:
        column = _quote_identifier(field.name)
        check_nan = nan_is_missing and isinstance(
            field.dataType, (DoubleType, FloatType)
        )
        flags.append(
            f"int(isnull({column}) OR isnan({column}))"
            if check_nan
            else f"int(isnull({column}))"
        )
    return F.expr(_build_sum_expr(flags))


def _aggregate_per_column(df: DataFrame, **metrics: str) -> DataFrame:
    """Return one row of `metrics` per column. Each metric is a SQL aggregate with `{0}` as the column placeholder."""
    metric_arrays = [
        F.expr(
            f"array({', '.join(template.format(_quote_identifier(name)) for name in df.columns)})"
        ).alias(metric)
        for metric, template in metrics.items()
    ]
    column_names = F.lit(df.columns).alias("column_name")
    return df.agg(column_names, *metric_arrays).select(
        F.inline(F.arrays_zip("column_name", *metrics))
    )


def null_columns(df: DataFrame) -> DataFrame:
    """Return the `null_count` and `null_rank` of each column that contains nulls, ranked by descending count."""
    counts = _aggregate_per_column(df, null_count="count(*) - count({0})").filter(
        "null_count > 0"
    )
    ranked = top_n_overall(
        counts, [F.desc("null_count"), "column_name"], len(df.columns), "null_rank"
    )
    return ranked.select("column_name", "null_count", "null_rank")


def null_histogram(df: DataFrame) -> DataFrame:
    """Count rows by their number of null fields."""
    counts = df.groupBy(count_missing_values(df).alias("null_count")).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn("field_count", F.lit(len(df.columns)))


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (`filled_count`) and approximate distinct count."""
    return _aggregate_per_column(
        df, filled_count="count({0})", distinct_estimate=_DISTINCT_ESTIMATE
    )


def compute_row_counts(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the total row count, the non-null count of `column` and the number of columns."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count(column_named(column)).alias("filled_count"),
    )
    return counts.withColumn("field_count", F.lit(len(df.columns)))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their counts of total rows, distinct rows and exact duplicates."""
    return (
        df.groupBy(*map(column_named, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .withColumn("exact_copies", F.col("row_count") - F.col("distinct_rows"))
    )
