"""Existence, first-match and paginated lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import like_ignoring_case
from tidemill.operators.paging import page
from tidemill.sources.tables import read_table


def customer_first_match(
    spark: SparkSession,
    data_dir: str,
    segment: str = "BUILDING",
    balance_below: float = 1000,
) -> DataFrame:
    """Summarize a segment's low-balance customers per nation: whether any exist, their count, and the first by key."""
    matches = (
        read_table(spark, data_dir, "customer")
        .filter(
            (F.col("c_mktsegment") == segment) & (F.col("c_acctbal") < balance_below)
        )
        .groupBy(F.col("c_nationkey").alias("n_nationkey"))
        .agg(
            F.count("*").alias("match_count"),
            F.min(F.struct("c_custkey", "c_name")).alias("first"),
        )
    )
    return (
        read_table(spark, data_dir, "nation")
        .join(matches, "n_nationkey", "left")
        .select(
            "n_nationkey",
            F.col("first").isNotNull().alias("has_match"),
            F.coalesce("match_count", F.lit(0)).alias("match_count"),
            "first.*",
        )
    )


def part_name_page(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = "%Gear%",
    page_no: int = 1,
    page_size: int = 2,
) -> DataFrame:
    """Return one page (0-based) of the parts whose name matches a LIKE pattern, with the total match count."""
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    matching_parts = (
        parts
        if pattern is None
        else parts.filter(like_ignoring_case(F.col("p_name"), pattern))
    )
    total_matches = matching_parts.agg(F.count("*")).scalar().alias("total_matches")
    return page(matching_parts, ["p_partkey"], page_no, page_size, first_page=0).select(
        *parts.columns, total_matches
    )
