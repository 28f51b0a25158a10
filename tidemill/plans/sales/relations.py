"""Parent-child queries over customers and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.filters import build_equality_filter
from tidemill.operators.nesting import (
    child_pages,
    with_child_count,
    with_children,
    with_parent,
)
from tidemill.sources.tables import read_table


def order_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer and that customer's nation as nested structs, which are null if unmatched."""
    orders, customers, nations = (
        read_table(spark, data_dir, name) for name in ("orders", "customer", "nation")
    )
    owners = with_parent(
        customers,
        "c_nationkey",
        nations,
        "n_nationkey",
        ["n_nationkey", "n_name"],
        "home",
    )
    enriched_orders = with_parent(
        orders,
        "o_custkey",
        owners,
        "c_custkey",
        ["c_custkey", "c_name", "home"],
        "owner",
    )
    return enriched_orders.select("o_orderkey", "o_totalprice", "owner")


def customer_orders_nested(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "F",
    priority: str | None = None,
) -> DataFrame:
    """Return each customer with an array of their orders that match the filters, empty if none match."""
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    orders = read_table(spark, data_dir, "orders").filter(
        build_equality_filter(o_orderstatus=status, o_orderpriority=priority)
    )
    return with_children(
        customers,
        "c_custkey",
        orders,
        "o_custkey",
        ["o_orderkey", "o_totalprice"],
        "matching_orders",
    )


def customer_order_pages(
    spark: SparkSession, data_dir: str, page_size: int = 10
) -> DataFrame:
    """Paginate each customer's order history, for histories too large to return as a single array."""
    orders = read_table(spark, data_dir, "orders").filter(
        F.col("o_custkey").isNotNull()
    )
    return child_pages(
        orders, "o_custkey", ["o_orderkey", "o_totalprice"], "page_orders", page_size
    )


def customer_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's orders and line items, defaulting to zero."""
    customers, orders, line_items = (
        read_table(spark, data_dir, name) for name in ("customer", "orders", "lineitem")
    )
    counts = (
        with_child_count(orders, "o_orderkey", line_items, "l_orderkey", "lines")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(F.count("*").alias("order_count"), F.sum("lines").alias("line_count"))
    )
    customer_names = customers.select("c_custkey", "c_name")
    return customer_names.join(counts, "c_custkey", "left").fillna(
        {"order_count": 0, "line_count": 0}
    )
