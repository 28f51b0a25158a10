"""Rebuild key-value counters, lists and sets from the write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import is_full_match
from tidemill.operators.distribution import join_lookup
from tidemill.operators.nesting import sorted_lists
from tidemill.operators.numbering import add_group_row_numbers
from tidemill.plans.stores.writes import (
    WRITE_ORDER,
    is_after,
    is_op,
    filter_keyed_writes,
    write_order_key,
    read_store_writes,
)

_COUNTER_VALUE_REGEX = "-?[0-9]{1,18}"


def compute_counter_values(writes: DataFrame) -> DataFrame:
    """Sum each counter's last valid `set` and any later increments and decrements, and count the applied writes."""
    is_valid_set = is_op("set") & is_full_match(F.col("op_value"), _COUNTER_VALUE_REGEX)
    valid_writes = (
        filter_keyed_writes(writes)
        .filter(is_valid_set | is_op("incr", "decr"))
        .select(
            "item_key",
            *WRITE_ORDER,
            F.when(is_op("set"), F.col("op_value").try_cast("bigint")).alias(
                "assigned"
            ),
            F.when(is_op("incr"), 1).when(is_op("decr"), -1).alias("step"),
        )
    )
    last_sets = (
        valid_writes.filter(F.col("step").isNull())
        .groupBy("item_key")
        .agg(F.max(write_order_key()).alias("last_set"))
    )
    not_superseded = ~is_after(F.col("last_set"), write_order_key())
    return (
        join_lookup(valid_writes.distinct(), last_sets, ["item_key"])
        .groupBy("item_key")
        .agg(
            F.sum(F.when(not_superseded, F.coalesce("step", "assigned"))).alias(
                "counter_value"
            ),
            F.count("*").alias("applied"),
        )
    )


def get_list_elements(writes: DataFrame) -> DataFrame:
    """Return one row per appended element; `op_time` and `op_id` determine its position in the key's list."""
    appends = filter_keyed_writes(writes).filter(
        is_op("rpush") & F.col("op_value").isNotNull()
    )
    return appends.select("item_key", *WRITE_ORDER, "op_value").distinct()


def collect_list_values(writes: DataFrame) -> DataFrame:
    """Collect each list into an `elements` array, along with its length and the element at index 1."""
    appends = sorted_lists(
        get_list_elements(writes),
        "item_key",
        F.struct(*WRITE_ORDER, "op_value"),
        "appends",
    )
    return appends.select(
        "item_key", F.col("appends.op_value").alias("elements")
    ).withColumns(
        {
            "list_length": F.size("elements").cast("bigint"),
            "second_element": F.get("elements", 1),
        }
    )


def get_set_members(writes: DataFrame) -> DataFrame:
    """Return one row per key and distinct `member`."""
    additions = filter_keyed_writes(writes).filter(
        is_op("sadd") & F.col("op_value").isNotNull()
    )
    return additions.select("item_key", F.col("op_value").alias("member")).distinct()


def collect_set_values(writes: DataFrame) -> DataFrame:
    """Collect each set into a sorted `members` array, along with its member count."""
    sets = sorted_lists(get_set_members(writes), "item_key", F.col("member"), "members")
    return sets.withColumn("member_count", F.size("members").cast("bigint"))


def kv_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate set, increment and decrement operations into the final value of each counter."""
    return compute_counter_values(read_store_writes(spark, data_dir, "counters"))


def kv_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate append operations into an ordered list per key."""
    return collect_list_values(read_store_writes(spark, data_dir, "lists"))


def kv_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each list element a 0-based index, so that lists too large for one row can be read by index or range."""
    elements = get_list_elements(read_store_writes(spark, data_dir, "lists"))
    indexed = add_group_row_numbers(elements, ["item_key"], WRITE_ORDER, "list_index")
    return indexed.select("item_key", "list_index", F.col("op_value").alias("element"))


def kv_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate add operations into the distinct members of each key."""
    return collect_set_values(read_store_writes(spark, data_dir, "sets"))
