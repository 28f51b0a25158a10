"""Route messages to queues by matching routing keys against topic bindings."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.arrays import labels_where
from tidemill.functions.topics import matches_topic
from tidemill.sources.messages import read_messages

# Topic binding patterns for each log queue.
LOG_BINDINGS = {
    "everything": ("#",),
    "kernel": ("kern.*",),
    "alerts": ("*.critical",),
    "oncall": ("kern.*", "*.critical"),
    "storage": ("app.db.#",),
    "failures": ("#.error",),
}


def route_by_topic(
    messages: DataFrame, bindings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per message and `queue_name` with at least one matching pattern, for batch or streaming input.

    The bindings are compiled into a column expression, so routing needs no join.
    """
    queue_conditions = {
        queue: reduce(
            or_,
            [matches_topic(F.col("routing_key"), pattern) for pattern in patterns],
            F.lit(False),
        )
        for queue, patterns in bindings.items()
    }
    return messages.select(
        F.explode(labels_where(queue_conditions)).alias("queue_name"),
        "message_id",
        "routing_key",
        "body",
    )


def log_queue_loads(
    spark: SparkSession,
    data_dir: str,
    bindings: Mapping[str, Sequence[str]] = LOG_BINDINGS,
) -> DataFrame:
    """Simulate routing the archived log and report message counts and body bytes per queue and routing key."""
    routed = route_by_topic(read_messages(spark, data_dir, "logs"), bindings)
    body_bytes = F.coalesce(F.sum(F.octet_length("body")), F.lit(0))
    return routed.groupBy("queue_name", "routing_key").agg(
        F.count("*").alias("messages"), body_bytes.alias("body_bytes")
    )
