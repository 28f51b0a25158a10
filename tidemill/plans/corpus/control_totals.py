"""Control totals for reconciling a vector table before and after a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.tables import read_table


def embedding_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every vector component plus its index, per label and overall.

    Unit vector components nearly cancel out, so the index is added to detect missing or truncated vectors.
    """
    scope = F.when(F.grouping("label") == 1, "all").otherwise("label")
    return (
        read_table(spark, data_dir, "embeddings")
        .select("label", F.posexplode("embedding").alias("index", "value"))
        .groupBy("label")
        .agg(
            F.count("value").alias("value_count"),
            F.sum(F.col("value").cast("double") + F.col("index")).alias("total"),
        )
        .rollup("label")
        .agg(
            scope.alias("scope"),
            F.sum("value_count").alias("value_count"),
            F.sum("total").alias("total"),
        )
        .select("scope", "label", "value_count", "total")
    )
