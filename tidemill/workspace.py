"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources import filesystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Generate a unique temporary path under `spark.checkpoint.dir`."""
    parent = (
        _scope_folder.get()
        or f"{_get_shared_root(spark)}/tidemill-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back, using `session` if provided.

    This truncates lineage, enables column pruning in later steps, and gives the optimizer
    accurate size statistics.
    """
    spark = session or rows.sparkSession
    temp_path = new_temp_path(spark, label)
    rows.write.parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(temp_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the intermediate tables of a `with` block in a temporary directory that is deleted on exit."""
    temp_path = new_temp_path(spark, "scope")
    token = _scope_folder.set(temp_path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.remove_temp_folder(spark, temp_path)
