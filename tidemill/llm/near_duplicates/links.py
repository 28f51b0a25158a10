"""Spanning forests and connected components of the links between documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.graphs import connected_components, label_local_components

LINK_SCHEMA = "src bigint, dst bigint"


def build_spanning_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to at most one link per id, pointing to the smallest id in its connected component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root_ids = ids[label_local_components(endpoints.reshape(2, -1), len(ids))]
    return pa.record_batch(
        {"src": ids[ids != root_ids], "dst": root_ids[ids != root_ids]}
    )


def find_connected_groups(links: DataFrame) -> DataFrame:
    """Return each linked `doc_id` with its connected component id as `group`."""
    return connected_components(links).select(
        F.col("node").alias("doc_id"), F.col("leader").alias("group")
    )
