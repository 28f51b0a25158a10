"""Spherical k-means. Vectors stay on the executors; only the k centroids are collected and broadcast."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.matrices import as_matrix, as_vectors, unit_rows
from tidemill.session import configure_for_wide_rows

# Limits the centroid broadcast to 16 MB at 1,024 doubles per centroid.
MAX_CENTROIDS = 2048

# At 1,024 doubles per vector, a slice takes 4 MB and its similarities to `MAX_CENTROIDS` centroids take 8 MB.
_SLICE_ROWS = 512

_SUMS_SCHEMA = "list_no int, list_size bigint, total array<double>"


def _slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array],
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split batches into zero-copy slices of at most `_SLICE_ROWS` rows."""
    return (
        batch.slice(start, _SLICE_ROWS)
        for batch in batches
        for start in range(0, len(batch), _SLICE_ROWS)
    )


def _sum_by_cluster(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum chunks of (cluster ids, counts, vectors) into one row per cluster."""
    sizes, totals = Counter(), defaultdict(float)
    for cluster_ids, counts, vectors in chunks:
        for cluster_id in np.unique(cluster_ids):
            sizes[cluster_id] += counts[cluster_ids == cluster_id].sum()
            totals[cluster_id] += vectors[cluster_ids == cluster_id].sum(axis=0)
    if sizes:
        columns = [
            pa.array(sizes.keys(), pa.int32()),
            list(sizes.values()),
            as_vectors(np.stack([*totals.values()])),
        ]
        yield pa.record_batch(columns, ["list_no", "list_size", "total"])


def _merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_by_cluster(
        (
            sums["list_no"].to_numpy(),
            sums["list_size"].to_numpy(),
            as_matrix(sums["total"]),
        )
        for sums in _slice_batches(batches)
    )


def list_sums(
    vectors: DataFrame, column: str, centres: np.ndarray | None = None
) -> DataFrame:
    """Return the count (`list_size`) and sum (`total`) of unit vectors per `list_no`, pre-aggregated in each task.

    Each vector is assigned to its nearest centroid, or to its existing `list_no` if `centres` is omitted.
    Partial sums are merged on the executors.
    """

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unit_vectors = unit_rows(as_matrix(batch[column]))
        cluster_ids = (
            batch["list_no"].to_numpy()
            if centres is None
            else (unit_vectors @ centres.T).argmax(axis=1)
        )
        return cluster_ids, np.ones(len(unit_vectors), dtype=np.int64), unit_vectors

    configure_for_wide_rows(vectors.sparkSession)
    partials = vectors.mapInArrow(
        lambda batches: _sum_by_cluster(map(assign, _slice_batches(batches))),
        _SUMS_SCHEMA,
    )
    return partials.repartition("list_no").mapInArrow(_merge_sums, _SUMS_SCHEMA)


def compute_centroids(vectors: DataFrame, column: str) -> DataFrame:
    """Return the `list_size` and `centre` (mean of the unit vectors) for each `list_no`."""
    centroid = F.transform("total", lambda value: value / F.col("list_size")).alias(
        "centre"
    )
    return list_sums(vectors.select("list_no", column), column).select(
        "list_no", "list_size", centroid
    )


def _select_initial_centroids(
    vectors: DataFrame, column: str, count: int
) -> np.ndarray:
    """Select the `count` distinct vectors with the smallest hashes. Finding the cutoff shuffles only the hashes."""
    hashed = vectors.withColumn("draw", F.xxhash64(column))
    hash_cutoff = hashed.select("draw").distinct().orderBy("draw").take(count)[-1].draw
    sample = (
        hashed.filter(F.col("draw") <= hash_cutoff).dropDuplicates(["draw"]).toArrow()
    )
    return unit_rows(as_matrix(sample.sort_by("draw")[column]))


def fit_centroids(
    vectors: DataFrame,
    column: str,
    count: int,
    max_iterations: int = 15,
    tolerance: float = 0.005,
) -> np.ndarray:
    """Fit up to `count` unit-length centroids to a non-empty DataFrame and return them as the rows of a matrix.

    Each iteration scans all vectors and collects one sum per centroid. Training stops when the relative
    improvement in total cosine similarity between vectors and their centroids is at most `tolerance`.
    """
    if count > MAX_CENTROIDS:
        raise ValueError(f"At most {MAX_CENTROIDS} centres can be learned.")
    vectors = vectors.select(column)
    centroids = _select_initial_centroids(vectors, column, count)
    score = 0.0
    for _ in range(max_iterations):
        sums = list_sums(vectors, column, centroids).toArrow()
        totals = as_matrix(sums["total"])
        centroids[sums["list_no"].to_numpy()] = unit_rows(totals)
        previous_score = score
        score = np.linalg.norm(totals, axis=1).sum()
        if score - previous_score <= tolerance * score:
            break
    return centroids


def find_nearest_centroids(
    spark: SparkSession, vector: Column, centres: np.ndarray, count: int
) -> Column:
    """Return the indices of the `count` unit-length centroids nearest to `vector`, nearest first."""
    centroids_bc = configure_for_wide_rows(spark).sparkContext.broadcast(centres)

    def rank_slice(vectors: pa.Array) -> pa.Array:
        similarities = unit_rows(as_matrix(vectors)) @ centroids_bc.value.T
        if count == 1:
            return as_vectors(
                similarities.argmax(axis=1, keepdims=True).astype(np.int32)
            )
        return as_vectors(
            np.argsort(-similarities, kind="stable")[:, :count].astype(np.int32)
        )

    def rank_batch(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays([*map(rank_slice, _slice_batches([vectors]))])

    return F.arrow_udf(rank_batch, "array<int>")(vector)


def cosine_to_centroid(
    spark: SparkSession, vector: Column, centre_no: Column, centres: np.ndarray
) -> Column:
    """Return the cosine similarity between `vector` and the unit-length centroid at index `centre_no`."""
    centroids_bc = configure_for_wide_rows(spark).sparkContext.broadcast(centres)

    def score_slice(vectors: pa.Array, indices: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i",
                unit_rows(as_matrix(vectors)),
                centroids_bc.value[indices.to_numpy()],
            )
        )

    def score_batch(vectors: pa.Array, indices: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [*map(score_slice, _slice_batches([vectors]), _slice_batches([indices]))]
        )

    return F.arrow_udf(score_batch, "double")(vector, centre_no)
