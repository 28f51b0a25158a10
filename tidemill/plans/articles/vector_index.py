"""An inverted file (IVF) index that clusters article vectors into lists and searches only the nearest lists."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.clustering import (
    MAX_CENTROIDS,
    cosine_to_centroid,
    fit_centroids,
    compute_centroids,
    find_nearest_centroids,
)
from tidemill.operators.filters import filter_by_keys
from tidemill.operators.matrices import unit_rows
from tidemill.operators.nearest import nearest
from tidemill.plans.articles.collection import DIMENSION, read_articles
from tidemill.plans.articles.scoring import COSINE
from tidemill.plans.articles.vector_search import HITS, read_requests, searchable
from tidemill.sources.exports import create_overwrite_writer, write_parquet
from tidemill.workspace import cached, materialize, new_temp_path

MAX_LISTS = 1024
DEFAULT_NUM_PROBES = 10

_CENTROID_SCHEMA = "list_no int, list_size bigint, centre array<double>"
_MEMBER_SCHEMA = "ref_id string, dense_vector array<float>, list_no int"


def _fit_ivf_centroids(vectors: DataFrame, max_lists: int) -> np.ndarray:
    """Fit about sqrt(n) centroids for n vectors, capped at `max_lists`."""
    num_vectors = vectors.count()
    if num_vectors == 0:
        return np.zeros((1, DIMENSION))
    return fit_centroids(
        vectors, "dense_vector", min(max_lists, math.isqrt(num_vectors - 1) + 1)
    )


class VectorIndex:
    """An IVF index stored under `folder` as a `centres` table and a `lists` table partitioned by `list_no`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._centres_path = f"{folder}/centres"
        self._lists_path = f"{folder}/lists"

    def build(self, articles: DataFrame, max_lists: int = MAX_LISTS) -> "VectorIndex":
        """Fit centroids, write each searchable article to its nearest list, then write each list's mean vector."""
        with cached(searchable(articles).select("ref_id", "dense_vector")) as vectors:
            nearest_list = find_nearest_centroids(
                self.spark,
                F.col("dense_vector"),
                _fit_ivf_centroids(vectors, max_lists),
                1,
            )[0]
            # Rebalance to write few files per partition while still splitting skewed lists.
            members = vectors.withColumn("list_no", nearest_list).hint(
                "rebalance", "list_no"
            )
            create_overwrite_writer(members, self._lists_path).partitionBy(
                "list_no"
            ).save(format="parquet")
        write_parquet(
            compute_centroids(self.members(), "dense_vector"), self._centres_path
        )
        return self

    def centres(self) -> DataFrame:
        """Return the `list_size` and centroid (`centre`, the mean of its unit vectors) of each non-empty list."""
        return self.spark.read.schema(_CENTROID_SCHEMA).parquet(self._centres_path)

    def members(self) -> DataFrame:
        """Return each article's `ref_id`, `dense_vector` and `list_no`. Filtering on `list_no` prunes partitions."""
        return self.spark.read.schema(_MEMBER_SCHEMA).parquet(self._lists_path)

    def _directions(self) -> np.ndarray:
        """Return the L2-normalized centroids as a matrix indexed by `list_no`, with zero rows for empty lists."""
        centroids = {row.list_no: row.centre for row in self.centres().collect()}
        rows = [
            centroids.get(list_no, np.zeros(DIMENSION))
            for list_no in range(max(centroids, default=0) + 1)
        ]
        return unit_rows(np.array(rows))

    def assignments(self) -> DataFrame:
        """Return each article's list, its cosine `similarity` to that list's centroid, and the list size."""
        similarity = cosine_to_centroid(
            self.spark, F.col("dense_vector"), F.col("list_no"), self._directions()
        )
        assigned = self.members().select(
            "ref_id", "list_no", similarity.alias("similarity")
        )
        return assigned.join(self.centres(), "list_no").select(
            "ref_id", "list_no", "similarity", "list_size"
        )

    def search(
        self, requests: DataFrame, count: int = HITS, probes: int = DEFAULT_NUM_PROBES
    ) -> DataFrame:
        """Return each request's top `count` articles by exact cosine similarity within its `probes` nearest lists."""
        nearest_lists = find_nearest_centroids(
            self.spark, F.col("dense_vector"), self._directions(), probes
        )
        routed = searchable(requests).select(
            "request_id", "dense_vector", nearest_lists.alias("lists")
        )
        request_probes = materialize(routed, "probes").select(
            "request_id", "dense_vector", F.explode("lists").alias("list_no")
        )
        candidates = filter_by_keys(
            self.members(), "list_no", request_probes.select("list_no"), MAX_CENTROIDS
        )
        return nearest(
            candidates,
            request_probes,
            "ref_id",
            "request_id",
            COSINE,
            count,
            within="list_no",
        )


def article_vector_lists(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build an IVF index and return the list assignment of every searchable article."""
    folder = folder or new_temp_path(spark, "vector-index")
    return (
        VectorIndex(spark, folder).build(read_articles(spark, data_dir)).assignments()
    )


def article_probed_search(
    spark: SparkSession,
    data_dir: str,
    probes: int = DEFAULT_NUM_PROBES,
    folder: str | None = None,
) -> DataFrame:
    """Build and save an IVF index, then search it, probing only the lists nearest to each request."""
    folder = folder or new_temp_path(spark, "vector-index")
    index = VectorIndex(spark, folder).build(read_articles(spark, data_dir))
    return index.search(read_requests(spark, data_dir), probes=probes)
