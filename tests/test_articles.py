"""Tests for the article collection, article search and the vector index."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_sorted_rows, read_table_rows
from tidemill.operators import clustering
from tidemill.operators.distribution import tiled_join
from tidemill.plans.articles import keyword_search, vector_index
from tidemill.sources.tables import read_table

VECTOR_SCHEMA = "ref_id string, dense_vector array<float>"


def is_valid_vector(vector) -> bool:
    return (
        vector is not None
        and len(vector) == 1024
        and all(value is not None and math.isfinite(value) for value in vector)
    )


def expected_violations(row: dict) -> list[str]:
    max_lengths = {
        "ref_id": 256,
        "article_title": 512,
        "summary": 1000,
        "publisher_name": 128,
        "authors_list": 100,
        "mesh_terms": 50,
    }
    violations = {
        name for name, limit in max_lengths.items() if len(row[name] or "") > limit
    }
    for name, limit in (("authors_list", 256), ("mesh_terms", 128)):
        violations |= {name for entry in row[name] or [] if len(entry or "") > limit}
    violations |= {"ref_id"} if row["ref_id"] is None else set()
    return sorted(
        violations
        if is_valid_vector(row["dense_vector"])
        else violations | {"dense_vector"}
    )


def read_unit_vectors(data_dir) -> dict[str, np.ndarray]:
    rows = sorted(
        read_table_rows(data_dir, "articles"), key=lambda row: row["insert_seq"]
    )
    latest_vectors = {
        row["ref_id"]: row["dense_vector"] for row in rows if row["ref_id"] is not None
    }
    return {
        ref_id: np.array(vector) / np.linalg.norm(vector)
        for ref_id, vector in latest_vectors.items()
        if is_valid_vector(vector) and any(vector)
    }


def test_ivf_assignments_are_consistent_with_centroids(spark, data_dir):
    vectors = read_unit_vectors(data_dir)
    ref_ids, list_ids, similarities, sizes = zip(
        *collect_sorted_rows(vector_index.article_vector_lists(spark, data_dir))
    )
    assert list(ref_ids) == sorted(vectors)
    target_num_lists = math.ceil(math.sqrt(len(ref_ids)))
    counts_by_list = Counter(list_ids)
    assert (
        set(list_ids) <= set(range(target_num_lists))
        and len(counts_by_list) >= target_num_lists / 2
    )
    assert list(sizes) == [counts_by_list[list_id] for list_id in list_ids]
    unit_vectors = np.array([vectors[ref_id] for ref_id in ref_ids])
    centroids = np.array(
        [
            unit_vectors[np.array(list_ids) == list_id].mean(axis=0)
            for list_id in counts_by_list
        ]
    )
    cosines = unit_vectors @ centroids.T / np.linalg.norm(centroids, axis=1)
    centroid_indices = [list(counts_by_list).index(list_id) for list_id in list_ids]
    np.testing.assert_allclose(
        similarities, cosines[np.arange(len(ref_ids)), centroid_indices], atol=1e-9
    )
    assert np.mean(cosines.max(axis=1) <= np.array(similarities) + 1e-9) >= 0.9


def test_each_training_iteration_uses_all_vectors(spark, monkeypatch):
    original_list_sums = clustering.list_sums
    vector_counts = []

    def record_vector_count(*args):
        vector_counts.append(
            original_list_sums(*args).agg(F.sum("list_size")).first()[0]
        )
        return original_list_sums(*args)

    monkeypatch.setattr(clustering, "list_sums", record_vector_count)
    vectors_df = spark.range(70_000, numPartitions=20).select(
        F.array(F.sin("id"), F.cos("id")).alias("dense_vector")
    )
    assert len(vector_index._fit_ivf_centroids(vectors_df, 8)) == 8
    assert len(vector_counts) > 1 and set(vector_counts) == {70_000}


def test_skewed_join_key_is_distributed_across_partitions(spark):
    term = F.when(F.col("id") % 3 == 0, "common").otherwise(F.concat(F.lit("t"), "id"))
    articles_df = spark.range(900).select(
        F.col("id").alias("ref_id"), term.alias("term")
    )
    requests_df = articles_df.withColumnRenamed("ref_id", "request_id")
    joined_df = tiled_join(articles_df, requests_df, "term", "ref_id", "request_id", 30)
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300**2 + 600
        and max(partition_sizes) < sum(partition_sizes) / 4
    )

    texts_df = articles_df.selectExpr(
        "ref_id", "term AS article_title", "'every every' AS summary"
    )
    matches_df = keyword_search.find_keyword_matches(
        texts_df,
        requests_df.selectExpr("request_id", "term || ' every' AS query_text"),
        30,
    )
    assert_rows(matches_df.groupBy("score").count(), [(3, 300**2 + 600)])
