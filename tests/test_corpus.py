"""Test TF-IDF, chunking and retrieval against a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_rows,
    create_documents_df,
    get_final_plan,
    spy_on_udfs,
    collect_sorted_rows,
    read_table_rows,
    measure_peak_memory_mb,
)
from tidemill.models import hashed_encoder
from tidemill.operators.models import ModelResponseCache, Quota
from tidemill.operators.term_weights import Vocabulary, fit_idf, find_similar_texts
from tidemill.plans.corpus.chunks import (
    Corpus,
    chunk_documents,
    corpus_chunk_embeddings,
)
from tidemill.plans.corpus.tfidf import corpus_chunk_search
from tidemill.sources.tables import read_table

QUERY_SCHEMA = "item_id bigint, text string"


class ReferenceTfIdf:
    def __init__(self, texts: list):
        doc_freqs = Counter(term for text in texts for term in self.counts(text))
        self.idf = {
            term: math.log((1 + len(texts)) / (1 + count)) + 1
            for term, count in doc_freqs.items()
        }
        self.vectors = [self.vector(text) for text in texts]

    @staticmethod
    def counts(text) -> Counter:
        return Counter(re.findall(r"\w\w+", (text or "").lower()))

    def vector(self, text) -> dict[str, float]:
        weights = {
            term: count * self.idf[term]
            for term, count in self.counts(text).items()
            if term in self.idf
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def hits(self, query, top_k: int) -> list[tuple[int, int, float]]:
        query_vector = self.vector(query)
        scores = [
            sum(vector.get(term, 0) * query_vector[term] for term in query_vector)
            for vector in self.vectors
        ]
        ranked_indices = sorted(
            (i for i, score in enumerate(scores) if score),
            key=lambda i: -round(scores[i], 9),
        )
        return [
            (rank, i, scores[i])
            for rank, i in enumerate(ranked_indices[:top_k], start=1)
        ]


@pytest.fixture
def texts() -> list:
    """Generate texts with Zipf-distributed words. A third of the texts are duplicates of the first."""
    rng = random.Random(4)
    words = [f"wé{i}" for i in range(400)]
    samples = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 401)], k=12))
        for _ in range(80)
    ]
    return [*samples, *[samples[0]] * 40, None, "", "a b"]


def test_idf_counts_empty_documents_and_weights_are_l2_normalized(spark):
    documents_df = create_documents_df(spark, "Été for été, a", "ÉTÉ", "r2_j", "", None)
    common_idf = math.log(6 / 3) + 1
    rare_idf = math.log(6 / 2) + 1
    idf_df = fit_idf(documents_df)
    assert_rows(
        idf_df, [("été", 2, common_idf), ("for", 1, rare_idf), ("r2_j", 1, rare_idf)]
    )
    norm = math.hypot(2 * common_idf, rare_idf)
    expected = [
        (0, "été", 2, 2 * common_idf / norm),
        (0, "for", 1, rare_idf / norm),
        (1, "été", 1, 1.0),
        (2, "r2_j", 1, 1.0),
    ]
    assert_rows(Vocabulary(idf_df).weights(documents_df, "doc_id"), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1000, 10**6], ids=["joined", "split", "broadcast"]
)
def test_weights_are_independent_of_broadcast_threshold(spark, texts, broadcast_bytes):
    documents_df = create_documents_df(spark, *texts)
    reference = ReferenceTfIdf(texts)
    expected = [
        (doc_id, term, reference.counts(texts[doc_id])[term], weight)
        for doc_id, vector in enumerate(reference.vectors)
        for term, weight in vector.items()
    ]
    assert_rows(
        Vocabulary(fit_idf(documents_df), broadcast_bytes).weights(
            documents_df, "doc_id"
        ),
        expected,
    )


@pytest.mark.parametrize("documents", [10**7, 10**8])
def test_rare_terms_are_not_broadcast_as_corpus_grows(spark, monkeypatch, documents):
    frequent_terms_df = spark.createDataFrame(
        [("the", documents, 3.0)], "term string, df bigint, idf double"
    )
    idf_df = frequent_terms_df.union(
        spark.range(documents // 1000).selectExpr("'w' || id", "1L", "4D")
    )
    broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda table: broadcast_sizes.append(len(table)) or broadcast(table),
    )
    weights_df = Vocabulary(idf_df).weights(
        create_documents_df(spark, "the w9999 unknown", "w0"), "doc_id"
    )
    assert_rows(
        weights_df, [(0, "the", 1, 0.6), (0, "w9999", 1, 0.8), (1, "w0", 1, 1.0)]
    )
    assert broadcast_sizes == [1]


def test_rare_terms_are_preserved_for_null_or_duplicate_ids(spark, texts):
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    documents_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    reference = ReferenceTfIdf(texts)
    expected = [
        (doc_id, term, reference.counts(text)[term], weight)
        for doc_id, text in rows
        for term, weight in reference.vector(text).items()
    ]
    assert_rows(
        Vocabulary(fit_idf(documents_df), 1000).weights(documents_df, "doc_id"),
        expected,
    )


def test_large_vocabulary_is_not_indexed_per_task(spark, monkeypatch):
    idf_df = spark.range(300_000).selectExpr(
        "'w' || id AS term", "1L AS df", "2D AS idf"
    )
    udfs = spy_on_udfs(monkeypatch, type(idf_df), "mapInArrow")
    Vocabulary(idf_df).vectors(create_documents_df(spark), "doc_id", ["term", "weight"])
    batch = pa.record_batch(
        {"doc_id": [0, 1, 2], "terms": [["w299999", "unknown"], [], None]}
    )
    # Warm up before measuring: the first task in a process also loads the broadcast variable.
    list(udfs[0]([batch]))
    (result,), peak_mb = measure_peak_memory_mb(lambda: list(udfs[0]([batch])))
    assert result["vector"].to_pylist() == [
        [{"term": "w299999", "weight": 1.0}],
        [],
        [],
    ]
    assert peak_mb < 4


def test_large_batch_is_fully_vectorized_with_bounded_memory(spark, monkeypatch):
    idf_df = spark.createDataFrame(
        [("aa", 1, 3.0), ("bb", 1, 4.0)], "term string, df bigint, idf double"
    )
    udfs = spy_on_udfs(monkeypatch, type(idf_df), "mapInArrow")
    Vocabulary(idf_df).weights(create_documents_df(spark), "doc_id")
    term_counts = [*range(1, 1000), 300_000, *range(1000, 2000)]
    batch = pa.record_batch(
        {
            "doc_id": term_counts,
            "terms": [["aa", "bb"] * count for count in term_counts],
        }
    )
    result, peak_mb = measure_peak_memory_mb(
        lambda: pa.Table.from_batches(udfs[0]([batch]))
    )
    assert result["doc_id"].to_pylist() == term_counts
    entries = [
        {tuple(entry.values()) for entry in vector}
        for vector in result["vector"].to_pylist()
    ]
    assert entries == [
        {("aa", count, 0.6), ("bb", count, 0.8)} for count in term_counts
    ]
    assert peak_mb < 48


def test_text_search_is_exact_across_multiple_query_blocks(spark, texts):
    queries = list(enumerate([*texts, "unknown words", "WÉ399"] * 20))
    reference = ReferenceTfIdf(texts)
    hits_df = find_similar_texts(
        create_documents_df(spark, *texts),
        spark.createDataFrame(queries, QUERY_SCHEMA),
        "doc_id",
        "item_id",
        5,
    )
    assert_rows(
        hits_df,
        [
            (item_id, *hit)
            for item_id, query in queries
            for hit in reference.hits(query, 5)
        ],
    )


def test_text_search_uses_one_python_worker_per_task(spark, texts):
    queries_df = spark.createDataFrame([(7, texts[1])], QUERY_SCHEMA)
    hits_df = find_similar_texts(
        create_documents_df(spark, *texts), queries_df, "doc_id", "item_id", 5
    )
    assert get_final_plan(hits_df).count("MapInArrow") == 1
    assert_rows(hits_df, [(7, *hit) for hit in ReferenceTfIdf(texts).hits(texts[1], 5)])


def test_chunking_covers_all_tokens_without_redundant_chunks(spark):
    documents_df = create_documents_df(
        spark, None, " \t", "a", "a b\nc d", "a b c d e\xa0f"
    )
    expected = [
        (2, 0, 0, 1, "a"),
        (3, 0, 0, 4, "a b c d"),
        (4, 0, 0, 4, "a b c d"),
        (4, 1, 3, 2, "d e\xa0f"),
    ]
    assert_rows(
        chunk_documents(documents_df, size=4, overlap=1).drop("source"), expected
    )
    with pytest.raises(ValueError):
        chunk_documents(documents_df, size=4, overlap=4)


def test_corpus_search_reflects_upserts_and_deletes(spark, tmp_path):
    corpus = Corpus(spark, f"{tmp_path}/corpus")
    encoder = ModelResponseCache(
        hashed_encoder, f"{tmp_path}/vectors", Quota(requests_per_minute=None)
    )
    corpus.add(
        create_documents_df(spark, "old " * 600, "red apple", "blue sea", None, "?")
    )
    corpus.add(create_documents_df(spark, "green pear"))
    corpus.remove(spark.createDataFrame([(2,), (99,)], "doc_id bigint"))
    queries_df = spark.createDataFrame(
        list(enumerate(["old", "Apple, red", "blue sea", "pear green", None, ""])),
        QUERY_SCHEMA,
    )
    expected = [
        (1, 1, 1, 0, "test", "red apple", 1.0),
        (3, 1, 0, 0, "test", "green pear", 1.0),
    ]
    assert_rows(corpus.search(queries_df, encoder), expected)


def test_chunk_embeddings_match_encoded_chunk_text(spark, data_dir):
    chunks = collect_sorted_rows(
        chunk_documents(read_table(spark, data_dir, "documents"))
    )
    vectors = hashed_encoder()([chunk[-1] for chunk in chunks]).tolist()
    expected = [(*chunk[:3], vector) for chunk, vector in zip(chunks, vectors)]
    assert_rows(corpus_chunk_embeddings(spark, data_dir, hashed_encoder), expected)


def test_corpus_chunk_search(spark, data_dir):
    chunks = collect_sorted_rows(
        chunk_documents(read_table(spark, data_dir, "documents")).drop(
            "start_token", "token_count"
        )
    )
    reference = ReferenceTfIdf([chunk[-1] for chunk in chunks])
    expected = [
        (query["item_id"], rank, *chunks[chunk_index], score)
        for query in read_table_rows(data_dir, "benchmark")
        for rank, chunk_index, score in reference.hits(query["text"], 3)
        if score >= 0.5
    ]
    assert expected
    assert_rows(corpus_chunk_search(spark, data_dir), expected)
