"""TF-IDF over the `documents` table, with no minimum or maximum document frequency cutoff."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.numbering import add_row_numbers
from tidemill.operators.term_weights import Vocabulary, fit_idf, find_similar_texts
from tidemill.plans.corpus.chunks import (
    CHUNK_TOP_K,
    MAX_CHUNK_DISTANCE,
    get_passages_within_distance,
    corpus_chunks,
    with_chunk_key,
)
from tidemill.sources.tables import read_table


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every term with its feature index, assigned in code point order, and its inverse document frequency."""
    idf = fit_idf(read_table(spark, data_dir, "documents"))
    return add_row_numbers(idf, ["term"], "term_index", start=0).select(
        "term", "term_index", "df", "idf"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized sparse TF-IDF vectors, returned as one row per document and term."""
    documents = read_table(spark, data_dir, "documents")
    return Vocabulary(fit_idf(documents)).weights(documents, "doc_id")


def tfidf_search(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Rank the documents for each query in the `benchmark` table."""
    documents = read_table(spark, data_dir, "documents")
    queries = read_table(spark, data_dir, "benchmark")
    return find_similar_texts(documents, queries, "doc_id", "item_id", count)


def corpus_chunk_search(
    spark: SparkSession,
    data_dir: str,
    count: int = CHUNK_TOP_K,
    max_distance: float = MAX_CHUNK_DISTANCE,
) -> DataFrame:
    """Retrieve the top `count` corpus chunks for each query, within a cosine distance of `max_distance`."""
    chunks = corpus_chunks(spark, data_dir)
    queries = read_table(spark, data_dir, "benchmark")
    texts = with_chunk_key(chunks).withColumnRenamed("chunk_text", "text")
    return get_passages_within_distance(
        find_similar_texts(texts, queries, "place", "item_id", count),
        chunks,
        max_distance,
    )
