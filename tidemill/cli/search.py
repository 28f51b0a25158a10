"""Commands for vector indexing, search and model inference. `model` is the path to a JSON config file."""

from pyspark.sql import SparkSession

from tidemill.cli.arguments import write_or_show, load_answer_store
from tidemill.plans.articles.collection import embed_articles, load_collection
from tidemill.plans.articles.vector_index import (
    MAX_LISTS,
    DEFAULT_NUM_PROBES,
    VectorIndex,
)
from tidemill.plans.articles.vector_search import HITS
from tidemill.plans.corpus.chunks import CHUNK_TOP_K, MAX_CHUNK_DISTANCE, Corpus
from tidemill.plans.web.businesses import MAX_CHUNK_CHARS, profile_businesses
from tidemill.plans.web.sites import chunk_site_texts
from tidemill.sources.versioned import VersionedTable


def load_articles(
    spark: SparkSession,
    submissions: str,
    collection: str,
    rejects: str,
    model: str | None = None,
) -> None:
    """Recreate the article collection from a Parquet table of submissions, embedding them if a model is given."""
    submissions_df = spark.read.parquet(submissions)
    if model:
        submissions_df = embed_articles(submissions_df, load_answer_store(model))
    outcomes_df = load_collection(
        submissions_df,
        VersionedTable(spark, collection),
        VersionedTable(spark, rejects),
    )
    outcomes_df.groupBy("outcome").count().show()


def build_index(
    spark: SparkSession, collection: str, index: str, max_lists: int = MAX_LISTS
) -> None:
    """Build and save a vector index of the article collection."""
    VectorIndex(spark, index).build(VersionedTable(spark, collection).read(), max_lists)


def search_index(
    spark: SparkSession,
    index: str,
    requests: str,
    model: str | None = None,
    hits: int = HITS,
    probes: int = DEFAULT_NUM_PROBES,
    output: str | None = None,
) -> None:
    """Run a Parquet table of requests against a saved vector index, embedding the query text if a model is given."""
    requests_df = spark.read.parquet(requests)
    if model:
        requests_df = load_answer_store(model).with_embeddings(
            requests_df.drop("dense_vector"), "query_text", "dense_vector"
        )
    write_or_show(VectorIndex(spark, index).search(requests_df, hits, probes), output)


def import_corpus(
    spark: SparkSession, documents: str, corpus: str, model: str | None = None
) -> None:
    """Add a Parquet table of documents to a corpus as chunks, and embed the new chunks if a model is given."""
    chunk_store = Corpus(spark, corpus)
    chunk_store.add(spark.read.parquet(documents))
    if model:
        chunk_store.embedded(load_answer_store(model))


def remove_from_corpus(spark: SparkSession, documents: str, corpus: str) -> None:
    """Delete the corpus documents whose doc_id appears in a Parquet table."""
    Corpus(spark, corpus).remove(spark.read.parquet(documents))


def search_corpus(
    spark: SparkSession,
    corpus: str,
    queries: str,
    model: str,
    hits: int = CHUNK_TOP_K,
    max_distance: float = MAX_CHUNK_DISTANCE,
    output: str | None = None,
) -> None:
    """Retrieve the nearest chunks for each query in a Parquet table with item_id and text columns."""
    write_or_show(
        Corpus(spark, corpus).search(
            spark.read.parquet(queries), load_answer_store(model), hits, max_distance
        ),
        output,
    )


def profile_sites(
    spark: SparkSession,
    pages: str,
    model: str,
    output: str,
    part_characters: int = MAX_CHUNK_CHARS,
    pages_per_site: int | None = None,
) -> None:
    """Use a language model to generate a business profile for each site in a Parquet table of pages."""
    chunks_df = chunk_site_texts(
        spark.read.parquet(pages), part_characters, pages_per_site
    )
    write_or_show(
        profile_businesses(chunks_df, load_answer_store(model, texts_per_request=1)),
        output,
    )


COMMANDS = (
    load_articles,
    build_index,
    search_index,
    import_corpus,
    remove_from_corpus,
    search_corpus,
    profile_sites,
)
