"""Split documents into overlapping chunks for embedding and retrieval."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import tokens
from tidemill.operators.distribution import repartition_if_small
from tidemill.operators.models import ModelResponseCache, ModelLoader, Quota
from tidemill.operators.nearest import dense_cosine, nearest
from tidemill.sources.tables import read_table
from tidemill.sources.versioned import VersionedTable
from tidemill.workspace import new_temp_path

# Chunk size and overlap between consecutive chunks, in tokens.
CHUNK_TOKENS = 512
OVERLAP_TOKENS = 100

# Number of chunks returned per query, and the maximum cosine distance for a match.
CHUNK_TOP_K = 3
MAX_CHUNK_DISTANCE = 0.5


def chunk_documents(
    documents: DataFrame, size: int = CHUNK_TOKENS, overlap: int = OVERLAP_TOKENS
) -> DataFrame:
    """Split documents into chunks of whitespace-delimited tokens, one row per chunk.

    Every token belongs to at least one chunk, and no chunk is fully contained in the previous one.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            "The overlap must be smaller than the chunk size, and not negative."
        )
    num_tokens = F.size("tokens")
    starts = F.sequence(
        F.lit(0), F.greatest(num_tokens - overlap - 1, F.lit(0)), F.lit(size - overlap)
    )

    def build_chunk(start: Column, chunk_no: Column) -> Column:
        return F.struct(
            chunk_no.alias("chunk_no"),
            "source",
            start.alias("start_token"),
            F.least(num_tokens - start, F.lit(size)).alias("token_count"),
            F.concat_ws(" ", F.slice("tokens", start + 1, size)).alias("chunk_text"),
        )

    tokenized = documents.withColumn("tokens", tokens(F.col("text")))
    return tokenized.select(
        "doc_id", F.inline(F.transform(F.when(num_tokens > 0, starts), build_chunk))
    )


def with_chunk_key(chunks: DataFrame) -> DataFrame:
    """Add `place`, a composite key that identifies a chunk and sorts by document and position."""
    return chunks.withColumn("place", F.struct("doc_id", "chunk_no"))


def get_passages_within_distance(
    hits: DataFrame, chunks: DataFrame, max_distance: float
) -> DataFrame:
    """Filter hits (keyed by `item_id` and `place`) by cosine distance and join each chunk's source and text."""
    filtered_hits = hits.filter(1 - F.col("score") <= max_distance).select(
        "*", "place.*"
    )
    return filtered_hits.join(chunks, ["doc_id", "chunk_no"]).select(
        "item_id", "hit_rank", "doc_id", "chunk_no", "source", "chunk_text", "score"
    )


class Corpus(VersionedTable):
    """A versioned table of document chunks."""

    def add(self, documents: DataFrame) -> None:
        """Upsert documents (`doc_id`, `source`, `text`), replacing all existing chunks with the same `doc_id`."""
        chunks = chunk_documents(repartition_if_small(documents))
        self.replace(
            self._without(documents).unionByName(chunks) if self.exists() else chunks
        )

    def remove(self, documents: DataFrame) -> None:
        """Delete all chunks of the given documents, matched on `doc_id`."""
        self.replace(self._without(documents))

    def embedded(self, encoder: ModelResponseCache) -> DataFrame:
        """Return the chunks with an `embedding` column. The model is called only for uncached texts."""
        return encoder.with_embeddings(self.read(), "chunk_text")

    def search(
        self,
        queries: DataFrame,
        encoder: ModelResponseCache,
        count: int = CHUNK_TOP_K,
        max_distance: float = MAX_CHUNK_DISTANCE,
    ) -> DataFrame:
        """Return the nearest chunks to each query (`item_id`, `text`) by cosine similarity of their embeddings."""
        chunk_vectors = (
            with_chunk_key(self.embedded(encoder)).select("place", "embedding").dropna()
        )
        query_vectors = (
            encoder.with_embeddings(queries, "text")
            .select("item_id", "embedding")
            .dropna()
        )
        hits = nearest(
            chunk_vectors,
            query_vectors,
            "place",
            "item_id",
            dense_cosine("embedding"),
            count,
        )
        return get_passages_within_distance(hits, self.read(), max_distance)

    def _without(self, documents: DataFrame) -> DataFrame:
        return self.read().join(documents, "doc_id", "left_anti")


def _import_corpus(spark: SparkSession, data_dir: str, folder: str) -> Corpus:
    corpus = Corpus(spark, f"{folder}/chunks")
    corpus.add(read_table(spark, data_dir, "documents"))
    return corpus


def corpus_chunks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import the documents into a corpus table as 512-token chunks with a 100-token overlap."""
    folder = folder or new_temp_path(spark, "corpus")
    return _import_corpus(spark, data_dir, folder).read()


def corpus_chunk_embeddings(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader,
    quota: Quota = Quota(),
    folder: str | None = None,
) -> DataFrame:
    """Embed every document chunk with a pretrained model, subject to `quota`, and return the stored vectors."""
    folder = folder or new_temp_path(spark, "corpus")
    encoder = ModelResponseCache(load_model, f"{folder}/vectors", quota)
    return (
        _import_corpus(spark, data_dir, folder)
        .embedded(encoder)
        .select("doc_id", "chunk_no", "source", "embedding")
    )
