"""TF-IDF vectors and sparse search.

Terms are stored as strings in a table, with no feature hashing and no limit on vocabulary size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import terms
from tidemill.operators.distribution import (
    TILE_ROWS,
    join_lookup,
    repartition_if_small,
    tiled_join,
)
from tidemill.operators.nearest import nearest, sparse_product
from tidemill.session import configure_for_wide_rows
from tidemill.workspace import materialize

# Minimum fraction of all vector entries for a term to count as common. Every Python worker loads the common terms,
# whose number, unlike the vocabulary size, stays bounded as the corpus grows. Other terms are too rare to be hot keys.
_COMMON_TERM_MIN_FRACTION = 2**-22

# Size limit for broadcasting the most common terms (about two million terms).
BROADCAST_BYTES = 64 * 2**20

# Columns of the broadcast lookup table, and the bytes per row excluding the term text.
_LOOKUP_COLUMNS = ("term", "term_no", "idf")
_LOOKUP_BYTES = 20

# Approximate number of term occurrences to vectorize at a time, since each needs tens of bytes of memory.
_SLICE_TERMS = 2**19

_ENTRY_TYPES = {
    "term": "string",
    "term_no": "bigint",
    "tf": "bigint",
    "weight": "double",
}
_SEARCH_FIELDS = ("term_no", "weight")


def fit_idf(texts: DataFrame) -> DataFrame:
    """Return each `term` in `text` with its document frequency `df` and `idf` = ln((1 + n) / (1 + df)) + 1."""
    num_docs = texts.count()
    return (
        repartition_if_small(texts.select("text"))
        .select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
        .withColumn("idf", F.log((1 + num_docs) / (1 + F.col("df"))) + 1)
    )


def _split_by_frequency(
    idf: DataFrame, budget_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the vocabulary into the common terms that fit in `budget_bytes` and the rest (None if empty)."""
    # Estimate sizes per log2 bucket of document frequency, so at most 64 rows are collected.
    bucket = F.floor(F.log2("df"))
    size = F.sum(F.octet_length("term") + _LOOKUP_BYTES)
    bucket_stats = (
        idf.groupBy(bucket)
        .agg(size, F.max("df"), F.sum("df").alias("entries"))
        .collect()
    )
    min_doc_freq = _COMMON_TERM_MIN_FRACTION * sum(row.entries for row in bucket_stats)
    for bucket_id, bucket_bytes, max_doc_freq, _ in sorted(bucket_stats, reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0 or max_doc_freq < min_doc_freq:
            return idf.filter(bucket > bucket_id), idf.filter(bucket <= bucket_id)
    return idf, None


def _slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into contiguous slices of at most `_SLICE_TERMS` terms, not counting each slice's first row."""
    slice_ids = (
        np.cumsum(pc.list_value_length(batch["terms"]).fill_null(0).to_numpy())
        // _SLICE_TERMS
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]


def _build_term_lookup(batch: pa.RecordBatch, common_terms: pa.Table) -> pa.Table:
    """Combine the common terms with the batch's `rare_terms` column, if present."""
    if "rare_terms" not in batch.column_names:
        return common_terms
    rare_terms = pa.Table.from_struct_array(pc.list_flatten(batch["rare_terms"]))
    # Sort for a deterministic summation order, so identical texts get bit-identical weights.
    return pa.concat_tables(
        [common_terms, rare_terms.cast(common_terms.schema).sort_by("term_no")]
    )


def _compute_tfidf_vectors(
    term_lists: pa.Array, vocabulary: pa.Table, fields: Sequence[str]
) -> pa.Array:
    """Compute an L2-normalized TF-IDF vector for each term list, ignoring out-of-vocabulary terms."""
    encoded = pc.list_flatten(term_lists).dictionary_encode()
    # Index only this batch's terms. Indexing the full vocabulary would take several times its size in every task.
    lookup = vocabulary.filter(pc.is_in(vocabulary["term"], encoded.dictionary))
    lookup_indices = (
        pc.index_in(encoded.dictionary, lookup["term"])
        .fill_null(-1)
        .to_numpy()[encoded.indices.to_numpy()]
    )
    row_indices = np.asarray(pc.list_parent_indices(term_lists))
    pairs, tf = np.unique(
        (row_indices * len(lookup) + lookup_indices)[lookup_indices >= 0],
        return_counts=True,
    )
    row_indices, term_indices = np.divmod(pairs, len(lookup))
    weights = tf * lookup["idf"].to_numpy()[term_indices]
    computed = {
        "tf": tf,
        "weight": weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    }
    columns = [
        (
            computed[name]
            if name in computed
            else lookup[name].take(term_indices).combine_chunks()
        )
        for name in fields
    ]
    offsets = np.searchsorted(row_indices, np.arange(len(term_lists) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, fields)
    )


class Vocabulary:
    """A corpus's terms and IDF values, used to vectorize the `text` column of that corpus or any other table.

    Common terms account for nearly all occurrences and would skew a join, so they are broadcast
    up to `broadcast_bytes`. The remaining terms are looked up with a shuffle join.
    """

    def __init__(self, idf: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        indexed_terms = materialize(
            idf.withColumn("term_no", F.monotonically_increasing_id()), "idf"
        )
        self._common, self._rare = _split_by_frequency(indexed_terms, broadcast_bytes)
        self._lookup = idf.sparkSession.sparkContext.broadcast(
            self._common.select(*_LOOKUP_COLUMNS).toArrow()
        )

    def vectors(
        self, texts: DataFrame, text_id: str, fields: Sequence[str] = _SEARCH_FIELDS
    ) -> DataFrame:
        """Return each text's sparse `vector`, with an L2-normalized TF-IDF `weight` per in-vocabulary term."""
        common_terms = self._lookup

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sub_batch in _slice_batch(batch):
                    vectors = _compute_tfidf_vectors(
                        sub_batch["terms"],
                        _build_term_lookup(sub_batch, common_terms.value),
                        fields,
                    )
                    yield pa.record_batch(
                        {text_id: sub_batch[text_id], "vector": vectors}
                    )

        configure_for_wide_rows(texts.sparkSession)
        entry_schema = ", ".join(f"{name}: {_ENTRY_TYPES[name]}" for name in fields)
        schema = texts.select(
            text_id, F.lit(None).cast(f"array<struct<{entry_schema}>>").alias("vector")
        ).schema
        return self._term_lists(texts, text_id).mapInArrow(vectorize_batches, schema)

    def weights(self, texts: DataFrame, text_id: str) -> DataFrame:
        """Explode the vectors into one row per text and `term`, with its `tf` and `weight`."""
        return self.vectors(texts, text_id, ["term", "tf", "weight"]).select(
            text_id, F.inline("vector")
        )

    def search(
        self,
        texts: DataFrame,
        queries: DataFrame,
        text_id: str,
        query_id: str,
        count: int,
    ) -> DataFrame:
        """Return the top `count` texts per query, with the inner product of their vectors as `score`.

        Texts are vectorized in the Python worker that scores them. A separate step would need a second worker per task.
        """
        common_terms = self._lookup

        def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors = [
                _compute_tfidf_vectors(
                    sub_batch["terms"],
                    _build_term_lookup(sub_batch, common_terms.value),
                    _SEARCH_FIELDS,
                )
                for sub_batch in _slice_batch(batch)
            ]
            return pa.record_batch({"vector": pa.concat_arrays(vectors)})

        query_vectors = materialize(self.vectors(queries, query_id), "queries")
        items = self._term_lists(texts, text_id)
        scorer = replace(
            sparse_product("vector"),
            inputs=items.drop(text_id).columns,
            prepare=vectorize_batch,
        )
        return nearest(items, query_vectors, text_id, query_id, scorer, count)

    def _term_lists(self, texts: DataFrame, text_id: str) -> DataFrame:
        enriched = self._with_rare_terms(texts.select(text_id, "text"), text_id)
        return enriched.withColumn("terms", terms(F.col("text"))).drop("text")

    def _with_rare_terms(self, texts: DataFrame, text_id: str) -> DataFrame:
        if self._rare is None:
            return repartition_if_small(texts)
        # Ids may be null or duplicated, so hash the text too. A hash collision only adds unused lookup terms.
        join_key = F.xxhash64(text_id, "text")
        rare_terms = (
            repartition_if_small(texts)
            .withColumn("_text_key", join_key)
            .select(
                "_text_key",
                F.explode(F.array_distinct(terms(F.col("text")))).alias("term"),
            )
            .join(F.broadcast(self._common.select("term")), "term", "left_anti")
            .join(self._rare, "term")
            .groupBy("_text_key")
            .agg(F.collect_set(F.struct(*_LOOKUP_COLUMNS)).alias("rare_terms"))
        )
        return (
            texts.withColumn("_text_key", join_key)
            .join(rare_terms, "_text_key", "left")
            .drop("_text_key")
        )


def find_similar_texts(
    texts: DataFrame, queries: DataFrame, text_id: str, query_id: str, count: int
) -> DataFrame:
    """Return the top `count` texts per query by cosine similarity (`score`), fitting TF-IDF on the texts only.

    Nearly every text shares a common term with every query, so joining their postings would approach a
    cross join. Vectors are scored in blocks instead, and only each block's top matches are emitted as rows.
    """
    return Vocabulary(fit_idf(texts)).search(texts, queries, text_id, query_id, count)


def compute_inner_products(
    requests: DataFrame,
    items: DataFrame,
    request_id: str,
    item_id: str,
    term_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the inner product (`score`) and `shared_terms` count for each request-item pair that shares a term.

    Both inputs are postings with a `weight` and at most one row per id and term. Frequent terms
    are joined in tiles of about `tile_rows` requests by `tile_rows` items.
    """
    request_postings = materialize(
        requests.select(request_id, term_col, F.col("weight").alias("request_weight")),
        "request-terms",
    )
    item_postings = join_lookup(
        items.select(item_id, term_col, "weight"),
        request_postings.select(term_col).distinct(),
        [term_col],
        "left_semi",
    )
    return (
        tiled_join(
            item_postings, request_postings, term_col, item_id, request_id, tile_rows
        )
        .groupBy(request_id, item_id)
        .agg(
            F.sum(F.col("weight") * F.col("request_weight")).alias("score"),
            F.count("*").alias("shared_terms"),
        )
    )
