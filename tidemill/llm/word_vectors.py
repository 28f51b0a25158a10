"""Word vectors trained by random indexing (Kanerva, Kristoferson and Holst, 2000), with per-document pooling.

Every token has a fixed sparse random index vector. Its word vector is the sum of its neighbours' index
vectors across the corpus, so training takes a single pass and partial sums can be merged across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import nested, top_bits, flatten_list_array
from tidemill.llm.documents import text_slices
from tidemill.llm.words import TokenizedTexts

DIMENSIONS = 64

# Tokens are hashed into 2**_HASH_BITS buckets, which bounds the model size regardless of vocabulary size.
_HASH_BITS = 15

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_INDEX_SIGNS = (1, -1, 1, -1)

# Token distances at which pooling computes cosine similarity, as a measure of topical coherence.
_DISTANCES = (1, 2, 4)

# The mean vector is downweighted because it has many dimensions that each carry little signal.
POOLED_FEATURE_WEIGHTS = np.array([0.25] * DIMENSIONS + [1.0] * (len(_DISTANCES) + 2))

# Pool this many tokens at a time to bound memory usage on long texts.
_POOL_CHUNK_SIZE = 4096

# Per-task partial sums are split into this many stripes, which are merged independently.
_NUM_STRIPES = 256


def _tokenize(texts: list[str]) -> TokenizedTexts:
    """Split texts into alphanumeric runs and symbol runs. Case is preserved because all-caps text is a useful signal."""
    return TokenizedTexts(
        texts, lambda character: 0 if character.isspace() else 1 + character.isalnum()
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(2**_HASH_BITS * DIMENSIONS, np.int64)
    for texts in (texts for batch in batches for texts in text_slices(batch["text"])):
        tokens = _tokenize(texts)
        row_offsets = top_bits(tokens.hashes, _HASH_BITS) * DIMENSIONS
        # The low bytes of a token's hash give the non-zero positions of its index vector.
        hash_bytes = (
            tokens.hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        )
        for offset in _CONTEXT_OFFSETS:
            targets = np.flatnonzero(
                tokens.owners[: -abs(offset)] == tokens.owners[abs(offset) :]
            ) + max(-offset, 0)
            target_offsets = row_offsets[targets]
            context_bytes = hash_bytes.take(targets + offset, axis=0)
            for column, sign in enumerate(_INDEX_SIGNS):
                # Rotate the index vectors of right-context tokens by one position to encode word order.
                np.add.at(
                    sums,
                    target_offsets
                    + (context_bytes[:, column] + (offset > 0)) % DIMENSIONS,
                    sign,
                )
    if sums.any():
        bounds = np.arange(_NUM_STRIPES + 1) * (len(sums) // _NUM_STRIPES)
        yield pa.record_batch(
            {"stripe": np.arange(_NUM_STRIPES), "sums": nested(bounds, sums)}
        )


def _merge_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        stripe = batch["stripe"][:1]
        total = total + flatten_list_array(batch["sums"])[1].reshape(
            len(batch), -1
        ).sum(axis=0)
    yield pa.record_batch({"stripe": stripe, "sums": [total]})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per token hash bucket. Buckets unseen in training are zero."""

    vectors: np.ndarray

    def pool(self, texts: list[str]) -> np.ndarray:
        """Return each text's mean vector, its norm, mean cosine similarities of nearby tokens and log(1 + token count)."""
        tokens = _tokenize(texts)
        buckets = top_bits(tokens.hashes, _HASH_BITS)
        counts = np.diff(tokens.bounds)
        sums = np.zeros((len(texts), DIMENSIONS))
        cosine_sums = np.zeros((len(texts), len(_DISTANCES)))
        for text_id, (start, end) in enumerate(pairwise(tokens.bounds.tolist())):
            for chunk_start in range(start, end, _POOL_CHUNK_SIZE):
                vectors = self.vectors.take(
                    buckets[
                        chunk_start : min(
                            chunk_start + _POOL_CHUNK_SIZE + max(_DISTANCES), end
                        )
                    ],
                    axis=0,
                )
                sums[text_id] += vectors[:_POOL_CHUNK_SIZE].sum(axis=0)
                for column, distance in enumerate(_DISTANCES):
                    shifted = vectors[distance : distance + _POOL_CHUNK_SIZE]
                    cosine_sums[text_id, column] += np.vdot(
                        vectors[: len(shifted)], shifted
                    )
        means = sums / counts.clip(1)[:, None]
        coherence = cosine_sums / counts.clip(1)[:, None]
        return np.column_stack(
            [means, np.linalg.norm(means, axis=1), coherence, np.log1p(counts)]
        )


def train_word_vectors(docs: DataFrame) -> WordVectors:
    """Train word vectors by summing the context index vectors of every token in the `text` column."""
    schema = "stripe bigint, sums array<bigint>"
    partial_sums = docs.select(F.col("text").cast("string")).mapInArrow(
        _sum_contexts, schema
    )
    merged = (
        partial_sums.groupBy("stripe")
        .applyInArrow(_merge_stripe, schema)
        .toArrow()
        .sort_by("stripe")
    )
    vectors = _l2_normalize(
        np.resize(flatten_list_array(merged["sums"])[1], (2**_HASH_BITS, DIMENSIONS))
    )
    # Subtract the mean vector: frequent words co-occur with everything, so their direction is uninformative.
    seen = vectors.any(axis=1, keepdims=True)
    return WordVectors(
        _l2_normalize(vectors - seen * vectors.sum(axis=0) / max(seen.sum(), 1)).astype(
            np.float32
        )
    )
