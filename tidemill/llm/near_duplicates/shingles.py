"""Word shingle sets and MinHash signatures.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words, and a text with no words yields the empty set.
Shingles are identified by 64-bit hashes.
"""

from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column

from tidemill.llm.arrays import (
    lengths_to_bounds,
    distinct,
    mix64,
    nested,
    reduce_runs,
    window_hashes,
)
from tidemill.llm.documents import map_text_batches
from tidemill.llm.words import TokenizedTexts, ascii_lower, is_not_space

TOKEN_TYPE = np.dtype("<u4")


def _shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts, is_not_space, ascii_lower)
    shingle_hashes = window_hashes(words.hashes, shingle_words)
    return [
        (
            distinct(shingle_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else window_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def shingle_set(shingle_words: int) -> Column:
    """Return the distinct shingle hashes of the `text` column."""

    def compute_shingles(texts: list[str]) -> dict:
        sets = _shingle_sets(texts, shingle_words)
        return {
            "shingles": nested(
                lengths_to_bounds([len(hashes) for hashes in sets]),
                np.concatenate(sets).view(np.int64),
            )
        }

    return map_text_batches("text", compute_shingles, "shingles array<bigint>")[
        "shingles"
    ]


def set_summary(shingle_words: int, num_hashes: int, seed: int) -> Column:
    """Summarize the shingle set of `text` as `n_shingles`, a 128-bit `fingerprint` and a MinHash `signature`."""
    # Multiplying by an odd number permutes the 32-bit integers, and shingle hashes are already uniformly distributed.
    permutations = (
        mix64(np.arange(num_hashes) + seed * num_hashes).astype(TOKEN_TYPE) | 1
    )

    def summarize(texts: list[str]) -> dict:
        sets = _shingle_sets(texts, shingle_words)
        sizes = [len(hashes) for hashes in sets]
        bounds = lengths_to_bounds(sizes)
        shingles = np.concatenate(sets).astype(TOKEN_TYPE)
        signatures = np.column_stack(
            [
                reduce_runs(np.minimum, shingles * factor, bounds)
                for factor in permutations
            ]
        )
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
            ],
            "signature": [signature.tobytes() for signature in signatures],
        }

    return map_text_batches(
        "text", summarize, "n_shingles bigint, fingerprint binary, signature binary"
    )
