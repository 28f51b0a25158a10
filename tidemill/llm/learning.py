"""Shared classifier training utilities: bounded sampling of labelled rows and gradient descent."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.ranking import first_per_key
from tidemill.workspace import materialize

_HASH_RANGE = 2**62
_MOMENTUM = 0.9


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`. Prefiltering keeps the final sort small."""
    fraction = min(2 * (max_rows + 100) / max(df.count(), 1), 1)
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a materialized sample of at most `max_rows` documents with `doc_id`, `text` and a 0/1 `label`.

    Other labels, including null, are ignored. If an id has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    texts = docs.select("doc_id", F.col("text").cast("string"))
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        hash_sample(materialize(matched_labels, "labels"), "doc_id", max_rows)
    )
    return materialize(
        first_per_key(
            texts.join(sampled_labels, "doc_id"), ["doc_id"], [F.desc("text")]
        ),
        "examples",
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero over `total_steps`.

    `memory` is the exponential decay rate of the second moment estimate (beta2).
    """

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        total_steps: int,
        memory: float = 0.99,
    ):
        self._states = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rate = learning_rate
        self._steps = total_steps
        self._memory = memory
        self._done = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Apply one optimization step, given one gradient per parameter."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for (parameter, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self._memory) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - self._memory**self._done)) + 1e-8
            parameter -= (
                learning_rate * first_moment / (1 - _MOMENTUM**self._done) / denominator
            )
