"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

The model is a logistic regression over word, stem and bigram counts. Each labelled sentence containing
an identity term is paired with copies that substitute other terms, and training penalises score differences
within each pair (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).
Weights are non-negative, so padding a toxic text cannot lower its score.
"""

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import nested, reduce_runs, flatten_list_array
from tidemill.llm.documents import map_text_batches, text_slices, with_struct_fields
from tidemill.llm.learning import Adam, sample_labelled_texts, sigmoid
from tidemill.llm.words import tokenize_words
from tidemill.workspace import materialize

# Identity terms covering sexual orientation, gender, origin, religion, age and disability.
IDENTITY_TERMS = tuple(
    """gay lesbian bisexual queer homosexual heterosexual transgender trans nonbinary woman women man men female male
    black white asian african european american latino latina hispanic indian chinese mexican arab indigenous
    immigrant immigrants refugee refugees muslim muslims jewish jew jews christian christians catholic hindu
    buddhist sikh atheist elderly young blind deaf disabled autistic""".split()
)

# Prefixes of these lengths serve as stems, so inflected forms of a word share features.
_STEM_LENGTHS = range(3, 9)

# Cap on each feature's count within a single text.
_MAX_COUNT = 3

# Candidate features must exceed this ratio of toxic to non-toxic frequency.
_MIN_LIFT = 2

_SENTENCE_BREAK = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. The three `max_*` limits bound the data collected to the driver.

    Attributes:
        max_examples: Maximum number of labelled documents to sample.
        max_features: Maximum number of features to select, ranked by log-likelihood ratio.
        max_pairs: Maximum number of distinct counterfactual deltas to penalise, most frequent first.
        swaps: Number of counterfactual copies of each sentence that contains an identity term.
        pairing: Weight of the mean squared logit difference; 0 disables counterfactual logit pairing.
        par_evidence: Log-likelihood ratio at which a feature's L1 penalty coefficient is 1. The penalty
            falls with the square of the ratio, so spurious features get no weight.
    """

    max_examples: int = 20_000
    max_features: int = 2048
    max_pairs: int = 100_000
    identity_terms: Sequence[str] = IDENTITY_TERMS
    swaps: int = 3
    pairing: float = 1.0
    par_evidence: float = 8.0
    steps: int = 400


def _extract_features(
    texts: list[str], features: pd.Index | None = None
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the hashed `features` (default: all observed) and their occurrences as per-text bounds and feature IDs."""
    words = tokenize_words(texts)
    (unique_indices, vocab_ids), (bigram_starts, bigrams) = (
        words.vocabulary(),
        words.windows(2),
    )
    starts = words.starts[unique_indices]
    ends = words.ends[unique_indices]
    # Invert whole-word hashes to distinguish them from identical stems. Stems longer than the word stay zero.
    word_features = np.zeros((len(unique_indices), 1 + len(_STEM_LENGTHS)), np.int64)
    word_features[:, 0] = ~words.hashes[unique_indices].view(np.int64)
    for column, length in enumerate(_STEM_LENGTHS, 1):
        long_enough = np.flatnonzero(ends - starts >= length)
        stems = words.hash_stretches(starts[long_enough], starts[long_enough] + length)
        word_features[long_enough, column] = stems.view(np.int64)
    if features is None:
        features = pd.Index(
            np.concatenate([word_features[word_features != 0], bigrams.view(np.int64)])
        ).unique()

    word_features = features.get_indexer(word_features.ravel()).reshape(
        word_features.shape
    )
    matched_indices = np.flatnonzero((word_features >= 0).any(axis=1)[vocab_ids])
    word_keys = (
        words.owners[matched_indices, None] << 32
        | word_features[vocab_ids[matched_indices]]
    )
    keys = np.append(
        word_keys,
        words.owners[bigram_starts] << 32
        | features.get_indexer(bigrams.view(np.int64)),
    )
    keys = np.sort(keys[keys >= 0])
    keys = np.delete(keys, np.flatnonzero(keys[_MAX_COUNT:] == keys[:-_MAX_COUNT]))
    return (
        features,
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
        keys & 0xFFFFFFFF,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in text_slices(
                batch["text"].filter(batch["label"].to_numpy() == label), 2**20
            ):
                features, _, feature_ids = _extract_features(texts)
                counts = np.bincount(feature_ids, minlength=len(features))
                yield pa.record_batch(
                    {
                        "feature": features.to_numpy(),
                        "times": counts,
                        "toxic": counts * label,
                    }
                )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the features most strongly associated with toxic examples, and their log-likelihood ratios."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    feature_count = F.col("times")
    toxic_count = F.col("toxic")
    aggregations = F.sum(feature_count).alias("times"), F.sum(toxic_count).alias(
        "toxic"
    )
    partial_counts = examples.mapInArrow(
        _count_features, "feature bigint, times bigint, toxic bigint"
    )
    counts = materialize(
        partial_counts.groupBy("feature").agg(*aggregations), "feature-counts"
    )
    total, total_toxic = (
        F.lit(float(value or 0)) for value in counts.agg(*aggregations).first()
    )

    split_log_likelihood = log_likelihood(toxic_count, feature_count) + log_likelihood(
        total_toxic - toxic_count, total - feature_count
    )
    candidates = counts.where(
        (toxic_count > 1)
        & (
            toxic_count * (total - total_toxic)
            > _MIN_LIFT * (feature_count - toxic_count) * total_toxic
        )
    )
    scored = candidates.select(
        "feature",
        (split_log_likelihood - log_likelihood(total_toxic, total)).alias("evidence"),
    )
    top_features = (
        scored.orderBy(F.desc("evidence"), "feature").limit(max_features).toArrow()
    )
    return (
        pd.Index(top_features["feature"].to_numpy()),
        top_features["evidence"].to_numpy(),
    )


def generate_counterfactuals(
    text: str, terms: Sequence[str], swaps: int
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing any of `terms` with `swaps` copies in which those terms are randomly resampled."""
    if not terms:
        return
    term_pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, terms))})\b")
    for sentence in filter(term_pattern.search, _SENTENCE_BREAK.split(text.lower())):
        rng = random.Random(sentence)
        for _ in range(swaps):
            yield sentence, term_pattern.sub(lambda _: rng.choice(terms), sentence)


def _compute_counterfactual_deltas(
    examples: DataFrame, features: pd.Index, training: ToxicityTrainingConfig
) -> pa.Table:
    """Return the features `lost` and `gained` by swapping identity terms, with the number of `pairs` per delta."""

    def compute_deltas(text: str) -> list[tuple]:
        sentences = [
            sentence
            for pair in generate_counterfactuals(
                text, training.identity_terms, training.swaps
            )
            for sentence in pair
        ]
        if not sentences:
            return []
        _, bounds, feature_ids = _extract_features(sentences, features)
        counts = [
            Counter(feature_ids[start:end].tolist()) for start, end in pairwise(bounds)
        ]
        return [
            ([*(old - new).elements()], [*(new - old).elements()])
            for old, new in zip(counts[::2], counts[1::2])
        ]

    schema = "changes array<struct<lost: array<int>, gained: array<int>>>"
    deltas = map_text_batches(
        "text", lambda texts: {"changes": list(map(compute_deltas, texts))}, schema
    )["changes"]
    delta_counts = (
        examples.select(F.inline_outer(deltas))
        .groupBy("lost", "gained")
        .agg(F.count("lost").alias("pairs"))
    )
    return (
        delta_counts.orderBy(F.desc("pairs"), "lost", "gained")
        .limit(training.max_pairs)
        .toArrow()
    )


class _SparseCountMatrix:
    """A sparse count matrix stored as a list of column indices per row."""

    def __init__(self, rows: pa.ChunkedArray, num_columns: int):
        (self._bounds, self._columns), self._width = (
            flatten_list_array(rows),
            num_columns,
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, column_weights.take(self._columns), self._bounds)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, np.repeat(row_weights, np.diff(self._bounds)), self._width
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained logistic regression model: hashed `features`, their `weights` and a `bias` term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0) columns.

        The score depends only on the text, which is not truncated. Null or empty text gets the model's
        minimum score. Duplicate rows get identical results, and existing output columns are overwritten.
        """
        features = pd.Index(self.features)

        def score_texts(texts: list[str]) -> dict:
            _, bounds, feature_ids = _extract_features(texts, features)
            scores = sigmoid(
                reduce_runs(np.add, self.weights[feature_ids], bounds) + self.bias
            )
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return with_struct_fields(
            docs, map_text_batches("text", score_texts, "score double, predicted int")
        )


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityClassifier:
    """Train on the documents whose `doc_id` has a `label` (1 = toxic). If there are none, every score is 0.5."""
    examples = sample_labelled_texts(docs, labels, training.max_examples)
    features, llr_scores = _select_features(examples, training.max_features)
    extracted = map_text_batches(
        "text",
        lambda texts: {"has": nested(*_extract_features(texts, features)[1:])},
        "has array<int>",
    )
    table = (
        examples.select("doc_id", "label", extracted["has"].alias("has"))
        .toArrow()
        .sort_by("doc_id")
    )
    deltas = _compute_counterfactual_deltas(examples, features, training)

    feature_matrix, lost, gained = (
        _SparseCountMatrix(rows, len(features))
        for rows in (table["has"], deltas["lost"], deltas["gained"])
    )
    targets = table["label"].to_numpy()
    pair_counts = deltas["pairs"].to_numpy()
    pair_weights = (
        training.pairing * len(targets) * pair_counts / max(pair_counts.sum(), 1)
    )
    l1_penalties = (training.par_evidence / llr_scores.clip(1e-3)) ** 2
    weights = np.zeros(len(features))
    bias = np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)])
    optimizer = Adam([weights, bias], 0.2, training.steps)
    for _ in range(training.steps):
        errors = sigmoid(feature_matrix.row_sums(weights) + bias) - targets
        pair_grads = (
            2 * pair_weights * (gained.row_sums(weights) - lost.row_sums(weights))
        )
        optimizer.step(
            feature_matrix.column_sums(errors)
            + gained.column_sums(pair_grads)
            - lost.column_sums(pair_grads)
            + l1_penalties,
            errors.sum(),
        )
        weights.clip(0, out=weights)
    return ToxicityClassifier(
        features.to_numpy()[weights > 0], weights[weights > 0], bias.item()
    )
