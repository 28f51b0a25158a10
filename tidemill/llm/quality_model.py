"""Document quality classifier: a two-layer network over pooled word vectors, calibrated with temperature scaling."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tidemill.llm.arrays import flatten_list_array
from tidemill.llm.documents import map_text_batches, with_struct_fields
from tidemill.llm.learning import Adam, sample_labelled_texts, sigmoid
from tidemill.llm.word_vectors import (
    POOLED_FEATURE_WEIGHTS,
    WordVectors,
    train_word_vectors,
)

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters for the quality classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to sample. Their pooled vectors are collected to the driver.
        calibration_share: Fraction of examples held out from training to fit the temperature.
        input_noise: Standard deviation of the Gaussian noise added to standardised inputs to reduce overfitting.
    """

    max_examples: int = 20_000
    calibration_share: float = 0.2
    hidden_units: int = 32
    steps: int = 2000
    batch_size: int = 256
    weight_decay: float = 1e-3
    input_noise: float = 0.3
    seed: int = 0


class MultilayerPerceptron:
    """Network with one ReLU hidden layer over standardised pooled vectors, trained on construction."""

    def __init__(
        self, inputs: np.ndarray, labels: np.ndarray, training: QualityTrainingConfig
    ):
        rng, (num_examples, num_features), hidden_units = (
            np.random.default_rng(training.seed),
            inputs.shape,
            training.hidden_units,
        )
        self._centre = inputs.mean(axis=0) if num_examples else 0
        self._scale = (
            inputs.std(axis=0).clip(1e-3) / POOLED_FEATURE_WEIGHTS
            if num_examples
            else 1
        )
        self._first = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
        self._first_bias = np.zeros(hidden_units)
        self._second = np.zeros(hidden_units)
        self._second_bias = np.zeros(1)

        optimizer = Adam(
            [self._first, self._first_bias, self._second, self._second_bias],
            0.01,
            training.steps,
        )
        standardised = (inputs - self._centre) / self._scale
        for _ in range(training.steps if num_examples else 0):
            batch_indices = rng.integers(num_examples, size=training.batch_size)
            batch = standardised[batch_indices] + rng.normal(
                0, training.input_noise, (len(batch_indices), num_features)
            )
            hidden, logits = self._forward(batch)
            logit_grads = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
            hidden_grads = np.outer(logit_grads, self._second) * (hidden > 0)
            optimizer.step(
                batch.T @ hidden_grads + training.weight_decay * self._first,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + training.weight_decay * self._second,
                logit_grads.sum(),
            )

    def _forward(self, standardised: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(standardised @ self._first + self._first_bias, 0)
        return hidden, hidden @ self._second + self._second_bias

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return self._forward((inputs - self._centre) / self._scale)[1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy. Platt's label smoothing keeps the optimum finite."""
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: (np.logaddexp(0, logits / t) - targets * logits / t).sum(),
        )
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Trained and calibrated document quality classifier."""

    word_vectors: WordVectors
    network: MultilayerPerceptron
    temperature: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score` (probability of high quality) and `predicted` (1 if `score >= threshold`, else 0).

        Scores depend only on the text, which is not truncated. Null, empty or blank text scores 0.
        Duplicate rows get identical results. Existing columns with the same names are overwritten.
        """

        def score_texts(texts: list[str]) -> dict:
            pooled = self.word_vectors.pool(texts)
            scores = sigmoid(self.network.logits(pooled) / self.temperature).round(
                9
            ) * (pooled[:, -1] > 0)
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return with_struct_fields(
            docs, map_text_batches("text", score_texts, "score double, predicted int")
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityClassifier:
    """Train word vectors on all documents and the network on the labelled ones.

    `labels` maps `doc_id` to `label`, where 1 means high quality. If there are no labels, every text
    with at least one token scores 0.5.
    """
    word_vectors = train_word_vectors(docs)
    pooled = map_text_batches(
        "text",
        lambda texts: {"pooled": list(word_vectors.pool(texts))},
        "pooled array<double>",
    )
    examples_df = sample_labelled_texts(docs, labels, training.max_examples)
    table = (
        examples_df.select("doc_id", "label", pooled["pooled"].alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    inputs = flatten_list_array(table["pooled"])[1].reshape(
        -1, len(POOLED_FEATURE_WEIGHTS)
    )
    targets = table["label"].to_numpy()

    shuffled_indices = np.random.default_rng(training.seed).permutation(len(targets))
    holdout_indices, train_indices = np.split(
        shuffled_indices, [int(len(targets) * training.calibration_share)]
    )
    network = MultilayerPerceptron(
        inputs[train_indices], targets[train_indices], training
    )
    return QualityClassifier(
        word_vectors,
        network,
        fit_temperature(
            network.logits(inputs[holdout_indices]), targets[holdout_indices]
        ),
    )
