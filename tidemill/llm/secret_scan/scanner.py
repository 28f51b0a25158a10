"""Secret detection using BIO (begin, inside, outside) token tagging."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.documents import map_text_batches
from tidemill.llm.expressions import mask_spans
from tidemill.llm.learning import hash_sample
from tidemill.llm.secret_scan.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from tidemill.llm.secret_scan.features import (
    FEATURE_BITS,
    token_features,
    tokenize,
    is_adjacent_to_previous,
)
from tidemill.llm.secret_scan.patterns import find_pattern_matches
from tidemill.llm.words import TokenizedTexts
from tidemill.workspace import materialize

TAGGED = "tagged"

# Longer examples are excluded from training to bound the sample size in bytes as well as rows.
MAX_EXAMPLE_CHARACTERS = 2000

_MIN_SECRET_LENGTH = 8


def _label_tokens(
    tokens: TokenizedTexts, secrets: list[list[dict] | None]
) -> np.ndarray:
    tags = np.full(len(tokens), OUTSIDE)
    for offset, spans in zip(tokens.text_starts, secrets):
        for span in spans or []:
            first_token = np.searchsorted(
                tokens.ends, offset + span["start"], side="right"
            )
            span_tags = tags[
                first_token : np.searchsorted(tokens.starts, offset + span["end"])
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return tags


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector that combines fixed regex patterns with a trained CRF tagger."""

    model: ChainModel

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` array of `kind`, `start` and `end` (code points, end-exclusive), sorted by start and kind.

        All regex matches are included. Tagger spans are added with kind "tagged" if they have at least
        eight characters and are not fully covered by regex matches; they never contain whitespace.
        Null or empty text has no spans. Duplicate rows get identical spans, and an existing `spans`
        column is overwritten.
        """
        return docs.withColumn("spans", self._spans())

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span in `text` with its kind. All other text, including nulls, is unchanged."""
        return docs.withColumn("text", mask_spans(F.col("text"), self._spans()))

    def _spans(self) -> Column:
        return map_text_batches(
            "text",
            self._scan,
            "spans array<struct<kind: string, start: bigint, end: bigint>>",
        )["spans"]

    def _scan(self, texts: list[str]) -> dict:
        tokens = tokenize(texts)
        spans = [
            [(kind, *match.span()) for kind, match in find_pattern_matches(text)]
            for text in texts
        ]
        covered = np.zeros(len(tokens.points), bool)
        for offset, text_spans in zip(tokens.text_starts, spans):
            for _, start, end in text_spans:
                covered[offset + start : offset + end] = True

        tags = self.model.decode(
            token_features(tokens, texts),
            tokens.bounds,
            is_adjacent_to_previous(tokens),
        )
        continues_span = np.zeros(len(tags) + 1, bool)
        continues_span[1:-1] = (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE)
        first_tokens, last_tokens = (
            np.flatnonzero((tags != OUTSIDE) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        for text_id, start, end in zip(
            tokens.owners[first_tokens],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ):
            if end - start >= _MIN_SECRET_LENGTH and not covered[start:end].all():
                spans[text_id].append(
                    (
                        TAGGED,
                        start - tokens.text_starts[text_id],
                        end - tokens.text_starts[text_id],
                    )
                )
        return {
            "spans": [
                sorted(text_spans, key=lambda span: span[1]) for text_spans in spans
            ]
        }


def train_secret_scanner(
    examples: DataFrame, max_examples: int = 5000, steps: int = 120, decay: float = 0.3
) -> SecretScanner:
    """Train a scanner on a sample of up to `max_examples` rows of `text` and `secrets` (`start`/`end` spans).

    With no training examples, the scanner reports only regex matches.
    """
    materialized = materialize(examples.select("text", "secrets"), "examples")
    eligible = materialized.filter(F.length("text") <= MAX_EXAMPLE_CHARACTERS)
    sample = hash_sample(eligible, "text", max_examples).toArrow().sort_by("text")
    texts = sample["text"].to_pylist()
    tokens = tokenize(texts)
    features = list(token_features(tokens, texts))
    tags = _label_tokens(tokens, sample["secrets"].to_pylist())
    return SecretScanner(
        ChainModel.fit(features, tags, tokens.bounds, 2**FEATURE_BITS, steps, decay)
    )
