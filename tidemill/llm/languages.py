"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then finds the best label sequence, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    TimeMajorLayout,
    nested,
    reduce_runs,
    run_bounds,
    top_bits,
)
from tidemill.llm.documents import map_text_batches, text_slices, with_struct_fields
from tidemill.llm.words import TokenizedTexts

UNDETERMINED = "und"

# A model takes half a megabyte per language, so exceeding this limit is treated as a labelling error.
MAX_LANGUAGES = 256

# Code point ranges of the major scripts. All other letters share a single fallback script.
SCRIPTS = {
    "Latin": ((0x0000, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_NGRAM_WIDTHS = (1, 2, 3, 4)
_NGRAM_HASH_BITS = 17

# Each language's count vector holds the n-gram hash buckets, followed by one word count per script.
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_TOTAL_BUCKETS = _NGRAM_BUCKETS + len(SCRIPTS) + 2

# A language is considered to use a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.02

# Smoothing weight of the all-language n-gram distribution, to account for names and quotations.
_BORROWED_SHARE = 0.01

_IMPOSSIBLE_SCORE = -1e4


def script_of(character: str) -> int:
    """Return the 1-based script id of a letter, or 0 for any other character."""
    if not character.isalpha():
        return 0
    matches = (
        i
        for i, ranges in enumerate(SCRIPTS.values(), 1)
        for low, high in ranges
        if low <= ord(character) <= high
    )
    return next(matches, len(SCRIPTS) + 1)


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's total score, minus a penalty per label switch.

    `scores` has one row per label and one column per position; `bounds` delimits the sequences.
    """
    layout = TimeMajorLayout(bounds)
    path_scores = scores.take(layout.order, axis=1)
    for previous, current in layout.steps():
        previous_scores = path_scores[:, previous]
        previous_scores -= np.maximum.reduce(previous_scores)
        path_scores[:, current] += np.maximum(previous_scores, -switch_penalty)
    path_scores = layout.restore(path_scores)

    # Backtrack: a span starts at the latest position where switching to its label scored better than staying.
    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = path_scores[:, :-1] < -switch_penalty
    seq_starts = bounds[:-1][np.diff(bounds) > 0]
    span_ends = bounds[1:][np.diff(bounds) > 0] - 1
    is_span_start[:, seq_starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(path_scores.shape[1], dtype=np.int32), axis=1
    )
    start_labels = np.full(path_scores.shape[1], -1)
    while len(span_ends):
        labels = path_scores[:, span_ends].argmax(axis=0)
        starts = backpointers[labels, span_ends]
        start_labels[starts] = labels
        seq_starts, span_ends = (
            seq_starts[starts > seq_starts],
            starts[starts > seq_starts] - 1,
        )
    starts = np.flatnonzero(start_labels >= 0)
    return np.repeat(start_labels[starts], np.diff(starts, append=len(start_labels)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(_TOTAL_BUCKETS, np.int64)
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), 2**21
            ):
                words = TokenizedTexts(texts, script_of, str.lower)
                unique_indices, vocab_ids = words.vocabulary()
                word_counts = np.bincount(vocab_ids)
                np.add.at(
                    counts[_NGRAM_BUCKETS:], words.kinds[unique_indices], word_counts
                )
                for word_ids, hashes in words.character_grams(
                    unique_indices, _NGRAM_WIDTHS
                ):
                    np.add.at(
                        counts,
                        top_bits(hashes, _NGRAM_HASH_BITS),
                        word_counts[word_ids],
                    )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "cell": buckets,
                    "times": counts[buckets],
                }
            )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    Attributes:
        languages: Language labels in descending order of training text volume. Earlier labels win ties.
        gram_scores: Log probability of each n-gram hash bucket, per language.
        written_in: Boolean mask of the scripts each language uses.
        switch_penalty: Penalty for switching language between adjacent words.
        max_word_evidence: Cap on the log-odds one word can contribute against a language that uses its script.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray
    switch_penalty: float = 15.0
    max_word_evidence: float = 8.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `lang_spans` (`lang`, plus `start` and `end` in code points) to each row.

        The prediction is the language with the most letters. The score, from 0 to 1, is its fraction
        of the letters, with each span weighted by its confidence. Null texts and texts without letters
        get "und", a score of 0 and no spans. Words in an unseen script take their neighbours' language.
        Duplicate rows get identical results. Existing columns with the same names are overwritten.
        """
        schema = "lang_pred string, score double, lang_spans array<struct<lang: string, start: bigint, end: bigint>>"
        return with_struct_fields(
            docs,
            map_text_batches(
                "text", self._identify, schema, 2**25 // (len(self.languages) + 8)
            ),
        )

    def _word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return log-odds per language and word, relative to the most likely language using the word's script."""
        unique_indices, vocab_ids = words.vocabulary()
        scores = np.zeros((len(self.languages), len(unique_indices)), np.float32)
        for word_ids, hashes in words.character_grams(unique_indices, _NGRAM_WIDTHS):
            buckets = top_bits(hashes, _NGRAM_HASH_BITS)
            for lang_scores, gram_scores in zip(scores, self.gram_scores):
                lang_scores += np.bincount(
                    word_ids, gram_scores.take(buckets), len(unique_indices)
                ) / len(_NGRAM_WIDTHS)
        is_candidate = (self.written_in | ~self.written_in.any(axis=0))[
            :, words.kinds[unique_indices]
        ]
        scores -= scores.max(axis=0, where=is_candidate, initial=-np.inf)
        return np.where(
            is_candidate, scores.clip(-self.max_word_evidence), _IMPOSSIBLE_SCORE
        ).take(vocab_ids, axis=1)

    def _identify(self, texts: list[str]) -> dict:
        words = TokenizedTexts(texts, script_of, str.lower)
        scores = self._word_scores(words)
        labels = viterbi_decode(scores, words.bounds, self.switch_penalty)
        span_bounds = run_bounds(words.owners * len(self.languages) + labels)
        text_indices = words.owners[span_bounds[:-1]]
        labels = labels[span_bounds[:-1]]

        span_scores = reduce_runs(np.add, scores.T, span_bounds)
        confidence = np.exp(
            span_scores[np.arange(len(labels)), labels]
            - np.logaddexp.reduce(span_scores, axis=1)
        )
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(self.languages)))
        span_letters = reduce_runs(np.add, words.ends - words.starts, span_bounds)
        np.add.at(letter_counts, (text_indices, labels), span_letters)
        np.add.at(weighted_counts, (text_indices, labels), span_letters * confidence)

        names = np.array(self.languages, object)
        predicted = letter_counts.argmax(axis=1)
        totals = letter_counts.sum(axis=1)
        fields = {
            "lang": pa.array(names[labels], pa.string()),
            **words.span_of(span_bounds[:-1], span_bounds[1:] - 1),
        }
        return {
            "lang_pred": np.where(totals > 0, names[predicted], UNDETERMINED),
            "score": (
                weighted_counts[np.arange(len(texts)), predicted] / totals.clip(1)
            ).clip(0, 1),
            "lang_spans": nested(np.searchsorted(span_bounds, words.bounds), fields),
        }


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a model from the n-gram and script counts of every `text` with a non-null `lang`.

    If there are no labelled rows, the model predicts "und" for every text.
    """
    labelled = docs.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = languages or [UNDETERMINED]
    indexed = labelled.withColumn(
        "lang", F.array_position(F.lit(languages), F.col("lang")) - 1
    )
    grouped = indexed.mapInArrow(
        _count_ngrams, "lang bigint, cell bigint, times bigint"
    ).groupBy("lang", "cell")
    lang_ids, buckets, bucket_counts = (
        column.to_numpy() for column in grouped.agg(F.sum("times")).toArrow().columns
    )
    counts = np.zeros((len(languages), _TOTAL_BUCKETS), np.float32)
    counts[lang_ids, buckets] = bucket_counts

    order = np.argsort(-counts.sum(axis=1), kind="stable")
    ngram_probs, script_probs = (
        part / part.sum(1, keepdims=True).clip(1)
        for part in np.hsplit(counts[order], [_NGRAM_BUCKETS])
    )
    smoothed = (
        ngram_probs + _BORROWED_SHARE * ngram_probs.mean(axis=0) + np.float32(1e-9)
    )
    return LanguageIdentifier(
        tuple(languages[i] for i in order),
        np.log(smoothed),
        script_probs >= _MIN_SCRIPT_SHARE,
    )
