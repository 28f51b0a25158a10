"""Rule-based quality filtering on word count, repetition and compression ratio.

The compression ratio of prose falls in a band that depends mostly on its length. Text far below the band
is repetitive, and text far above it is noise or encoded data. The bands are calibrated on a corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import lengths_to_bounds, mix64, reduce_runs
from tidemill.llm.documents import map_text_batches, with_struct_fields
from tidemill.llm.words import ASCII_SPACE, TokenizedTexts, is_not_space

SYMBOLS = "#*$%&|<>"
CHUNK_BYTES = 1024

# Permissive defaults for prose in any language, as (size in bytes, min ratio, max ratio).
DEFAULT_COMPRESSION_LIMITS = (
    (32, 0.70, 1.60),
    (128, 0.48, 1.15),
    (512, 0.36, 0.95),
    (2048, 0.28, 0.80),
    (8192, 0.22, 0.72),
    (32768, 0.18, 0.68),
    (131072, 0.15, 0.66),
    (1048576, 0.12, 0.66),
)

# IQR multiplier for the Tukey fences, and the minimum band as multiples of the median.
# The minimum prevents a very uniform corpus from producing an overly narrow band.
_FENCE, _LEAST_BAND = 2.0, (0.88, 1.4)

# Bands are calibrated on log-spaced size classes, two per doubling, up to 1 MB.
_SIZE_CLASSES = 41

# Weight of the prior limits, as a pseudo-count of texts per size class.
_PRIOR_TEXTS = 20

_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, compression_ratio double, odd_chunk_share double"""


def _compression_ratios(contents: Sequence[bytes]) -> np.ndarray:
    """Return compressed size divided by original size for each input, or 1.0 if it is empty."""
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    return np.array(
        [
            len(compressor.compress(content)) / len(content) if content else 1.0
            for content in contents
        ]
    )


def _split_into_chunks(content: bytes) -> list[memoryview]:
    """Cover the content with the fewest evenly spaced, possibly overlapping chunks of `CHUNK_BYTES`.

    Content shorter than one chunk yields an empty list.
    """
    num_chunks = -(-len(content) // CHUNK_BYTES)
    last_start = len(content) - CHUNK_BYTES
    starts = (
        last_start * i // max(num_chunks - 1, 1)
        for i in range(num_chunks if last_start >= 0 else 0)
    )
    return [memoryview(content)[start : start + CHUNK_BYTES] for start in starts]


@dataclass(frozen=True)
class CompressionBands:
    """Minimum and maximum compression ratios at reference sizes in bytes, interpolated linearly in log size."""

    limits: tuple[tuple[float, float, float], ...] = DEFAULT_COMPRESSION_LIMITS

    def at(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed ratios for the given text sizes."""
        reference_sizes, min_ratios, max_ratios = np.array(self.limits).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(reference_sizes), min_ratios), np.interp(
            log_sizes, np.log(reference_sizes), max_ratios
        )


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_starts, hashes = words.windows(ngram_size)
    hashes += mix64(words.owners[ngram_starts])
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeat_starts = ngram_starts[np.append(order[duplicates], order[duplicates + 1])]
    is_covered = np.zeros(len(words), bool)
    for offset in range(ngram_size):
        is_covered[repeat_starts + offset] = True
    return reduce_runs(np.add, is_covered, words.bounds)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. Words are delimited by ASCII whitespace.

    Attributes:
        bands: Allowed compression ratios for the whole text and for each chunk of `CHUNK_BYTES`.
        min_words: Minimum word count.
        repeat_window: N-gram size, in words, used to detect repetition.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
        max_odd_chunk_share: Maximum fraction of chunks with a compression ratio outside the band.
    """

    bands: CompressionBands = CompressionBands()
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_odd_chunk_share: float = 0.3

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics, a `kept` flag and, for rejected rows, the `reason`.

        The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
        duplicate an earlier line), `n_repeat_words`, `base_failed` (word rules only),
        `compression_ratio` and `odd_chunk_share`. Null or empty text has no words and fails as too short.
        Thresholds are inclusive. Duplicate rows get identical results. Existing columns with the same
        names are overwritten.
        """
        return with_struct_fields(docs, self._verdict())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        return map_text_batches("text", self._judge_texts, _SCHEMA)

    def _odd_chunk_shares(self, contents: list[bytes]) -> np.ndarray:
        chunked = [_split_into_chunks(content) for content in contents]
        ratios = _compression_ratios([chunk for chunks in chunked for chunk in chunks])
        chunk_counts = [len(chunks) for chunks in chunked]
        min_ratio, max_ratio = self.bands.at(CHUNK_BYTES)
        return reduce_runs(
            np.add,
            (ratios < min_ratio) | (ratios > max_ratio),
            lengths_to_bounds(chunk_counts),
        ) / np.maximum(chunk_counts, 1)

    def word_faults(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return a boolean failure mask for each word rule, keyed by rejection reason."""
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * n_repeat_words > self.max_repeat_percent * n_words,
        }

    def _judge_texts(self, texts: list[str]) -> dict:
        words = TokenizedTexts(texts, is_not_space)
        contents = [text.encode() for text in texts]
        n_words = np.diff(words.bounds)
        n_repeat_words = _count_repeated_words(words, self.repeat_window)
        sizes = np.array([len(content) for content in contents])
        ratios = _compression_ratios(contents)
        (min_ratios, max_ratios), outlier_fractions = self.bands.at(
            sizes
        ), self._odd_chunk_shares(contents)
        failures = self.word_faults(n_words, n_repeat_words) | {
            "repetitive": ratios < min_ratios,
            "incompressible": ratios > max_ratios,
            "odd_chunks": outlier_fractions > self.max_odd_chunk_share,
        }
        symbol_positions = np.flatnonzero(words.per_character(SYMBOLS.__contains__))
        return {
            "n_words": n_words,
            "word_chars": reduce_runs(np.add, words.ends - words.starts, words.bounds),
            "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_starts)),
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": n_repeat_words,
            "base_failed": failures["too_short"] | failures["repeated_words"],
            "kept": ~np.any(list(failures.values()), axis=0),
            "reason": np.select(list(failures.values()), list(failures), None).tolist(),
            "compression_ratio": ratios,
            "odd_chunk_share": outlier_fractions,
        }


def _ratio_histogram(docs: DataFrame, rules: QualityRules) -> list[np.ndarray]:
    """Return arrays of size classes (two per doubling), ratios (three decimals) and text counts, by ascending ratio."""

    def compute_metrics(texts: list[str]) -> dict:
        words = TokenizedTexts(texts, is_not_space)
        contents = [text.encode() for text in texts]
        failures = rules.word_faults(
            np.diff(words.bounds), _count_repeated_words(words, rules.repeat_window)
        )
        ngram_starts, hashes = words.windows(rules.repeat_window)
        return {
            "family": reduce_runs(
                np.minimum,
                hashes.view(np.int64),
                np.searchsorted(ngram_starts, words.bounds),
            ),
            "size_class": np.rint(
                2 * np.log2([max(len(content), 1) for content in contents])
            ),
            "ratio": pa.array(
                _compression_ratios(contents).round(3),
                mask=np.any(list(failures.values()), axis=0),
            ),
        }

    metrics_df = docs.select(
        map_text_batches(
            "text", compute_metrics, "family bigint, size_class double, ratio double"
        ).alias("text")
    )
    valid_metrics = F.when(
        F.col("text.ratio").isNotNull(),
        F.struct(F.xxhash64("text"), "text.size_class", "text.ratio"),
    )
    deduplicated_df = metrics_df.groupBy("text.family").agg(
        F.min(valid_metrics).alias("text")
    )
    histogram = (
        deduplicated_df.groupBy("text.size_class", "text.ratio")
        .count()
        .toArrow()
        .drop_null()
        .sort_by("ratio")
    )
    return [column.to_numpy() for column in histogram.columns]


def calibrate_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return the rules with bands fitted to each size class's quartiles and blended with the existing bands.

    The corpus is not sampled. To keep low-quality text and duplicates from skewing the bands, texts that
    fail the word rules are excluded, the rest are deduplicated by minimum shingle hash, and each limit
    is smoothed with a rolling median over five size classes.
    """
    size_classes, ratios, counts = _ratio_histogram(docs, rules)
    sizes = 2 ** (np.arange(_SIZE_CLASSES) / 2)
    bands = np.column_stack(rules.bands.at(sizes))
    for size_class, band in enumerate(bands):
        in_class = size_classes == size_class
        if num_texts := counts[in_class].sum():
            q1, median, q3 = ratios[in_class][
                np.searchsorted(
                    np.cumsum(counts[in_class]), num_texts * np.arange(1, 4) / 4
                )
            ]
            margin = _FENCE * (q3 - q1)
            fences = min(q1 - margin, _LEAST_BAND[0] * median), max(
                q3 + margin, _LEAST_BAND[1] * median
            )
            band += (fences - band) * num_texts / (num_texts + _PRIOR_TEXTS)
    neighbours = (np.arange(_SIZE_CLASSES)[:, None] + np.arange(-2, 3)).clip(
        0, _SIZE_CLASSES - 1
    )
    limits = np.column_stack([sizes, np.median(bands[neighbours], axis=1)])
    return replace(rules, bands=CompressionBands(tuple(map(tuple, limits.tolist()))))
