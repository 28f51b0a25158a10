"""Token features for the secret tagger: token shape, neighbouring tokens and file style."""

from collections.abc import Iterator

import numpy as np

from tidemill.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    reduce_runs,
    top_bits,
)
from tidemill.llm.words import TokenizedTexts

FEATURE_BITS = 18

_NAME, _ASSIGNMENT, _QUOTE, _PUNCTUATION = range(1, 5)
_LOWER, _UPPER, _DIGIT, _OTHER, _NOT_ASCII, _NOT_HEX = (1 << bit for bit in range(6))

_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 32)
_CLASS_CHANGE_BIN_EDGES = (0.01, 0.15, 0.3, 0.45)
_ASSIGNMENT_SHARE_BIN_EDGES = (0.002, 0.03, 0.1)
_LINE_LENGTH_BIN_EDGES = (40, 120)


def _token_kind(character: str) -> int:
    if character.isspace():
        return 0
    if character.isalnum() or character in "+/_-":
        return _NAME
    return (
        _ASSIGNMENT
        if character in ":="
        else _QUOTE if character in "\"'`" else _PUNCTUATION
    )


def _character_class(character: str) -> int:
    base_class = (
        _LOWER * character.islower()
        | _UPPER * character.isupper()
        | _DIGIT * character.isdigit()
        or _OTHER
    )
    return (
        base_class
        | _NOT_ASCII * (not character.isascii())
        | _NOT_HEX * (character.lower() not in "0123456789abcdef-")
    )


def tokenize(texts: list[str]) -> TokenizedTexts:
    """Split texts into runs of identifier characters, assignment operators, quotes and other punctuation."""
    return TokenizedTexts(texts, _token_kind, str.lower)


def is_adjacent_to_previous(tokens: TokenizedTexts) -> np.ndarray:
    """Return a mask of the tokens that follow the previous token with no whitespace in between."""
    return tokens.starts == np.roll(tokens.ends, 1)


def _shape_features(tokens: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    """Hash the character classes, binned length and binned class transition rate of the tokens at `indices`."""
    lengths = tokens.ends[indices] - tokens.starts[indices]
    classes = tokens.per_character(_character_class)[
        concat_ranges(tokens.starts[indices], lengths)
    ]
    bounds = lengths_to_bounds(lengths)
    is_transition = np.diff(classes % _NOT_ASCII, prepend=0) != 0
    transition_bins = np.digitize(
        (reduce_runs(np.add, is_transition, bounds) - 1) / lengths,
        _CLASS_CHANGE_BIN_EDGES,
    )
    return mix64(
        transition_bins << 16
        | np.digitize(lengths, _LENGTH_BIN_EDGES) << 8
        | reduce_runs(np.bitwise_or, classes, bounds)
    )


def _file_style_features(tokens: TokenizedTexts, texts: list[str]) -> np.ndarray:
    """Hash each text's binned assignment ratio and mean line length, which distinguish code and config from prose."""
    assignment_ratios = reduce_runs(
        np.add, tokens.kinds == _ASSIGNMENT, tokens.bounds
    ) / np.diff(tokens.bounds).clip(1)
    line_lengths = [len(text) / (text.count("\n") + 1) for text in texts]
    return mix64(
        np.digitize(assignment_ratios, _ASSIGNMENT_SHARE_BIN_EDGES) << 8
        | np.digitize(line_lengths, _LINE_LENGTH_BIN_EDGES)
    )


def token_features(tokens: TokenizedTexts, texts: list[str]) -> Iterator[np.ndarray]:
    """Yield one array per feature template, holding the hashed feature index of each token."""
    unique_indices, vocab_ids = tokens.vocabulary()
    starts = tokens.starts[unique_indices]
    ends = tokens.ends[unique_indices]
    word = tokens.hashes
    shape = _shape_features(tokens, unique_indices)[vocab_ids]
    prefix = tokens.hash_stretches(starts, np.minimum(starts + 3, ends))[vocab_ids]
    suffix = tokens.hash_stretches(np.maximum(ends - 3, starts), ends)[vocab_ids]
    is_adjacent = is_adjacent_to_previous(tokens).astype(np.uint64)

    def shift(offset: int, values: np.ndarray) -> np.ndarray:
        """Return the value `offset` positions from each token, or zero if that crosses a text boundary."""
        left = slice(None, -abs(offset))
        right = slice(abs(offset), None)
        target, source = (left, right) if offset > 0 else (right, left)
        shifted = np.zeros_like(values)
        shifted[target] = values[source] * (
            tokens.owners[target] == tokens.owners[source]
        )
        return shifted

    templates = (
        word,
        shape,
        prefix,
        shape + _file_style_features(tokens, texts)[tokens.owners],
        shape + shift(-1, tokens.kinds) * np.uint64(2) + is_adjacent,
        shift(-1, word) + is_adjacent,
        shift(1, word + is_adjacent),
        shift(-1, shape) + is_adjacent,
        shift(1, shape + is_adjacent),
        shift(-2, shape) + shift(-1, is_adjacent) * np.uint64(2) + is_adjacent,
        shift(-1, suffix),
        shift(-2, suffix),
        shift(-3, suffix),
        shift(-4, suffix),
    )
    for salt, values in zip(mix64(np.arange(len(templates))) | np.uint64(1), templates):
        yield top_bits((values + np.uint64(1)) * salt, FEATURE_BITS)
