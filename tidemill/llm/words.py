"""Vectorized tokenization and hashing of text batches, without allocating a Python object per token."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from tidemill.llm.arrays import (
    lengths_to_bounds,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    window_hashes,
)

ASCII_SPACE = " \t\n\v\f\r"

# Hash this many tokens at a time to keep the working set in the CPU cache.
_HASH_CHUNK_SIZE = 2**13


def is_not_space(character: str) -> bool:
    """Return whether the character is not ASCII whitespace, for use in whitespace tokenization."""
    return character not in ASCII_SPACE


def ascii_lower(character: str) -> str:
    """Lowercase ASCII letters only."""
    return character.lower() if character.isascii() else character


class TokenizedTexts:
    """A tokenized batch of texts, stored as arrays with one entry per token.

    A token is a maximal run of characters for which `classify_char` returns the same non-zero kind;
    newlines must map to zero. `normalize_char` is applied to each character before hashing.

    Attributes:
        bounds: Token offsets per text. The tokens of text `i` are `bounds[i]:bounds[i + 1]`.
        owners: Index of the text that contains each token.
        starts, ends: Each token's offsets in `points`, the code points of all texts with a newline after each.
        kinds: Character kind of each token.
        hashes: 64-bit hash of each token's normalized characters.
    """

    def __init__(
        self,
        texts: Sequence[str],
        classify_char: Callable[[str], int],
        normalize_char: Callable[[str], str] = str,
    ):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = lengths_to_bounds([len(text) + 1 for text in texts])
        self._alphabet = [
            *range(128),
            *np.flatnonzero(np.bincount(self.points[self.points >= 128])).tolist(),
        ]
        self._folded = self._table(
            lambda character: ord(normalize_char(character)[0]), np.int64
        )

        kinds = self.per_character(classify_char)
        edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(kinds[edges])
        self.starts = edges[start_indices]
        self.ends = edges[start_indices + 1]
        self.kinds = kinds[self.starts]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.owners = lengths_to_run_ids(np.diff(self.bounds))
        self.hashes = self.hash_stretches(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def _table(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [func(chr(code_point)) for code_point in self._alphabet]
        return table

    def per_character(self, func: Callable[[str], int]) -> np.ndarray:
        """Map `points` to values from 0 to 255 using `func`, which is called once per distinct character."""
        return self._table(func, np.uint8)[self.points]

    def hash_stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty spans of the normalized `points` by summing the hash of each (position, character) pair."""
        hashes = np.empty(len(starts), np.uint64)
        for chunk_start in range(0, len(starts), _HASH_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + _HASH_CHUNK_SIZE)
            lengths = ends[chunk] - starts[chunk]
            positions = concat_ranges(0, lengths)
            characters = self._folded.take(
                self.points.take(np.repeat(starts[chunk], lengths) + positions)
            )
            hashes[chunk] = np.add.reduceat(
                mix64((positions << 21 | characters).view(np.uint64)),
                lengths_to_bounds(lengths)[:-1],
            )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `width` tokens that lies within a single text."""
        hashes = window_hashes(self.hashes, width)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return start_indices, hashes[start_indices]

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct token, and the vocabulary ID of every token."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy().astype(np.int64)
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[vocab_ids] = np.arange(len(self))
        return unique_indices, vocab_ids

    def character_grams(
        self, indices: np.ndarray, widths: Iterable[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hash the character n-grams of the tokens at `indices`, padded with a boundary marker at each end.

        Returns one pair of arrays per width: each n-gram's token (as a position in `indices`) and its hash.
        """
        lengths = self.ends[indices] - self.starts[indices] + 2
        bounds = lengths_to_bounds(lengths)
        token_positions = lengths_to_run_ids(lengths)
        characters = self._folded[
            self.points[concat_ranges(self.starts[indices] - 1, lengths)]
        ]
        characters[bounds[:-1]] = characters[bounds[1:] - 1] = ord(" ")
        char_hashes, ngrams = mix64(characters), []
        for width in widths:
            hashes = window_hashes(char_hashes, width)
            valid_starts = np.flatnonzero(
                token_positions[: len(hashes)] == token_positions[width - 1 :]
            )
            ngrams.append((token_positions[valid_starts], hashes[valid_starts]))
        return ngrams

    def span_of(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert inclusive token ranges to `start` and `end` code point offsets within their text."""
        text_offsets = self.text_starts[self.owners[first_tokens]]
        return {
            "start": self.starts[first_tokens] - text_offsets,
            "end": self.ends[last_tokens] - text_offsets,
        }


def tokenize_words(texts: list[str]) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, ignoring punctuation and whitespace."""
    return TokenizedTexts(texts, str.isalnum, str.lower)
