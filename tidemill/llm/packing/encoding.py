"""Tokenization that exactly matches the `tokenizers` library, with a fast path for byte-level BPE."""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tidemill.llm.arrays import nested, flatten_list_array
from tidemill.llm.documents import text_slices

# Pre-tokenization pattern for byte-level BPE. No match contains whitespace after a non-whitespace character.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimiter for encoding many words in one call. It has a space after a letter, so it cannot occur within a word.
_SEPARATOR = "x y"

# Latin, Greek, Cyrillic and common punctuation, which both libraries' Unicode versions classify identically.
_SHORT_COMMON_WORD = r"\A[\x{0}-\x{52F}\x{2010}-\x{2027}]{1,100}\z"


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in added_tokens
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # Printable Latin-1 bytes map to themselves, and the rest to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if len(byte_tokens) != 256 or any(
        model["vocab"][prev] >= model["vocab"][curr] for prev, curr in pairwise(merged)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged
    }


def _split_before_spaces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts where a space or line feed follows a visible character. Return per-text bounds and the words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return np.searchsorted(word_offsets, offsets), words


class Encoder:
    """Encodes texts using a `tokenizers` JSON definition, without adding special tokens, padding or truncating.

    Byte-level BPE never merges across word boundaries, so each distinct word in a batch is encoded
    only once. Short words in common scripts are encoded by `tiktoken` with the same vocabulary.
    All other words, and all other tokenizer types, fall back to `tokenizers`.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._ranks = _byte_ranks(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = self._merger = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text bounds and a flat array of token ids. Null texts produce no tokens."""
        if self._ranks is None:
            return flatten_list_array(self._by_tokenizer(texts))
        text_bounds, words = _split_before_spaces(texts)
        words = words.dictionary_encode()
        use_tiktoken = pc.match_substring_regex(words.dictionary, _SHORT_COMMON_WORD)
        for token in self._added_tokens:
            use_tiktoken = pc.and_not(
                use_tiktoken, pc.match_substring(words.dictionary, token)
            )
        use_fallback = pc.invert(use_tiktoken)
        ids = pa.concat_arrays(
            [
                self._by_merger(words.dictionary.filter(use_tiktoken)),
                self._by_tokenizer(words.dictionary.filter(use_fallback)),
            ]
        )
        inverse_order = np.argsort(
            pc.sort_indices(use_fallback).to_numpy(), kind="stable"
        ).astype(np.int32)
        ids_per_word = ids.take(inverse_order[words.indices.to_numpy()])
        return (
            ids_per_word.offsets.to_numpy()[text_bounds].astype(np.int64),
            ids_per_word.values.to_numpy(),
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        if len(texts) and self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        text_iter = (text for chunk in text_slices(texts) for text in chunk)
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in text_iter
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _by_merger(self, words: pa.Array) -> pa.ListArray:
        if self._merger is None:
            special_tokens = {_SEPARATOR: max(self._ranks.values()) + 1}
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens=special_tokens,
            )
        ids = self._merger.encode_to_numpy(
            _SEPARATOR.join(["", *words.to_pylist(), ""]), allowed_special="all"
        )
        is_separator = ids == self._merger.max_token_value
        return nested(
            np.flatnonzero(is_separator) - np.arange(len(words) + 1), ids[~is_separator]
        )
