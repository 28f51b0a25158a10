"""Searching every passage of every document in an index of benchmark items, and verifying what is found."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    distinct,
    lengths_to_run_ids,
    concat_ranges,
    flatten_list_array,
    window_hashes,
)
from tidemill.llm.decontamination.items import (
    PART_WORDS,
    MIN_DISTINCTIVE_WORDS,
    build_bm25_postings,
    hash_items,
)
from tidemill.llm.decontamination.wand import BlockMaxIndex
from tidemill.llm.documents import (
    broadcast_if_small,
    map_text_batches,
    temp_column_name,
)
from tidemill.llm.words import tokenize_words
from tidemill.operators.distribution import join_lookup
from tidemill.workspace import materialize

# A passage starts every so many words, and reaches far enough into the next to hold any part that starts in it.
_PASSAGE_STRIDE = 96
_PASSAGE_WORDS = _PASSAGE_STRIDE + PART_WORDS - 1

# The index of this many benchmark words takes at most 60 MB. A larger benchmark is searched in several scans.
SHARD_WORDS = 500_000


@dataclass(frozen=True)
class Sensitivity:
    """How much of an item a document must hold.

    Attributes:
        min_score: A passage retrieves every part of an item for which it gets this share of the
            BM25 score that the part's own words get.
        gram_words: A word of an item counts as found if it is in a run of this many that the
            document has near that passage. A shorter question or answer must occur whole.
        min_overlap: An item has leaked if this share of its words is found, or this share of either
            its question or its answer, provided that those are at least `TELLING_WORDS`. An item
            shorter than that must be found whole, and one shorter than `gram_words` cannot be told from chance.
    """

    min_score: float = 0.5
    gram_words: int = 4
    min_overlap: float = 0.5


class _Leak(NamedTuple):
    item_id: object
    score: float
    question_overlap: float | None
    answer_overlap: float | None


def _count_matched_words(
    words: np.ndarray, context: np.ndarray, gram_words: int
) -> int:
    width = min(gram_words, len(words))
    if not width:
        return 0
    present = np.isin(window_hashes(words, width), window_hashes(context, width))
    return np.count_nonzero(np.convolve(present, np.ones(width)))


class _IndexShard:
    """Some items with their index, as a task holds them."""

    def __init__(self, items: pa.Table, postings: pa.Table, sensitivity: Sensitivity):
        items = items.sort_by("item_no")
        self._sensitivity = sensitivity
        self._item_ids = items["item_id"].to_pylist()
        self._fields = [
            flatten_list_array(items[name]) for name in ("question", "answer")
        ]
        owners = np.searchsorted(
            items["item_no"].to_numpy(), postings["item_no"].to_numpy()
        )
        keys = owners << 32 | postings["part"].to_numpy()
        parts, part_numbers, sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        # Short parts have high impacts, and loosen the maxima of few blocks if they lie together.
        by_size = np.argsort(sizes, kind="stable")
        self._entry_items = (parts >> 32)[by_size]
        entries = np.argsort(by_size)[part_numbers]
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(), entries, postings["impact"].to_numpy()
        )

    def search(self, texts: list[str]) -> dict:
        """The `leaks` of each text: for every leaked item, its best verified hit."""
        words = tokenize_words(texts)
        counts = -(
            -np.maximum(np.diff(words.bounds) - PART_WORDS + 1, 1) // _PASSAGE_STRIDE
        )
        owners = lengths_to_run_ids(counts)
        starts = words.bounds[owners] + concat_ranges(0, counts) * _PASSAGE_STRIDE
        ends = np.minimum(starts + _PASSAGE_WORDS, words.bounds[owners + 1])

        terms = self._index.term_numbers(words.hashes.view(np.int64))
        known = np.flatnonzero(terms >= 0)
        firsts = np.searchsorted(known, starts)
        sizes = np.searchsorted(known, ends) - firsts
        pairs = distinct(
            lengths_to_run_ids(sizes) << 32 | terms[known][concat_ranges(firsts, sizes)]
        )

        leaks = [{} for _ in texts]
        hits = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._sensitivity.min_score
        )
        for passage, entry, score in sorted(hits, key=lambda hit: -hit[2]):
            text = owners[passage]
            item = self._entry_items[entry]
            if item not in leaks[text]:
                first, end = words.bounds[text : text + 2]
                if leak := self._verify(
                    item, score, words.hashes[first:end], starts[passage] - first
                ):
                    leaks[text][item] = leak
        return {"leaks": [list(found.values()) for found in leaks]}

    def _verify(
        self, item: int, score: float, text: np.ndarray, start: int
    ) -> _Leak | None:
        fields = [
            words[bounds[item] : bounds[item + 1]].view(np.uint64)
            for bounds, words in self._fields
        ]
        length = sum(map(len, fields))
        rules = self._sensitivity
        context = text[max(start - length, 0) : start + _PASSAGE_WORDS + length]
        found = [
            _count_matched_words(field, context, rules.gram_words) for field in fields
        ]
        overlaps = [
            count / len(field) if len(field) else None
            for count, field in zip(found, fields)
        ]
        either = any(
            count >= MIN_DISTINCTIVE_WORDS and share >= rules.min_overlap
            for count, share in zip(found, overlaps)
        )
        needed = (
            rules.min_overlap * length
            if length >= MIN_DISTINCTIVE_WORDS
            else max(length, rules.gram_words)
        )
        if either or sum(found) >= needed:
            return _Leak(self._item_ids[item], round(score, 6), *overlaps)
        return None


def _with_merged_hits(
    docs: DataFrame, name: str, searches: Iterable[Column]
) -> DataFrame:
    """Scan the texts once per search, storing only the hits, and give each row those of its text, or else null."""
    key = temp_column_name()
    digest = F.unhex(F.sha2(F.col("text").cast("string"), 256))
    scans = (
        docs.select(digest.alias(key), F.explode(search).alias(name)).distinct()
        for search in searches
    )
    hits = reduce(DataFrame.union, (materialize(scan, "hits") for scan in scans))
    per_text = broadcast_if_small(
        hits.groupBy(key).agg(F.collect_list(name).alias(name)), F.to_json(name)
    )
    return join_lookup(docs.withColumn(key, digest), per_text, [key]).drop(key)


def _with_leaks(
    docs: DataFrame,
    name: str,
    items: DataFrame,
    sensitivity: Sensitivity,
    shard_words: int,
) -> DataFrame:
    hashed = materialize(hash_items(items), "items")
    postings = materialize(build_bm25_postings(hashed), "postings")
    shards = -(
        -(hashed.agg(F.sum(F.size("question") + F.size("answer"))).first()[0] or 0)
        // shard_words
    )
    id_type = hashed.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double>>"

    def search(number: int) -> Column:
        own = F.pmod(F.xxhash64("item_no"), F.lit(shards)) == number
        shard = _IndexShard(
            hashed.filter(own).toArrow(), postings.filter(own).toArrow(), sensitivity
        )
        return map_text_batches("text", shard.search, f"leaks {leaks_type}")["leaks"]

    no_leaks = F.array().cast(leaks_type)
    if shards <= 1:
        return docs.withColumn(
            name, F.array_distinct(search(0)) if shards else no_leaks
        )
    return _with_merged_hits(docs, name, map(search, range(shards))).withColumn(
        name, F.coalesce(name, no_leaks)
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: Sensitivity = Sensitivity(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add to each row whether its text is `contaminated` by `items` of `item_id`, `question` and `answer`.

    `leaks` lists the items found by id, with the relative BM25 `score` of their best passage and
    their `question_overlap` and `answer_overlap`, which are null for a field without words. A null or
    empty text is clean, an item without words is ignored, and equal items count once. Every row comes
    back, and the two results replace columns of their names.

    The documents are read once per `shard_words` of items. They are shuffled only if several shards
    find more leaks than can be broadcast.
    """
    name = temp_column_name()
    searched = _with_leaks(docs, name, items, sensitivity, shard_words)
    return searched.withColumns(
        {"contaminated": F.size(name) > 0, "leaks": F.sort_array(name)}
    ).drop(name)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """The rows in which `find_leaks` finds nothing, unchanged."""
    name = temp_column_name()
    return (
        _with_leaks(docs, name, items, sensitivity, SHARD_WORDS)
        .filter(F.size(name) == 0)
        .drop(name)
    )
