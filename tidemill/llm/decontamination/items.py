"""Convert benchmark items to word hashes and build their BM25 postings."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.arrays import nested
from tidemill.llm.documents import map_text_batches
from tidemill.llm.words import tokenize_words
from tidemill.operators.distribution import join_lookup

# Maximum words per indexed part of an item, so that any part fits within a single passage.
PART_WORDS = 64

# Minimum number of words a passage must share with an item to rule out a coincidental match.
MIN_DISTINCTIVE_WORDS = 13

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

# Question/answer split points in priority order: an answer label, the last question mark, the last sentence break.
_QUESTION_PATTERNS = (
    r"(?is)\A(.+?)\s+answer\s*:(.*)",
    r"(?s)\A(.+\?)(.*)",
    r"(?s)\A(.+[.!])\s++(\S.*)",
)


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` columns, keeping `item_id`.

    The answer is the text after "Answer:" or the last question mark, falling back to the last sentence,
    as in a completion task. A single sentence becomes a question with an empty answer.
    """
    text = F.col("text").cast("string")

    def extract_group(index: int, default: Column) -> Column:
        matches = (
            F.when(text.rlike(pattern), F.regexp_extract(text, pattern, index))
            for pattern in _QUESTION_PATTERNS
        )
        return F.coalesce(*matches, default)

    return benchmark_df.select(
        "item_id",
        extract_group(1, text).alias("question"),
        extract_group(2, F.lit("")).alias("answer"),
    )


def hash_items(items: DataFrame) -> DataFrame:
    """Deduplicate items, hash the words of `question` and `answer`, add `item_no` and drop items with no words."""

    def hash_words(texts: list[str]) -> dict:
        words = tokenize_words(texts)
        return {"words": nested(words.bounds, words.hashes.view(np.int64))}

    hash_cols = {
        name: map_text_batches(name, hash_words, "words array<bigint>")["words"]
        for name in ("question", "answer")
    }
    hashed_df = items.select("item_id", *hash_cols).distinct().withColumns(hash_cols)
    return hashed_df.withColumn("item_no", F.monotonically_increasing_id()).filter(
        "size(question) + size(answer) > 0"
    )


def _split_into_parts(items: DataFrame) -> DataFrame:
    """Split items into parts of at most `PART_WORDS` words.

    If the question and answer both have at least `MIN_DISTINCTIVE_WORDS` words, they are indexed
    separately so that either can match on its own.
    """
    index_separately = (
        F.least(F.size("question"), F.size("answer")) >= MIN_DISTINCTIVE_WORDS
    )
    fields = F.when(index_separately, F.array("question", "answer")).otherwise(
        F.array(F.concat("question", "answer"))
    )
    length = F.size("words")
    num_parts = F.ceil(F.size("words") / PART_WORDS)
    part = F.col("part")
    start = F.floor(length * part / num_parts)
    end = F.floor(length * (part + 1) / num_parts)
    return (
        items.select("item_no", F.posexplode(fields).alias("field", "words"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {
                "part": part * 2 + F.col("field"),
                "words": F.slice("words", start + 1, end - start),
            }
        )
    )


def build_bm25_postings(items: DataFrame) -> DataFrame:
    """Build a posting per `term` and item `part`. `impact` is the BM25 weight, normalized to sum to 1 per part."""
    parts_df = _split_into_parts(items).withColumn("length", F.size("words"))
    num_parts, avg_length = parts_df.agg(F.count("*"), F.avg("length")).first()
    terms_df = parts_df.select(
        "item_no", "part", "length", F.explode("words").alias("term")
    )
    postings_df = terms_df.groupBy(terms_df.columns).agg(F.count("*").alias("times"))
    doc_freq, term_freq = F.count("*"), F.col("times")
    idf_df = postings_df.groupBy("term").agg(
        F.log1p((num_parts - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    weight = (
        F.col("idf")
        * term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * F.col("length") / (avg_length or 1)))
    )
    impact = weight / F.sum(weight).over(Window.partitionBy("item_no", "part"))
    return join_lookup(postings_df, idf_df, ["term"], "inner").select(
        "term", "item_no", "part", impact.alias("impact")
    )
