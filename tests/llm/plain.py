"""Naive reference implementations of the operators, and synthetic text generation for tests."""

import random
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

from pyspark.sql import DataFrame

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    seed: int,
    num_words: int,
    syllables: str = "ba de ki lo mu ra se ti vo na pe gu sha tor lin",
) -> str:
    """Generate synthetic sentences with very few repeated word n-grams."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )
    return " ".join(words)


def create_documents_df(spark, texts) -> DataFrame:
    """Create a DataFrame with one document per text and sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def expected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster by exact Jaccard similarity. Return (id, shingle count, smallest id in component, is representative)."""
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    postings = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            postings[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for left, right in {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parent[max_root] = min_root
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            find_root(doc_id),
            find_root(doc_id) == doc_id,
        )
        for doc_id in shingle_sets
    ]


def expected_word_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character in string.digits]


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(_digits(match)) <= 15),
}

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def find_pattern_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match that passes validation, sorted by start, then by pattern order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_span_summary(text: str | None, patterns: dict) -> dict:
    """Return the per-kind counts and SHA-256 digest expected in the span report for a text."""
    spans = find_pattern_spans(text, patterns)
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in patterns}
    return counts | {
        "base_sha256": sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
    }
