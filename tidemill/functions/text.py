"""Column expressions for cleaning, matching and tokenizing text."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for a lowercase UUID, an email address and a search term (two or more letters, numbers or underscores).
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
EMAIL_PATTERN = "[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def decode_text(content: Column, encoding: str = "UTF-8") -> Column:
    """Decode bytes to a string. For UTF-8, invalid bytes become U+FFFD instead of failing the job."""
    if encoding.upper() == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, encoding)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, returning null if the result is empty."""
    return empty_to_null(F.btrim(text, F.lit(string.whitespace)))


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}+|[^\S ]", " "))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. No match returns null, to distinguish it from an empty group."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def like_ignoring_case(text: Column, pattern: str) -> Column:
    """Apply SQL LIKE, ignoring ASCII case and treating backslashes as literals."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return lowercased.like(pattern.translate(_ASCII_LOWER).replace("\\", "\\\\"))


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values according to `mapping`, leaving unmapped values unchanged."""
    return F.coalesce(
        *[F.when(value == old, new) for old, new in mapping.items()], value
    )


def extract_glob_fields(text: Column, glob: str) -> list[Column]:
    """Extract one field per `*` in a glob such as `[*] *`, using non-greedy matching.

    All fields are null unless the entire string matches the glob.
    """
    literals = [re.escape(literal) for literal in glob.split("*")]
    pattern = r"(?s)\A" + "(.*?)".join(literals) + r"\z"
    return [
        F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))
        for group in range(1, len(literals))
    ]


def terms(text: Column) -> Column:
    """Extract lowercased search terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Tokenize on ASCII whitespace without normalizing the tokens."""
    return F.regexp_extract_all(text, F.lit(r"\S++"), 0)
