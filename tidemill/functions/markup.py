"""Text extraction from possibly malformed HTML.

Regex matching runs in the JVM. Only entity decoding, which needs the HTML5 named entity table,
uses a Python UDF. Where nesting matters, use `elements.Page`.
"""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import collapse_spaces, extract_first_group

# Matches the rest of a tag after its name; a quoted attribute value may contain ">".
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_NAME_END = r"(?=[\s/>])"
_TAG_START = "[A-Za-z/!?]"
_NON_CONTENT_PATTERN = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*>|\z))"
)


def opening_tag_pattern(tag: str) -> str:
    """Build a regex that matches opening tags with the given name."""
    return rf"<(?i:{tag}){_NAME_END}{_TAG_REST}"


def strip_non_content(markup: Column) -> Column:
    """Remove comments, scripts and styles. An unclosed one extends to the end of the input."""
    return F.regexp_replace(markup, _NON_CONTENT_PATTERN, "")


def element_content(markup: Column, tag: str) -> Column:
    """Return the inner HTML of the first `tag` element, or null if there is none."""
    return extract_first_group(
        markup, rf"(?s){opening_tag_pattern(tag)}(.*?)(?:</(?i:{tag})\s*>|\z)"
    )


def content_after(markup: Column, tag: str) -> Column:
    """Return everything after the first opening `tag`, or null if there is none."""
    return extract_first_group(markup, rf"(?s){opening_tag_pattern(tag)}(.*+)")


def strip_tags(markup: Column, replacement: str = "") -> Column:
    """Replace each tag with `replacement`. A `<` that starts no tag, or an unterminated tag, is kept as text."""
    # Anchor each match to the end of the previous one, so an unterminated tag causes only one failed scan.
    return F.regexp_replace(
        markup,
        rf"\G((?:[^<]++|<(?!{_TAG_START}))*+)<{_TAG_START}{_TAG_REST}",
        f"$1{replacement}",
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML character references."""

    def unescape_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and html.unescape(value) for value in texts.to_pylist()], texts.type
        )

    return F.arrow_udf(unescape_batch, "string")(text)


def html_to_text(markup: Column) -> Column:
    """Convert HTML to plain text: replace tags with spaces, decode entities and collapse whitespace."""
    return collapse_spaces(decode_entities(strip_tags(markup, " ")))
