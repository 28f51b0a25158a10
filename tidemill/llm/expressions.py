"""Column expressions for text spans and substrings that scale linearly on very long texts."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.arrays import evaluate_once

_SCAN_BLOCK_SIZE = 256
_CHUNK_CHARACTERS = 1024


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix scan of a bigint array, with a leading zero. Zero must be the identity of `combine`.

    Each append copies the array, so blocks are scanned independently and then merged.
    """

    def scan(array: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<bigint>")
        return F.aggregate(
            array,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_prefixes(prefixes: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.transform(
                    F.slice(block, 2, _SCAN_BLOCK_SIZE),
                    lambda x: combine(prefixes[i], x),
                ),
            )

        prefixes = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.array_prepend(
            F.flatten(evaluate_once(prefixes, apply_prefixes)), F.lit(0).cast("bigint")
        )

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK_SIZE))
        )

    return evaluate_once(evaluate_once(values, scan_blocks), merge_blocks)


def find_match_spans(text: Column, pattern: str, context_chars: int) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not produce empty matches.

    Each span has the matched `text`, its `start` and `end` offsets in code points, and `around`: up to
    `context_chars` characters of context on each side, stopping at adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, i: Column, ends: Column) -> Column:
            context = F.concat_ws(
                " ",
                F.right(gaps[i], F.lit(context_chars)),
                F.left(gaps[i + 1], F.lit(context_chars)),
            )
            end = ends[i + 1]
            return F.struct(
                match.alias("text"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                context.alias("around"),
            )

        deltas = F.transform(
            matches,
            lambda match, i: (F.length(gaps[i]) + F.length(match)).cast("bigint"),
        )
        ends = prefix_scan(deltas, lambda acc, delta: acc + delta)
        return evaluate_once(
            ends,
            lambda ends: F.transform(
                matches, lambda match, i: build_span(match, i, ends)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched
    )


def with_excerpts(
    text: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `build_expr` with a `slice_text(start, end)` function that avoids rescanning the text from its start."""

    def slice_text(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk = F.floor(start / _CHUNK_CHARACTERS)
        last_chunk = F.floor(end / _CHUNK_CHARACTERS)
        joined_chunks = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(
            joined_chunks,
            (start % _CHUNK_CHARACTERS + 1).cast("int"),
            (end - start).cast("int"),
        )

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0)
    return evaluate_once(
        chunks,
        lambda chunks: build_expr(lambda start, end: slice_text(chunks, start, end)),
    )


def running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each of the sorted spans and after the last one."""
    return prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def build_masked_text(
        spans: Column, ends: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= ends[i],
                F.concat(slice_text(ends[i], span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(ends, -1), F.length(text)),
        )

    def mask_if_needed(spans: Column) -> Column:
        masked = evaluate_once(
            running_max_end(spans),
            lambda ends: with_excerpts(
                text, lambda slice_text: build_masked_text(spans, ends, slice_text)
            ),
        )
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    text = text.cast("string")
    return evaluate_once(spans, mask_if_needed)
