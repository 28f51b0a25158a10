"""Executor-side parsing of whole JSON and YAML documents with arbitrary nesting depth and value sizes."""

import json
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


class RawJsonNumber(str):
    """A JSON number stored as its source text to avoid length limits and precision loss."""


def parse_with_udf(
    text: Column, parser: Callable[[str], object], sql_type: str
) -> Column:
    """Apply `parser` to each string in an Arrow UDF that returns `sql_type`. Nulls are treated as empty strings."""
    result_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(result_type)

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array([parser(scalar.as_py() or "") for scalar in batch], arrow_type)

    return F.arrow_udf(parse_batch, result_type)(text)


def _parse_json_level(text: str, children: Sequence = ()) -> object:
    """Parse JSON, replacing each NaN placeholder with the next of `children`. NaN never occurs in valid JSON."""
    pending = list(reversed(children))

    def resolve_placeholder(constant: str) -> object:
        if constant != "NaN" or not pending:
            raise ValueError(f"{constant} is not JSON.")
        return pending.pop()

    return json.loads(
        text,
        parse_constant=resolve_placeholder,
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
    )


def _parse_json_bottom_up(text: str) -> object:
    stack, offset = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1][0].append(text[offset : token.start()] + " NaN ")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            fragments, children = stack.pop()
            stack[-1][1].append(
                _parse_json_level(
                    "".join([*fragments, text[offset : token.end()]]), children
                )
            )
            offset = token.end()
    fragments, children = stack.pop()
    return _parse_json_level("".join([*fragments, text[offset:]]), children)


def load_json(text: str) -> object:
    """Parse a JSON document, raising ValueError if it is malformed.

    Falls back to iterative, bottom-up parsing if the document exceeds the recursion limit.
    """
    try:
        return _parse_json_level(text)
    except RecursionError:
        return _parse_json_bottom_up(text)


def get_typed_value(document: object, expected_type: type, *path: str) -> object:
    """Return the value at `path` if its type is exactly `expected_type`, otherwise None.

    Unpaired surrogates in a string are replaced with `?`.
    """
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    if type(document) is not expected_type:
        return None
    return (
        document.encode(errors="replace").decode() if expected_type is str else document
    )


def _build_mapping(entries: list, merge_key: object) -> dict:
    """Build a dict from alternating keys and values, resolving YAML merge keys.

    Explicit keys override merged keys. Within a merge list, earlier mappings take precedence.
    """
    pairs = list(zip(entries[::2], entries[1::2]))
    mapping = {}
    for merge_value in (value for key, value in pairs if key is merge_key):
        for source in (
            reversed(merge_value) if isinstance(merge_value, list) else [merge_value]
        ):
            if not isinstance(source, dict):
                raise ValueError("Only mappings can be merged.")
            mapping |= source
    return mapping | {key: value for key, value in pairs if isinstance(key, str)}


def load_yaml_outline(text: str) -> object:
    """Parse a single YAML document into dicts and lists, resolving aliases and merge keys.

    Raises ValueError if the document is invalid. Scalars remain strings and tags are ignored,
    which rules out type conversion errors and code execution.
    PyYAML is imported lazily because only this parser needs it.
    """
    import yaml

    stack = [(None, [])]
    anchors = {}
    merge_key = object()
    try:
        for event in yaml.parse(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
            if isinstance(event, yaml.CollectionStartEvent):
                stack.append((event.anchor, []))
                anchors[event.anchor] = {}
            elif isinstance(event, yaml.CollectionEndEvent):
                anchor, entries = stack.pop()
                anchors[anchor] = (
                    _build_mapping(entries, merge_key)
                    if isinstance(event, yaml.MappingEndEvent)
                    else entries
                )
                stack[-1][1].append(anchors[anchor])
            elif isinstance(event, yaml.NodeEvent):
                if isinstance(event, yaml.ScalarEvent):
                    anchors[event.anchor] = (
                        merge_key
                        if event.value == "<<" and event.implicit[0]
                        else event.value
                    )
                stack[-1][1].append(anchors[event.anchor])
    except (yaml.YAMLError, KeyError) as error:
        raise ValueError(f"Malformed YAML or unknown alias: {error}") from error
    (document,) = stack[0][1] or [None]
    return document
