"""JSON record validation that compiles each schema into a single column expression.

Schemas support the JSON Schema keywords `type`, `enum`, `minimum`, `maxLength`, `pattern`
(which here must match the entire string), `required`, `properties`, `additionalProperties: false`,
`items` and `anyOf`. As in JSON Schema, a keyword is ignored for types it does not apply to,
and `format` and `description` are annotations that do not affect validation.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.functions.arrays import labels_where, evaluate_once
from tidemill.functions.text import is_full_match

_TYPE_CHECKS = {
    "object": js.is_object,
    "array": js.is_array,
    "string": js.is_string,
    "boolean": js.is_boolean,
    "number": js.is_number,
    "integer": js.is_whole_number,
}
_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maxLength",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
    "format",
    "description",
}
_ROOT_PATH = "$"


def _child_path(path: str, name: str) -> str:
    return name if path == _ROOT_PATH else f"{path}.{name}"


def _direct_violations(
    value: Column, schema: Mapping, path: str
) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        yield f"{path}:{schema['type'] if path == _ROOT_PATH else 'type'}", ~_TYPE_CHECKS[
            schema["type"]
        ](
            value
        )
    if "enum" in schema:
        yield f"{path}:enum", ~reduce(
            or_, [js.equals(value, allowed) for allowed in schema["enum"]]
        )
    if "minimum" in schema:
        yield f"{path}:minimum", js.as_number(value) < schema["minimum"]
    if "maxLength" in schema:
        yield f"{path}:maxLength", F.length(js.as_string(value)) > schema["maxLength"]
    if "pattern" in schema:
        yield f"{path}:pattern", ~is_full_match(js.as_string(value), schema["pattern"])
    if "anyOf" in schema:
        yield f"{path}:anyOf", ~reduce(
            or_, [conforms(value, subschema) for subschema in schema["anyOf"]]
        )
    for name in schema.get("required", ()):
        yield f"{_child_path(path, name)}:required", js.field(
            value, name
        ).isNull() & js.is_object(value)


def _field_violations(value: Column, name: str, schema: Mapping, path: str) -> Column:
    return evaluate_once(
        js.field(value, name),
        lambda field: F.when(
            field.isNotNull(), _collect_violations(field, schema, path)
        ),
    )


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name, field_schema in properties.items():
        yield _field_violations(value, name, field_schema, _child_path(path, name))
    if schema.get("additionalProperties") is False:
        extra_keys = F.filter(js.keys(value), lambda key: ~key.isin(*properties))
        yield F.transform(
            extra_keys,
            lambda key: F.concat(F.lit(_child_path(path, "")), key, F.lit(":extra")),
        )
    if "items" in schema:
        yield F.flatten(
            F.transform(
                js.elements(value),
                lambda item: _collect_violations(item, schema["items"], f"{path}[]"),
            )
        )


def _collect_violations(value: Column, schema: Mapping, path: str) -> Column:
    if unsupported_keywords := schema.keys() - _KEYWORDS:
        raise ValueError(f"Unsupported rules at {path}: {sorted(unsupported_keywords)}")
    empty_array = F.array().cast("array<string>")
    direct_checks = dict(_direct_violations(value, schema, path))
    nested_errors = [
        F.coalesce(errors, empty_array)
        for errors in _nested_violations(value, schema, path)
    ]
    return F.concat(
        labels_where(direct_checks) if direct_checks else empty_array, *nested_errors
    )


def violations(value: Column, schema: Mapping) -> Column:
    """Return all schema violations as a sorted array of `FIELD:RULE` strings.

    A type mismatch at the root is reported as `$:` followed by the expected type.
    """
    return F.array_sort(_collect_violations(value, schema, _ROOT_PATH))


def conforms(value: Column, schema: Mapping) -> Column:
    """Return whether the value is valid against the schema."""
    return F.size(_collect_violations(value, schema, _ROOT_PATH)) == 0
