"""Strictly typed accessors for JSON stored as VARIANT.

Spark's built-in casts are lenient: they coerce `"7"` to 7 and 7 to `"7"`. These expressions return a
value only if the JSON has the requested type. A missing field is SQL null; a field set to JSON null
counts as present.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.arrays import evaluate_once

# Randomized per run so that input text cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex
_ANY_OBJECT = "struct<_:boolean>"


def parse(text: Column) -> Column:
    """Parse a JSON string into a VARIANT, returning null if it is malformed.

    Spark's parser ignores anything after the first value. To reject trailing content, the text is
    wrapped in an array whose second element must be the sentinel.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return evaluate_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def field(value: Column, *path: str) -> Column:
    """Return the nested field at `path`, or null if any key is missing."""
    segments = [f"['{key}']" if '"' in key else f'["{key}"]' for key in path]
    return F.try_variant_get(value, "$" + "".join(segments), "variant")


def _type_is(value: Column, type_name: str) -> Column:
    return F.schema_of_variant(value).eqNullSafe(type_name)


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. Like the other type checks, this never returns null."""
    return F.try_variant_get(value, "$", _ANY_OBJECT).isNotNull()


def is_array(value: Column) -> Column:
    """Return whether the value is a JSON array."""
    return F.try_variant_get(value, "$", f"array<{_ANY_OBJECT}>").isNotNull()


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return _type_is(value, "STRING")


def is_boolean(value: Column) -> Column:
    """Return whether the value is a JSON boolean."""
    return _type_is(value, "BOOLEAN")


def is_number(value: Column) -> Column:
    """Return whether the value is a JSON number."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.coalesce(type_name, F.lit("")).isin("BIGINT", "DECIMAL", "DOUBLE")


def is_whole_number(value: Column) -> Column:
    """Return whether the value is a number with no fractional part, such as 7 or 7.0."""
    return (as_number(value) % 1).eqNullSafe(0)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Return a JSON integer literal as `sql_type`, or null on overflow or for any other value."""
    return F.when(_type_is(value, "BIGINT"), F.try_variant_get(value, "$", sql_type))


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return F.try_variant_get(value, "$", "array<variant>")


def members(value: Column) -> Column:
    """Return a JSON object as a map, or null for other types."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def keys(value: Column) -> Column:
    """Return the distinct keys of a JSON object, or null for other types."""
    return F.map_keys(F.try_variant_get(value, "$", f"map<string,{_ANY_OBJECT}>"))


def string_field(value: Column, *path: str) -> Column:
    """Return the nested field at `path` if it is a string, otherwise null."""
    return as_string(field(value, *path))


def equals(value: Column, expected: bool | int | float | str) -> Column:
    """Return whether the value matches a Python scalar in both JSON type and value. Never returns null."""
    if isinstance(expected, bool):
        return is_boolean(value) & F.try_variant_get(value, "$", "boolean").eqNullSafe(
            expected
        )
    if isinstance(expected, int):
        return F.coalesce(
            as_integer(value) == expected, as_number(value).eqNullSafe(float(expected))
        )
    if isinstance(expected, float):
        return as_number(value).eqNullSafe(expected)
    if isinstance(expected, str):
        return as_string(value).eqNullSafe(expected)
    raise ValueError(
        f"Only booleans, numbers and strings can be compared, not {expected!r}."
    )
