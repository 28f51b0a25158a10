"""Edge case tests for column expressions."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at
from tidemill.functions import json_values as js
from tidemill.functions import links, numbers, text, times
from tidemill.functions.json_rules import violations
from tidemill.functions.topics import matches_topic


def assert_expression_results(spark, expression, cases: dict, sql_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {sql_type}")
    assert_rows(df.select("value", expression(F.col("value"))), cases.items())


def topic_words_match(pattern: tuple, key: tuple) -> bool:
    if not pattern:
        return not key
    if pattern[0] == "#":
        return any(
            topic_words_match(pattern[1:], key[skip:]) for skip in range(len(key) + 1)
        )
    return (
        bool(key)
        and pattern[0] in ("*", key[0])
        and topic_words_match(pattern[1:], key[1:])
    )


def test_topic_matching_for_all_short_patterns_and_keys(spark):
    def generate_sequences(words):
        return [
            sequence
            for length in range(4)
            for sequence in product(words, repeat=length)
            if sequence != ("",)
        ]

    patterns = generate_sequences(["a", "", "*", "#"])
    cases = {
        ".".join(key): [topic_words_match(pattern, key) for pattern in patterns]
        for key in generate_sequences(["a", "A\n", ""])
    }
    assert_expression_results(
        spark,
        lambda key: F.array(
            *[matches_topic(key, ".".join(pattern)) for pattern in patterns]
        ),
        cases,
    )


def test_json_parse_requires_single_complete_value(spark):
    # Inputs that map to None are intentionally malformed.
    cases = {' {"a": 1, "a": 2}\n': '{"a":2}', "null": "null", "7": "7"}
    cases |= dict.fromkeys(
        ["", None, "{} x", "{}}", "{}]", "{}{}", "{}, {}", "{'a': 1}", "[1,]", "NaN"]
    )
    cases['{},"end of document"'] = None
    assert_expression_results(spark, lambda value: F.to_json(js.parse(value)), cases)


def test_json_accessors_do_not_coerce_types(spark):
    def apply_accessors(value):
        parsed = js.parse(value)
        return F.struct(
            js.as_string(parsed),
            js.as_integer(parsed),
            js.is_whole_number(parsed),
            js.is_array(parsed),
        )

    cases = {
        '"7"': ("7", None, False, False),
        "7": (None, 7, True, False),
        "7.0": (None, None, True, False),
        "true": (None, None, False, False),
        '"[]"': ("[]", None, False, False),
        '[1, "a"]': (None, None, False, True),
        None: (None, None, False, False),
    }
    assert_expression_results(spark, apply_accessors, cases)


def test_nested_violations_include_field_path(spark):
    rules = {
        "type": "object",
        "properties": {
            "a": {"items": {"required": ["b"], "properties": {"b": {"minimum": 0}}}}
        },
    }
    cases = {
        '{"a": [{"b": -1}, {}, 3]}': ["a[].b:minimum", "a[].b:required"],
        "[]": ["$:object"],
        "{}": [],
    }
    assert_expression_results(
        spark, lambda value: violations(js.parse(value), rules), cases
    )
    with pytest.raises(ValueError, match="maximum"):
        violations(F.col("value"), {"maximum": 1})


def test_trim_to_null_trims_only_ascii_whitespace(spark):
    assert_expression_results(
        spark,
        text.trim_to_null,
        {" \t\r\n\f\v": None, "\ta b\n": "a b", "\xa0a": "\xa0a", None: None},
    )


def test_like_ignores_only_ascii_case(spark):
    cases = {
        "GEAR\\é!": True,
        "a\ngear\\é😀": True,
        "gear\\É!": False,
        "gear\\é": False,
        None: None,
    }
    assert_expression_results(
        spark, lambda value: text.like_ignoring_case(value, "%Gear\\é_"), cases
    )


def test_utc_hour_text_before_and_after_epoch(spark):
    before_epoch = at(-at(0).timestamp() - 0.5)
    cases = {
        at(86_399.9): "2025-03-03 23:00:00",
        before_epoch: "1969-12-31 23:00:00",
        None: None,
    }
    assert_expression_results(spark, times.utc_hour_text, cases, "timestamp")


def test_valid_positions_include_bounds_and_exclude_origin(spark):
    cases = {
        (90.0, -180.0): True,
        (0.0, 5.0): True,
        (0.0, -0.0): False,
        (91.0, 0.0): False,
        (math.nan, 1.0): False,
    }
    assert_expression_results(
        spark,
        lambda point: numbers.is_valid_position(point["x"], point["y"]),
        cases,
        "struct<x: double, y: double>",
    )


def test_split_bucket_uri_requires_bucket_and_path(spark):
    cases = {"s3://b/p/q\n": ("b", "p/q\n")} | dict.fromkeys(
        ["s3://b/", "s3:///p", " s3://b/p", ""], (None, None)
    )
    assert_expression_results(
        spark, lambda uri: F.struct(*links.split_bucket_uri(uri)), cases
    )
