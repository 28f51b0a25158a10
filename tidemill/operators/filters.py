"""Row filters built from optional arguments, key tables and document selectors."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.operators.distribution import join_lookup

MAX_PUSHDOWN_KEYS = 1000


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. An empty iterable evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def build_equality_filter(**values: object) -> Column:
    """Build a predicate requiring each named column to equal its value. Skips None, but not 0 or empty strings."""
    return all_of(
        F.col(name) == value for name, value in values.items() if value is not None
    )


def filter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, pushdown_limit: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Return the rows whose `key` is among the non-null values of the single-column `keys_df`.

    Up to `pushdown_limit` distinct keys are pushed down as an IN filter, so the scan can prune
    partitions and row groups. Larger key sets use a semi join.
    """
    distinct_keys = keys_df.toDF(key).dropna().distinct()
    collected_keys = distinct_keys.take(pushdown_limit + 1)
    if len(collected_keys) <= pushdown_limit:
        return df.filter(F.col(key).isin([value for (value,) in collected_keys]))
    return join_lookup(df, distinct_keys, [key], "left_semi")


def matches_selector(document: Column, selector: Mapping) -> Column:
    """Test a VARIANT document against `{"field": value}`, `{"field": {"$eq": value}}` or `{"$and": [...]}`.

    All entries must match, dotted paths address nested fields, and values must have the same JSON
    type. A missing or null field never matches.
    """
    conditions = []
    for name, spec in selector.items():
        if name == "$and":
            conditions += [matches_selector(document, clause) for clause in spec]
        elif name.startswith("$") or (
            isinstance(spec, Mapping) and set(spec) != {"$eq"}
        ):
            raise ValueError(f"Unsupported selector entry: {name}: {spec!r}")
        else:
            value = spec["$eq"] if isinstance(spec, Mapping) else spec
            conditions.append(
                F.lit(False)
                if value is None
                else js.equals(js.field(document, *name.split(".")), value)
            )
    return all_of(conditions)
