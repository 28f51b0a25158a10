"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(col: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(col)`, evaluating an expensive `col` only once even if `func` references it repeatedly."""
    return F.transform(F.array(col), lambda x: func(x))[0]


def drop_nulls(col: Column | str) -> Column:
    """Remove null elements from an array, preserving order. A null array becomes an empty array."""
    return F.coalesce(F.filter(col, lambda x: x.isNotNull()), F.array())


def joined(col: Column | str, separator: str) -> Column:
    """Concatenate the non-null elements with `separator`. A null array becomes an empty string."""
    return F.concat_ws(separator, col)


def collect_sorted_list(col: Column | str) -> Column:
    """Aggregate a group's non-null values into an array in ascending order, keeping duplicates."""
    return F.sort_array(F.collect_list(col))


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return drop_nulls(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def prevent_inlining(col: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once, regardless of downstream transformations.

    Predicate pushdown inlines a projection's expressions into downstream filters, which would repeat
    an expensive parse. Spark does not push down filters on a generator's output.
    """
    return F.explode(F.array(col))


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into one column per field, evaluating it only once (see `prevent_inlining`)."""
    return F.inline(F.array(struct_col))
