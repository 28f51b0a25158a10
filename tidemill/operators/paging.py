"""Offset and keyset pagination with no overlaps or gaps between pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.numbering import add_row_numbers
from tidemill.operators.ranking import top_n_overall

# Pages ending within this many rows use a per-task top-N; deeper pages require a full sort.
SHALLOW_PAGING_MAX_ROWS = 10_000


def paginate(
    df: DataFrame, order_by: Sequence[str], page_size: int, first_page: int = 1
) -> DataFrame:
    """Add a one-based `row_position` and a `page_no` to every row."""
    if page_size < 1:
        raise ValueError("A page holds at least one row.")
    page_no = F.expr(f"(row_position - 1) div {page_size:d}") + first_page
    return add_row_numbers(df, order_by, "row_position").select(
        "row_position", page_no.alias("page_no"), *df.columns
    )


def page(
    df: DataFrame,
    order_by: Sequence[str],
    page_no: int,
    page_size: int,
    first_page: int = 1,
) -> DataFrame:
    """Return one page of rows with their `row_position`. `first_page` selects zero- or one-based page numbers."""
    if page_size < 1 or page_no < first_page:
        raise ValueError(f"Pages count from {first_page} and hold at least one row.")
    offset = (page_no - first_page) * page_size
    page_end = offset + page_size
    if page_end <= SHALLOW_PAGING_MAX_ROWS:
        numbered = top_n_overall(df, order_by, page_end, "row_position")
    else:
        numbered = add_row_numbers(df, order_by, "row_position")
    position = F.col("row_position")
    return numbered.filter(position.between(offset + 1, page_end)).select(
        position.cast("bigint"), *df.columns
    )


def get_page_after(
    df: DataFrame, key: str, cursor: object | None, page_size: int
) -> DataFrame:
    """Return the page after `cursor` using keyset pagination on a unique key. The filter pushes down at any depth."""
    remaining = df if cursor is None else df.filter(F.col(key) > F.lit(cursor))
    return remaining.orderBy(key).limit(page_size)
