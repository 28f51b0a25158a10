"""Parsing of sports result pages: a single table in which each tournament header row precedes its match rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.documents import parse_with_udf
from tidemill.functions.elements import Element, Page
from tidemill.functions.text import decode_text
from tidemill.operators.distribution import repartition_if_small
from tidemill.sources.exports import read_json, write_json
from tidemill.sources.files import stored_files
from tidemill.workspace import new_temp_path

_TOURNAMENTS_TYPE = """array<struct<tournament_no: int, tournament_name: string, matches: array<struct<
    match_time: string, state: string,
    team_1_name: string, team_1_score: string, team_2_name: string, team_2_score: string>>>>"""


def _get_cell_elements(page: Page, row: Element, css_class: str) -> Iterable[Element]:
    return next(
        (
            page.elements(cell)
            for cell in page.elements(row)
            if cell.has_class(css_class)
        ),
        (),
    )


def _get_cell_text(page: Page, row: Element, css_class: str, tag: str) -> str | None:
    return next(
        (
            page.text(element)
            for element in _get_cell_elements(page, row, css_class)
            if element.name == tag
        ),
        None,
    )


def _parse_match(page: Page, row: Element) -> dict:
    times = (
        element.attributes.get("datetime")
        for element in _get_cell_elements(page, row, "col-time")
    )
    score = _get_cell_text(page, row, "col-score", "strong") or ""
    team_scores = score.split(":") if ":" in score else [None, None]
    return {
        "match_time": next((time for time in times if time is not None), None),
        "state": _get_cell_text(page, row, "col-state", "span"),
        "team_1_name": _get_cell_text(page, row, "col-home", "a"),
        "team_1_score": team_scores[0],
        "team_2_name": _get_cell_text(page, row, "col-guest", "a"),
        "team_2_score": team_scores[1],
    }


def _parse_page(markup: str) -> list[tuple]:
    page, records = Page(markup), [(0, None, [])]
    for row in (element for element in page.elements() if element.name == "tr"):
        if row.has_class("tournament"):
            records.append((len(records), _get_cell_text(page, row, "nation", "a"), []))
        elif row.has_class("match"):
            records[-1][2].append(_parse_match(page, row))
    return records


def tournaments(pages: DataFrame) -> DataFrame:
    """Return one row per page and tournament, numbered from 1, with its `matches` in page order.

    Matches before the first header are assigned to tournament 0, which has a null name.
    """
    parsed = parse_with_udf(
        decode_text(F.col("file_bytes")), _parse_page, _TOURNAMENTS_TYPE
    )
    records = repartition_if_small(pages.select("file_path", "file_bytes")).select(
        "file_path", F.inline(parsed)
    )
    return records.filter((F.col("tournament_no") > 0) | (F.size("matches") > 0))


def export_tournaments(pages: DataFrame, folder: str) -> DataFrame:
    """Write the tournaments as nested JSON records and read the export back."""
    records = tournaments(pages)
    write_json(records, folder)
    return read_json(pages.sparkSession, folder, records.schema)


def score_pages_parse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the result pages under `scores/` into tournaments with their matches."""
    folder = folder or new_temp_path(spark, "tournaments")
    return export_tournaments(stored_files(spark, data_dir, "scores/"), folder)
