"""Current versions and typed views of schemaless JSON documents."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.functions.arrays import drop_nulls
from tidemill.operators.filters import matches_selector
from tidemill.operators.ranking import latest_per_key
from tidemill.plans.stores.writes import (
    WRITE_ORDER,
    is_op,
    filter_keyed_writes,
    read_store_writes,
)
from tidemill.sources.versioned import VersionedTable
from tidemill.workspace import new_temp_path

# Maps each column of the merged view to the dotted path and type of its source field.
MERGED_COLUMNS = {
    "doc_type": ("type", "string"),
    "doc_name": ("name", "string"),
    "doc_year": ("year", "integer"),
    "passport": ("passport", "string"),
    "title": ("title", "string"),
    "author": ("author", "string"),
    "doc_date": ("date", "string"),
    "city": ("address.city", "string"),
    "zone": ("address.geo.zone", "integer"),
}

# Saved searches: all persons, everything from 2001, and the persons from 2001.
SAVED_SELECTORS = (
    '{"type": "Person"}',
    '{"year": {"$eq": 2001}}',
    '{"type": "Person", "year": {"$eq": 2001}}',
)

_MAX_INTEGER = 10**18 - 1


def get_current_documents(writes: DataFrame) -> DataFrame:
    """Return the `item_key` and JSON string `document` for every key whose latest valid write is a save.

    A save is valid only if its value is a JSON object.
    """
    valid_writes = filter_keyed_writes(writes).filter(
        is_op("delete") | (is_op("save") & js.is_object(js.parse(F.col("op_value"))))
    )
    latest_writes = latest_per_key(valid_writes, ["item_key"], WRITE_ORDER)
    return latest_writes.filter(is_op("save")).select(
        "item_key", F.col("op_value").alias("document")
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    return documents.select("item_key", js.parse(F.col("document")).alias("content"))


def _extract_typed_field(path: str, json_type: str) -> Column:
    value = js.field(F.col("content"), *path.split("."))
    if json_type == "string":
        return js.as_string(value)
    number = js.as_integer(value)
    return F.when(number.between(-_MAX_INTEGER, _MAX_INTEGER), number)


def build_merged_view(
    documents: DataFrame, columns: Mapping[str, tuple[str, str]] = MERGED_COLUMNS
) -> DataFrame:
    """Project heterogeneous documents onto a single schema; missing fields and type mismatches become null."""
    fields = [
        _extract_typed_field(path, json_type).alias(name)
        for name, (path, json_type) in columns.items()
    ]
    return _parse_documents(documents).select(
        "item_key",
        F.array_sort(js.keys(F.col("content"))).alias("field_names"),
        *fields
    )


def find_documents(
    documents: DataFrame, selectors: Sequence[str], fields: str
) -> DataFrame:
    """Evaluate JSON selectors in one pass, returning a row per `selector_no` (1-based) and matching document.

    `fields` is a JSON list of dotted paths. Paths in the merged view use its column names and types;
    any other path is returned as a JSON string in a column named after the path.
    """
    content = F.col("content")
    typed_fields = {
        path: _extract_typed_field(path, json_type).alias(name)
        for name, (path, json_type) in MERGED_COLUMNS.items()
    }
    projection = [
        (
            typed_fields[path]
            if path in typed_fields
            else F.to_json(js.field(content, *path.split("."))).alias(path)
        )
        for path in json.loads(fields)
    ]
    matches = [
        F.when(matches_selector(content, json.loads(selector)), selector_no)
        for selector_no, selector in enumerate(selectors, start=1)
    ]
    return _parse_documents(documents).select(
        F.explode(drop_nulls(F.array(*matches))).alias("selector_no"),
        "item_key",
        *projection
    )


def _build_ability_struct(kind: str, name: Column, level: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        name.alias("ability"),
        level.cast("string").alias("ability_level"),
    )


def explode_abilities(documents: DataFrame) -> DataFrame:
    """Explode each Candidate document into one row per language and one row per skill.

    `languages` is a JSON-encoded object of proficiency levels, and `skills` is a space-separated
    string. If one field is malformed, the other is still extracted.
    """
    content = F.col("content")
    levels = js.members(js.parse(js.string_field(content, "languages")))
    languages = F.transform(
        F.map_entries(levels),
        lambda entry: _build_ability_struct(
            "language", entry["key"], js.as_string(entry["value"])
        ),
    )
    skill_names = F.array_remove(
        F.array_distinct(F.split(js.string_field(content, "skills"), " ")), ""
    )
    skills = F.transform(
        skill_names,
        lambda skill_name: _build_ability_struct("skill", skill_name, F.lit(None)),
    )
    is_candidate = js.equals(js.field(content, "type"), "Candidate")
    return _parse_documents(documents).select(
        "item_key",
        F.inline(
            F.when(is_candidate, F.concat(drop_nulls(languages), drop_nulls(skills)))
        ),
    )


def documents_merged(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the current documents as raw JSON and return the merged view of their fields."""
    folder = folder or new_temp_path(spark, "documents")
    table = VersionedTable(spark, folder)
    table.replace(get_current_documents(read_store_writes(spark, data_dir, "docs")))
    return build_merged_view(table.read())


def document_selector_find(
    spark: SparkSession,
    data_dir: str,
    selectors: Sequence[str] = SAVED_SELECTORS,
    fields: str = '["name", "year"]',
) -> DataFrame:
    """Query the current documents with JSON selectors and return the requested fields."""
    return find_documents(
        get_current_documents(read_store_writes(spark, data_dir, "docs")),
        selectors,
        fields,
    )


def candidate_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the languages and skills of job candidates into rows."""
    return explode_abilities(
        get_current_documents(read_store_writes(spark, data_dir, "docs"))
    )
