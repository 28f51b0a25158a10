"""Parse and flatten collections of saved HTTP requests with arbitrarily nested folders."""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.documents import load_json, get_typed_value
from tidemill.plans.apis.readability import parse_files, report_unreadable
from tidemill.sources.files import stored_files
from tidemill.workspace import new_temp_path

# Base URL placeholders to strip from saved URLs, and defaults for missing values.
BASE_URLS = ("{{url}}", "localhost:8083")
UNNAMED_FOLDER = "Unnamed Folder"
NOT_AVAILABLE = "N/A"

_NO_ITEMS = "no_items"
_REQUESTS_SCHEMA = """requests array<struct<
    item_path: string, depth: int, folder: string, method: string, endpoint: string,
    query_params: array<struct<key: string, value: string>>, raw_body: string>>"""


def _scalar_to_string(value: object) -> str | None:
    """Convert a parsed JSON string, number or boolean to a string; return None for anything else."""
    if isinstance(value, bool):
        return json.dumps(value)
    return get_typed_value(str(value), str) if isinstance(value, str) else None


def _extract_request_fields(request: object) -> dict:
    entries = get_typed_value(request, list, "url", "query") or []
    params = [
        entry
        for entry in entries
        if isinstance(entry, dict) and {"key", "value"} <= entry.keys()
    ]
    body = get_typed_value(request, str, "body", "raw")
    is_raw = get_typed_value(request, str, "body", "mode") == "raw"
    return {
        "method": get_typed_value(request, str, "method"),
        "endpoint": get_typed_value(request, str, "url", "raw"),
        "query_params": [
            (_scalar_to_string(param["key"]), _scalar_to_string(param["value"]))
            for param in params
        ],
        "raw_body": body if is_raw and body not in ("", "null") else None,
    }


def _walk_requests(items: list) -> Iterator[dict]:
    """Yield every request nested under `items`, with its position in the folder tree."""
    stack = [(items, "", 0, None)]
    while stack:
        entries, prefix, depth, folder = stack.pop()
        for position, entry in enumerate(entries, start=1):
            item_path = f"{prefix}{position}"
            if isinstance(entry, dict) and "request" in entry:
                yield {
                    "item_path": item_path,
                    "depth": depth,
                    "folder": folder,
                    **_extract_request_fields(entry["request"]),
                }
            elif children := get_typed_value(entry, list, "item"):
                stack.append(
                    (
                        children,
                        f"{item_path}.",
                        depth + 1,
                        _scalar_to_string(entry.get("name", UNNAMED_FOLDER)),
                    )
                )


def _extract_requests(document: object) -> dict:
    items = get_typed_value(document, list, "item")
    return (
        {"problem": _NO_ITEMS}
        if items is None
        else {"requests": list(_walk_requests(items))}
    )


def parse_collections(files: DataFrame) -> DataFrame:
    """Parse each file into its `requests` from all nesting levels, or a `problem` if it is invalid.

    Column expressions cannot recurse, so folders are traversed in Python, in one pass regardless of depth.
    """
    return parse_files(files, load_json, _extract_requests, _REQUESTS_SCHEMA)


def to_relative_endpoint(url: Column) -> Column:
    """Strip base URL placeholders and leading slashes from a URL."""
    for base_url in BASE_URLS:
        url = F.ltrim(F.replace(url, F.lit(base_url)), F.lit("/"))
    return url


def flatten_requests(collections: DataFrame) -> DataFrame:
    """Return one row per request with its folder, method, endpoint, query parameters and raw body."""
    return (
        collections.select("file_path", F.inline("requests"))
        .withColumn("endpoint", to_relative_endpoint(F.col("endpoint")))
        .fillna(NOT_AVAILABLE, ["method", "endpoint"])
    )


def request_collection_flatten(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten the request collections under `collections/` into one row per request."""
    folder = folder or new_temp_path(spark, "unreadable")
    parsed = parse_collections(stored_files(spark, data_dir, "collections/"))
    return flatten_requests(report_unreadable(parsed, folder))
