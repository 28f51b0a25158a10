"""Parse API specifications, in which `paths` maps each endpoint to its operations by HTTP method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.documents import load_json, load_yaml_outline, get_typed_value
from tidemill.plans.apis.readability import parse_files, report_unreadable
from tidemill.sources.exports import write_csv
from tidemill.sources.files import stored_files, filter_by_suffix
from tidemill.workspace import new_temp_path

# Supported HTTP methods in output order, and the default tag for untagged operations.
METHODS = ("get", "post", "put", "delete")
DEFAULT_TAG = "Uncategorized"

_NO_PATHS = "no_paths"
_PREFIX = "specs/"


def _extract_tags(operation: dict) -> list[str] | None:
    tags = get_typed_value({"tags": [DEFAULT_TAG]} | operation, list, "tags")
    return (
        None
        if tags is None
        else [get_typed_value(tag, str) for tag in tags if type(tag) is str]
    )


def _extract_json_operations(document: object) -> dict:
    if (paths := get_typed_value(document, dict, "paths")) is None:
        return {"problem": _NO_PATHS}
    operations = [
        (get_typed_value(endpoint, str), method.upper(), tags)
        for endpoint, path_item in paths.items()
        for method in METHODS
        if (operation := get_typed_value(path_item, dict, method)) is not None
        and (tags := _extract_tags(operation)) is not None
    ]
    return {"operations": operations}


def parse_json_specifications(files: DataFrame) -> DataFrame:
    """Parse each JSON file into `operations` (`endpoint`, `method`, `tags`), or a `problem` if it is invalid.

    Spark's built-in JSON parser is avoided because it treats documents with very long strings as malformed.
    """
    schema = "operations array<struct<endpoint: string, method: string, tags: array<string>>>"
    return parse_files(
        filter_by_suffix(files, ".json"), load_json, _extract_json_operations, schema
    )


def explode_endpoint_tags(specifications: DataFrame) -> DataFrame:
    """Return one row per operation and tag, preserving duplicate tags."""
    operations = specifications.select("file_path", F.inline_outer("operations"))
    return operations.select(
        "file_path", F.explode("tags").alias("tag"), "method", "endpoint"
    )


def count_endpoints_by_method(endpoints: DataFrame) -> DataFrame:
    """Count endpoints by method, per file and tag (`scope` = "tag") and per file (`scope` = "file")."""
    method_counts = [
        F.count_if(F.col("method") == method.upper()).alias(f"{method}s")
        for method in METHODS
    ]
    scope = F.when(F.grouping("tag") == 1, "file").otherwise("tag")
    counts = endpoints.groupingSets(
        [["file_path", "tag"], ["file_path"]], "file_path", "tag"
    ).agg(scope.alias("scope"), *method_counts, F.count("*").alias("total"))
    return counts.fillna({"tag": ""}).select(
        "file_path", "scope", "tag", *[f"{method}s" for method in METHODS], "total"
    )


def _extract_yaml_operations(document: object) -> dict:
    if (paths := get_typed_value(document, dict, "paths")) is None:
        return {"problem": _NO_PATHS}
    endpoints = sorted(
        endpoint for endpoint, path_item in paths.items() if isinstance(path_item, dict)
    )
    return {
        "operations": [
            (path, method.upper())
            for path in endpoints
            for method in METHODS
            if method in paths[path]
        ]
    }


def parse_yaml_specifications(files: DataFrame) -> DataFrame:
    """Parse each YAML file into `operations` ordered by `endpoint` and `method`, or a `problem` if it is invalid."""
    schema = "operations array<struct<endpoint: string, method: string>>"
    return parse_files(
        filter_by_suffix(files, ".yaml"),
        load_yaml_outline,
        _extract_yaml_operations,
        schema,
    )


def number_endpoints(specifications: DataFrame) -> DataFrame:
    """Return each operation with its position in the file (`endpoint_no`) and the file's method and overall totals."""
    methods = F.col("operations.method")
    file_total = F.size("operations").cast("bigint")
    counts = F.transform(
        F.array_distinct(methods),
        lambda method: file_total - F.size(F.array_remove(methods, method)),
    )
    totals = {
        "file_total": file_total,
        "by_method": F.map_from_arrays(F.array_distinct(methods), counts),
    }
    operations = specifications.withColumns(totals).select(
        "*", F.posexplode("operations").alias("index", "operation")
    )
    return operations.select(
        "file_path",
        (F.col("index") + 1).alias("endpoint_no"),
        "operation.*",
        F.col("by_method")[F.col("operation.method")].alias("method_total"),
        "file_total",
    )


def export_endpoints(files: DataFrame, folder: str) -> DataFrame:
    """Export the tagged endpoints of JSON specifications and an unreadable-file report as CSV; return the endpoints."""
    endpoints = explode_endpoint_tags(
        report_unreadable(parse_json_specifications(files), f"{folder}/unreadable")
    )
    write_csv(endpoints, f"{folder}/endpoints")
    return endpoints


def api_endpoints_by_tag(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten the JSON specifications under `specs/` into endpoints by tag and method."""
    folder = folder or new_temp_path(spark, "api-endpoints")
    return export_endpoints(stored_files(spark, data_dir, _PREFIX), folder)


def api_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the endpoints of each JSON specification per tag and method, with totals per file."""
    return count_endpoints_by_method(
        explode_endpoint_tags(
            parse_json_specifications(stored_files(spark, data_dir, _PREFIX))
        )
    )


def api_yaml_endpoints(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the endpoints of the YAML specifications under `specs/` in path order, with totals per method."""
    folder = folder or new_temp_path(spark, "unreadable")
    parsed = parse_yaml_specifications(stored_files(spark, data_dir, _PREFIX))
    return number_endpoints(report_unreadable(parsed, folder))
