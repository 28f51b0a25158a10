"""Parse and validate requests to import documents into a corpus from office document links or a storage bucket."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.functions.arrays import expand_struct
from tidemill.functions.links import DocumentService, last_path_segment
from tidemill.functions.text import is_full_match
from tidemill.operators.nesting import sorted_lists
from tidemill.sources.messages import read_messages, with_parsed_body

# Default prefix for unqualified corpus names, and the pattern of a fully qualified resource name.
CORPUS_RESOURCE_PREFIX = "projects/demo/locations/west/ragCorpora/"
_RESOURCE_NAME_REGEX = "projects/[^/]+/locations/[^/]+/ragCorpora/[^/]+"
_BUCKET_SCHEME = "gs://"


def parse_import_requests(messages: DataFrame) -> DataFrame:
    """Return the `message_id`, `corpus_name` and `paths` of well-formed requests. Non-string paths become null."""
    content = F.col("content")
    paths = F.transform(js.elements(js.field(content, "paths")), js.as_string)
    request = F.struct(
        js.string_field(content, "corpus_name").alias("corpus_name"),
        paths.alias("paths"),
    )
    return (
        with_parsed_body(messages).select("message_id", expand_struct(request)).dropna()
    )


def validate_sources(
    requests: DataFrame, service: DocumentService = DocumentService()
) -> DataFrame:
    """Return each requested path with its `canonical_uri` and `status`: valid, converted, not_text or bad_format."""
    source = F.col("source_path")
    canonical = F.col("canonical_uri")
    status = (
        F.when(source.isNull() | (source == ""), "not_text")
        .when(canonical.isNull(), "bad_format")
        .when(canonical == source, "valid")
        .otherwise("converted")
    )
    uri = F.when(source.startswith(_BUCKET_SCHEME), source).otherwise(
        service.view_link(service.file_id(source))
    )
    return (
        requests.select(
            "message_id", F.posexplode("paths").alias("path_no", "source_path")
        )
        .withColumns({"path_no": F.col("path_no") + 1, "canonical_uri": uri})
        .withColumn("status", status)
    )


def resource_name(corpus_name: Column, prefix: str = CORPUS_RESOURCE_PREFIX) -> Column:
    """Return a fully qualified name unchanged; otherwise append its sanitized last path segment to `prefix`."""
    sanitized = F.regexp_replace(last_path_segment(corpus_name), "[^A-Za-z0-9_-]", "_")
    return F.when(
        is_full_match(corpus_name, _RESOURCE_NAME_REGEX), corpus_name
    ).otherwise(F.concat(F.lit(prefix), sanitized))


def list_corpus_files(
    requests: DataFrame, service: DocumentService = DocumentService()
) -> DataFrame:
    """Return one row per corpus (`resource_name`) and distinct imported `file_id`."""
    path = F.col("path")
    file_id = F.when(
        path.startswith(_BUCKET_SCHEME), last_path_segment(path)
    ).otherwise(service.file_id(path))
    corpus_paths = requests.select(
        resource_name(F.col("corpus_name")).alias("resource_name"),
        F.explode("paths").alias("path"),
    )
    return (
        corpus_paths.select("resource_name", file_id.alias("file_id"))
        .dropna()
        .distinct()
    )


def summarize_corpora(
    requests: DataFrame, service: DocumentService = DocumentService()
) -> DataFrame:
    """Return each corpus's request count (`imports`), `file_count` and sorted distinct `file_ids`."""
    corpus = resource_name(F.col("corpus_name")).alias("resource_name")
    import_counts = requests.groupBy(corpus).agg(F.count("*").alias("imports"))
    file_lists = sorted_lists(
        list_corpus_files(requests, service),
        "resource_name",
        F.col("file_id"),
        "file_ids",
    )
    file_ids = F.coalesce("file_ids", F.array())
    return import_counts.join(file_lists, "resource_name", "left").select(
        "resource_name",
        "imports",
        F.size(file_ids).cast("bigint").alias("file_count"),
        file_ids.alias("file_ids"),
    )


def corpus_import_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sources of corpus import requests and convert document links to canonical form."""
    return validate_sources(
        parse_import_requests(read_messages(spark, data_dir, "corpus_imports"))
    )


def corpus_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the import requests and list the distinct imported files for each corpus."""
    return summarize_corpora(
        parse_import_requests(read_messages(spark, data_dir, "corpus_imports"))
    )
