"""Validate job records and report requests before downstream processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import json_values as js
from tidemill.functions.arrays import drop_nulls
from tidemill.functions.json_rules import conforms, violations
from tidemill.plans.providers.report_requests import (
    AMONG_TEXTS,
    EQUALS_BOOLEAN,
    EQUALS_NUMBER,
    EQUALS_TEXT,
)
from tidemill.sources.messages import read_messages, with_parsed_body

_INTEGER_SCHEMA = {"type": "integer"}
_STRING_SCHEMA = {"type": "string"}

# JSON schema for a job record.
JOB_RECORD_SCHEMA = {
    "type": "object",
    "required": ["clientId", "role", "email", "status"],
    "additionalProperties": False,
    "properties": {
        "clientId": {**_INTEGER_SCHEMA, "minimum": 0},
        "role": {**_STRING_SCHEMA, "maxLength": 4},
        "email": _STRING_SCHEMA,
        "status": {"enum": ["Running", "Failed", "Estimated"]},
        "code": {**_STRING_SCHEMA, "pattern": "[A-Z]{3}-[0-9]{3}"},
        "taskId": {
            **_STRING_SCHEMA,
            "pattern": "[0-9a-f]{8}-[0-9a-f]{4}-[0-5][0-9a-f]{3}-[089ab][0-9a-f]{3}-[0-9a-f]{12}",
        },
    },
}

# Expected value schema for each report filter operator.
OPERATOR_VALUE_SCHEMAS = {
    EQUALS_BOOLEAN: {"type": "boolean"},
    AMONG_TEXTS: {"type": "array", "items": _STRING_SCHEMA},
    EQUALS_NUMBER: {"type": "number"},
    EQUALS_TEXT: _STRING_SCHEMA,
}


def _object_schema(**properties: Mapping) -> dict:
    return {"type": "object", "required": list(properties), "properties": properties}


def _array_schema(item_schema: Mapping) -> dict:
    return {"type": "array", "items": item_schema}


FILTER_SCHEMA = {
    **_object_schema(
        id=_INTEGER_SCHEMA,
        operatorId=_INTEGER_SCHEMA,
        dataTypeId=_INTEGER_SCHEMA,
        fieldId=_INTEGER_SCHEMA,
        value={},
    ),
    "anyOf": [
        {"properties": {"operatorId": {"enum": [operator_id]}, "value": value_schema}}
        for operator_id, value_schema in OPERATOR_VALUE_SCHEMAS.items()
    ],
}

# JSON schema for a report request. Individual filters are validated and counted separately.
REPORT_REQUEST_SCHEMA = _object_schema(
    reportTypeId=_INTEGER_SCHEMA,
    tables=_array_schema(
        _object_schema(
            id=_INTEGER_SCHEMA,
            fields=_array_schema(_INTEGER_SCHEMA),
            filters={"type": "array"},
        )
    ),
)


def validate_records(messages: DataFrame, schema: Mapping) -> DataFrame:
    """Validate each message body against `schema`, returning `is_valid` and all `violations`."""
    validated = with_parsed_body(messages).select(
        "message_id", violations(F.col("content"), schema).alias("violations")
    )
    return validated.select(
        "message_id", (F.size("violations") == 0).alias("is_valid"), "violations"
    )


def validate_report_requests(messages: DataFrame) -> DataFrame:
    """Validate each message as a report request, returning `is_valid` and its total and invalid filter counts."""
    content = F.col("content")
    filters_per_table = F.transform(
        js.elements(js.field(content, "tables")),
        lambda table: js.elements(js.field(table, "filters")),
    )
    filter_results = F.transform(
        F.flatten(drop_nulls(filters_per_table)),
        lambda entry: conforms(entry, FILTER_SCHEMA),
    )
    validated = with_parsed_body(messages).select(
        "message_id",
        conforms(content, REPORT_REQUEST_SCHEMA).alias("well_formed"),
        filter_results.alias("verdicts"),
    )
    invalid_filter_count = F.size(F.array_remove("verdicts", True))
    return validated.select(
        "message_id",
        (F.col("well_formed") & (invalid_filter_count == 0)).alias("is_valid"),
        F.size("verdicts").alias("filters"),
        invalid_filter_count.alias("bad_filters"),
    )


def job_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every job record and list each violation by field and rule."""
    return validate_records(
        read_messages(spark, data_dir, "job_records"), JOB_RECORD_SCHEMA
    )


def report_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every report request, checking that each filter's value type matches its operator."""
    return validate_report_requests(read_messages(spark, data_dir, "report_requests"))
