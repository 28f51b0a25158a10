"""Declarative report requests: JSON documents that specify fields and typed filters by numeric ID."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
)

from tidemill.operators.filters import all_of
from tidemill.sources.tables import read_table

EQUALS_BOOLEAN = 1
AMONG_TEXTS = 2
EQUALS_NUMBER = 3
EQUALS_TEXT = 4

# Maps each operator to its accepted JSON value types and supported column types.
_OPERATOR_TYPES = {
    EQUALS_BOOLEAN: ((bool,), (BooleanType,)),
    AMONG_TEXTS: ((list,), (StringType, DateType)),
    EQUALS_NUMBER: ((int, float), (NumericType,)),
    EQUALS_TEXT: ((str,), (StringType, DateType)),
}

# Mailing lists: nurses and dentists at their preferred address, and active providers in their first year.
MAILING_LIST_REQUESTS = (
    """{"reportTypeId": 1, "tables": [{"id": 1, "fields": [28, 4, 15, 47], "filters": [
        {"id": 1, "operatorId": 1, "dataTypeId": 1, "fieldId": 48, "value": true},
        {"id": 2, "operatorId": 2, "dataTypeId": 2, "fieldId": 5, "value": ["Nurse", "Dentist"]}]}]}""",
    """{"reportTypeId": 1, "tables": [{"id": 1, "fields": [28, 4, 15, 47], "filters": [
        {"id": 1, "operatorId": 3, "dataTypeId": 3, "fieldId": 9, "value": 0},
        {"id": 2, "operatorId": 4, "dataTypeId": 4, "fieldId": 25, "value": "Active"}]}]}""",
)


class InvalidRequestError(ValueError):
    """Raised when a report request is malformed or fails validation."""


def _resolve_field(df: DataFrame, position: object) -> StructField:
    if isinstance(position, bool) or position not in range(1, len(df.columns) + 1):
        raise InvalidRequestError(
            f"Fields are numbered from 1 to {len(df.columns)}, not {position!r}."
        )
    return df.schema[int(position) - 1]


def _build_filter_condition(df: DataFrame, filter_spec: Mapping) -> Column:
    operator = filter_spec.get("operatorId")
    value = filter_spec.get("value")
    if type(operator) not in (int, float) or operator not in _OPERATOR_TYPES:
        raise InvalidRequestError(f"There is no operator {operator!r}.")
    value_types, column_types = _OPERATOR_TYPES[operator]
    if type(value) not in value_types or (
        operator == AMONG_TEXTS and not all(isinstance(v, str) for v in value)
    ):
        raise InvalidRequestError(
            f"Operator {operator} does not take the value {value!r}."
        )
    field = _resolve_field(df, filter_spec.get("fieldId"))
    if not isinstance(field.dataType, column_types):
        raise InvalidRequestError(
            f"Operator {operator} cannot test the {field.dataType.simpleString()} {field.name}."
        )
    column = (
        df[field.name].cast("string")
        if isinstance(field.dataType, DateType)
        else df[field.name]
    )
    return column.isin(value) if operator == AMONG_TEXTS else column == value


def run_request(tables: Mapping[int, DataFrame], request: str) -> list[DataFrame]:
    """Return one extract per entry in the request's `tables`, looking up the source table by the entry's `id`.

    Fields are 1-based column positions, and filters are combined with AND. Both are pushed down to the table scan.
    """
    extracts = []
    try:
        for table_spec in json.loads(request)["tables"]:
            df = tables[table_spec["id"]]
            filtered = df.filter(
                all_of(
                    _build_filter_condition(df, filter_spec)
                    for filter_spec in table_spec["filters"]
                )
            )
            extracts.append(
                filtered.select(
                    [
                        _resolve_field(df, position).name
                        for position in table_spec["fields"]
                    ]
                )
            )
    except (json.JSONDecodeError, KeyError, TypeError, AttributeError) as error:
        raise InvalidRequestError(
            f"The request is malformed or names an unknown table: {error}"
        ) from error
    return extracts


def report_request_run(
    spark: SparkSession, data_dir: str, requests: Sequence[str] = MAILING_LIST_REQUESTS
) -> DataFrame:
    """Run report requests against the provider report (table ID 1), tagging each row with its `request_no`."""
    tables = {1: read_table(spark, data_dir, "provider_report")}
    extracts = [
        extract.select(F.lit(request_no).alias("request_no"), "*")
        for request_no, request in enumerate(requests, start=1)
        for extract in run_request(tables, request)
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), extracts
    )
