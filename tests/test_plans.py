"""Physical plan tests for lazy queries: predicate pushdown, column pruning and disallowed operators."""

import inspect
import re

import pytest

from tidemill.plans.catalog import discover_named_queries
from tidemill.plans.messages import logs
from tidemill.session import temporary_settings

QUERIES = discover_named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "folder" not in inspect.signature(query).parameters
]


def get_initial_plan(spark, data_dir: str, query_name: str) -> str:
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        return (
            QUERIES[query_name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(spark, small_data_dir, name):
    plan = get_initial_plan(spark, small_data_dir, name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("id_list_check", "StringStartsWith(file_path,groups/)", "modified_at"),
        ("storage_usage", "", "file_bytes"),
        ("log_window_parse", "GreaterThanOrEqual(published_at,", "routing_key"),
        ("kv_counters", "EqualTo(store_name,counters)", "node_id"),
        (
            "report_request_run",
            "In(hcp_overview_profession, [Dentist,Nurse])",
            "hcp_online_presence_url",
        ),
        ("graph_friend_lists", "EqualTo(element_label,FRIEND)", "city"),
        ("host_user_groups", "", "processes"),
        ("customer_orders_nested", "EqualTo(o_orderstatus,F)", "o_orderdate"),
        ("patient_group_lookup", "", "dx"),
        ("patient_diagnosis_counts", "", "px:"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, monkeypatch, name, pushed, unread
):
    # Materializing the log lines would hide the source scan from the plan.
    monkeypatch.setattr(logs, "materialize", lambda df, _: df)
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)",
        get_initial_plan(spark, small_data_dir, name),
    )
    assert any(pushed in filters for filters, _ in scans)
    assert not any(unread in schema for _, schema in scans)
