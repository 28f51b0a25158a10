"""Tests for message validation, log search, request upserts and corpus imports. All addresses are fictitious."""

import re

from tests.support import (
    assert_rows,
    at,
    parse_json_object,
    read_message_rows,
    create_messages_df,
    get_typed_value,
)
from tidemill.plans.corpus import imports
from tidemill.plans.messages import book_requests, logs, validation

VALID_JOB = {"clientId": 7, "role": "OPS", "email": "no address", "status": "Failed"}
EDGE_CASE_JOBS = [
    VALID_JOB,
    {},
    None,
    "null",
    '{"clientId": 1} trailing',
    '{"clientId": "x", "clientId": 1, "role": "a", "email": "", "status": "Running"}',
    *[
        {**VALID_JOB, "clientId": value}
        for value in (7.0, 1e30, -1, -1.5, True, "7", None, 10**25)
    ],
    *[
        {**VALID_JOB, "role": value}
        for value in ("😀😀😀😀", "ADMIN", 12345, ["ADMIN"])
    ],
    *[
        {**VALID_JOB, "code": value}
        for value in ("ABC-123", "ABC-1236", "ABC-123\n", None)
    ],
    {**VALID_JOB, "status": None, "Role": 1, "": 2, "a.b": 3},
]
BASE_FILTER = {"id": 1, "dataTypeId": 1, "fieldId": 2.0}
EDGE_CASE_REQUESTS = [
    {"reportTypeId": 1, "tables": []},
    {"reportTypeId": 1, "tables": {"filters": [1]}},
    {"tables": [None, {"filters": [None, [], {}]}, {"filters": "none"}]},
    *[
        {
            "reportTypeId": 1,
            "tables": [
                {
                    "id": 1,
                    "fields": [],
                    "filters": [
                        {**BASE_FILTER, "operatorId": operator, "value": value}
                    ],
                }
            ],
        }
        for operator in (1, 2.0, 3, 4, 5, True, "1")
        for value in (True, [], ["a"], ["a", None], 1.5, "1", None)
    ],
]


def is_number(value) -> bool:
    return type(value) in (int, float)


def is_integer(value) -> bool:
    return is_number(value) and value % 1 == 0


def expected_job_validation(body) -> tuple:
    record = parse_json_object(body)
    if record is None:
        return False, ["$:object"]
    required = ["clientId", "role", "email", "status"]
    patterns = {
        "code": r"[A-Z]{3}-\d{3}",
        "taskId": "[0-9a-f]{8}-[0-9a-f]{4}-[0-5][0-9a-f]{3}-[089ab][0-9a-f]{3}-[0-9a-f]{12}",
    }
    violations = [f"{name}:required" for name in required if name not in record]
    for name, value in record.items():
        is_string = isinstance(value, str)
        rule_failed = {
            "extra": name not in [*required, *patterns],
            "type": (
                not is_integer(value)
                if name == "clientId"
                else name in ["role", "email", *patterns] and not is_string
            ),
            "enum": name == "status"
            and value not in ("Running", "Failed", "Estimated"),
            "minimum": name == "clientId" and is_number(value) and value < 0,
            "maxLength": name == "role" and is_string and len(value) > 4,
            "pattern": name in patterns
            and is_string
            and not re.fullmatch(patterns[name], value),
        }
        violations += [f"{name}:{rule}" for rule in rule_failed if rule_failed[rule]]
    return not violations, sorted(violations)


def is_valid_filter(entry) -> bool:
    if not isinstance(entry, dict) or not all(
        is_integer(entry.get(name)) for name in [*BASE_FILTER, "operatorId"]
    ):
        return False
    value = entry.get("value")
    is_string_list = isinstance(value, list) and all(
        isinstance(item, str) for item in value
    )
    valid_by_operator = {
        1: isinstance(value, bool),
        2: is_string_list,
        3: is_number(value),
        4: isinstance(value, str),
    }
    return valid_by_operator.get(entry["operatorId"], False)


def expected_request_validation(body) -> tuple:
    request = parse_json_object(body) or {}
    tables = get_typed_value(request, list, "tables")
    filters = [
        entry
        for table in tables or []
        for entry in get_typed_value(table, list, "filters") or []
    ]
    invalid_filter_count = sum(not is_valid_filter(entry) for entry in filters)
    tables_valid = tables is not None and all(
        None
        not in (
            get_typed_value(table, list, "fields"),
            get_typed_value(table, list, "filters"),
        )
        and all(map(is_integer, [table.get("id"), *table["fields"]]))
        for table in tables
    )
    return (
        is_integer(request.get("reportTypeId"))
        and tables_valid
        and not invalid_filter_count,
        len(filters),
        invalid_filter_count,
    )


def test_job_record_validation(spark, data_dir):
    expected = [
        (row["message_id"], *expected_job_validation(row["body"]))
        for row in read_message_rows(data_dir, "job_records")
    ]
    assert_rows(validation.job_record_validation(spark, data_dir), expected)


def test_job_record_validation_edge_cases(spark):
    messages_df = create_messages_df(spark, "job_records", EDGE_CASE_JOBS)
    expected = [
        (row.message_id, *expected_job_validation(row.body))
        for row in messages_df.collect()
    ]
    assert_rows(
        validation.validate_records(messages_df, validation.JOB_RECORD_SCHEMA), expected
    )


def test_report_request_validation(spark, data_dir):
    expected = [
        (row["message_id"], *expected_request_validation(row["body"]))
        for row in read_message_rows(data_dir, "report_requests")
    ]
    assert_rows(validation.report_request_validation(spark, data_dir), expected)


def test_report_request_validation_edge_cases(spark):
    messages_df = create_messages_df(spark, "report_requests", EDGE_CASE_REQUESTS)
    expected = [
        (row.message_id, *expected_request_validation(row.body))
        for row in messages_df.collect()
    ]
    assert_rows(validation.validate_report_requests(messages_df), expected)


def test_log_search_includes_both_bounds_and_exports_field_records(spark, tmp_path):
    messages_df = create_messages_df(
        spark, "logs", ["[A] early", "[] x] y\nz", "[a]b] ", None, " [A] b", "[A] late"]
    )
    lines_df = logs.search_log(
        messages_df.union(messages_df), int(at(2).timestamp()), int(at(5).timestamp())
    )
    assert_rows(
        lines_df.select("message_id", *logs.LINE_FIELDS),
        [(2, "", "x] y\nz"), (3, "a]b", ""), (4, None, None), (5, None, None)],
    )
    logs.export_field_records(lines_df, f"{tmp_path}/out")
    assert_rows(
        spark.read.json(f"{tmp_path}/out").select("fields.field"),
        [(lines_df.columns,)] * 4,
    )


def test_book_requests_are_upserted_across_runs(spark, tmp_path):
    table = book_requests.open_request_table(spark, f"{tmp_path}/table")
    rejects_path = f"{tmp_path}/rejects"
    request = {"uuid": "a", "email": "reader@example.org", "title": "First"}
    book_requests.upsert_requests(
        create_messages_df(spark, "book_requests", [request, {**request, "uuid": "b"}]),
        table,
        rejects_path,
    )
    second_batch = [
        {**request, "title": "Second"},
        {**request, "email": "reader@example.org\n"},
        {**request, "title": ""},
        "{",
    ]
    book_requests.upsert_requests(
        create_messages_df(spark, "book_requests", second_batch, first_id=3),
        table,
        rejects_path,
    )
    assert_rows(
        table.read().select("request_uuid", "title"), [("a", "Second"), ("b", "First")]
    )
    assert_rows(
        spark.read.parquet(rejects_path).drop("body"),
        [(4, "bad_email"), (5, "no_title"), (6, "no_uuid")],
    )


def parse_linked_file(path: str) -> str | None:
    editor_prefixes = [
        f"https://docs.example.com/{doc_type}/d/"
        for doc_type in ("document", "spreadsheets", "presentation")
    ]
    for prefix in [
        *editor_prefixes,
        "https://drive.example.com/file/d/",
        "https://drive.example.com/open?id=",
    ]:
        file_id = path.removeprefix(prefix).split("/")[0]
        if path.startswith(prefix) and re.fullmatch(r"[\w-]+", file_id, re.ASCII):
            return file_id
    return None


def read_import_requests(data_dir):
    for message in read_message_rows(data_dir, "corpus_imports"):
        request = parse_json_object(message["body"])
        name, paths = get_typed_value(request, str, "corpus_name"), get_typed_value(
            request, list, "paths"
        )
        if name is not None and paths is not None:
            yield message["message_id"], name, [
                get_typed_value(path, str) for path in paths
            ]


def test_corpus_import_links(spark, data_dir):
    expected = []
    for message_id, _, paths in read_import_requests(data_dir):
        for path_no, path in enumerate(paths, start=1):
            if not path:
                outcome = (None, "not_text")
            elif path.startswith("gs://"):
                outcome = (path, "valid")
            elif parse_linked_file(path):
                uri = f"https://drive.example.com/file/d/{parse_linked_file(path)}/view"
                outcome = (uri, "valid" if uri == path else "converted")
            else:
                outcome = (None, "bad_format")
            expected.append((message_id, path_no, path, *outcome))
    assert_rows(imports.corpus_import_links(spark, data_dir), expected)


def test_corpus_inventory(spark, data_dir):
    corpora = {}
    for _, name, paths in read_import_requests(data_dir):
        parts = name.split("/")
        if not (
            len(parts) == 6
            and all(parts)
            and parts[::2] == ["projects", "locations", "ragCorpora"]
        ):
            name = "projects/demo/locations/west/ragCorpora/" + re.sub(
                r"[^\w-]", "_", parts[-1], flags=re.ASCII
            )
        count, files = corpora.get(name, (0, set()))
        requested_files = {
            path.split("/")[-1] if path.startswith("gs://") else parse_linked_file(path)
            for path in filter(None, paths)
        }
        corpora[name] = (count + 1, files | requested_files - {None})
    expected = [
        (name, count, len(files), sorted(files))
        for name, (count, files) in corpora.items()
    ]
    assert_rows(imports.corpus_inventory(spark, data_dir), expected)
