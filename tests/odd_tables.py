"""A small data folder of awkward rows, all made up for the tests.

Values are drawn from small pools, so that nulls, ties, repeated keys and dangling ids meet in every combination.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import yaml

from tests.support import at

TEXTS = [
    "a",
    "a",
    "A",
    "b",
    " a",
    "a ",
    "",
    "null",
    "é",
    "😀",
    "\uffee",
    'x,"y"\\',
    "two\nlines",
    "tab\there",
]
IDS = [f"{i:08x}-0000-4000-8000-00000000000a" for i in range(6)]
WORDS = ["red", "Red", "blue", "été", "x", "r2_d2", "42", "sea,", "名前", "\n", "\xa0"]
TIMES = [
    at(second)
    for second in (
        0,
        0.5,
        30,
        299,
        300,
        3600,
        3600.5,
        21_600,
        86_399,
        86_400,
        237_600.9,
        237_601,
    )
]
JSON_VALUES = [
    None,
    True,
    0,
    7,
    -1,
    2001,
    2001.0,
    1.5,
    2**31,
    "7",
    "2001",
    "",
    "a",
    [],
    ["a"],
    [1],
    {},
]

# Table name -> (base row count, key mode of the first column, non-null columns).
# The key mode is "unique" for a primary key, or "copies" for an ID shared by duplicate rows.
TABLE_SPECS = {
    "vehicle_positions": (400, None, ""),
    "provider_report": (1100, None, "hcp_pl_id"),
    "vocabularies": (
        4,
        "unique",
        "vocabulary_ref vocabulary_name url vocabulary_version description status",
    ),
    "concepts": (
        40,
        "unique",
        "pxordx code_type code concept_id vocabulary_id domain_id",
    ),
    "stored_files": (160, "unique", "file_path modified_at file_size file_bytes"),
    "queue_messages": (600, "copies", "published_at exchange_name routing_key"),
    "articles": (80, "unique", ""),
    "search_requests": (25, "unique", ""),
    "graph_elements": (500, "unique", "element_kind element_label"),
    "host_snapshots": (120, "copies", "host_uuid taken_at"),
    "patient_records": (40, None, "source_file row_no"),
    "store_ops": (1500, "copies", "op_time store_name op"),
    "documents": (40, "unique", ""),
    "benchmark": (10, "unique", "text"),
    "pages": (150, "unique", ""),
    "embeddings": (20, "unique", ""),
    "customer": (40, "unique", ""),
    "orders": (60, "unique", ""),
    "lineitem": (60, None, "l_orderkey"),
    "part": (30, "unique", ""),
}

VALUE_POOLS = {
    "distance_along_trip": [
        0.0,
        100.0,
        100.0,
        450.0,
        4600.0,
        9e6,
        -5.0,
        math.nan,
        math.inf,
    ],
    "inferred_trip_id": ["a", "A", "", "null"],
    "hcp_overview_profession": ["Nurse", "nurse", "Dentist"],
    "hcp_overview_status": ["Active", "Active "],
    **dict.fromkeys(["pxordx", "code_type", "concept_id"], ["a"]),
    **dict.fromkeys(["vocabulary_id", "vocabulary_ref"], ["a", "A"]),
    "domain_id": ["a", "Drug"],
    "standard_concept": ["S", "Standard"],
    "routing_key": [
        "",
        ".",
        "kern",
        "kern.",
        "kern.critical",
        "Kern.x",
        "app.db",
        "app.db.x.error",
        "error",
    ],
    "ref_id": [*TEXTS, *"cdefghijklmnop", "r" * 257],
    "publisher_name": ["a", "A", ""],
    "identifiers_json": [
        '{"DOI": "d", "PMID": 1}',
        '{"PMCID": ""}',
        '["DOI"]',
        '{"DOI": "d"',
        "null",
    ],
    "official_role": ["PRINCIPAL_INVESTIGATOR", "principal_investigator"],
    **dict.fromkeys(["src_id", "dst_id", "node_id", "other_node_id"], list(range(26))),
    "age": [17, 18, 60],
    "program": ["/System/", "/sYSTEM", "/usr/"],
    "program_arguments": ["/x", ""],
    **dict.fromkeys(["run_at_load", "keep_alive"], ["true", "true", "True"]),
    "item_name": ["com.example.a", "COM.EXAMPLE", "comXexample", ""],
    "item_path": [
        "/a/org.example.LaunchPort.plist",
        "org.example.launchport.plist\n",
        "",
    ],
    "patient_id": [*IDS, ""],
    "item_key": ["row", "row2", "Row", "", "é", *"abcdefghijklmnopqrstuvw"],
    "url": [
        "http://a/en/",
        "http://a/en/x",
        "http://a/en/é",
        "http://a/en",
        "https://a?/en/",
        "ftp://a/en/",
        "http://",
    ],
    "c_mktsegment": ["BUILDING", "building"],
    "o_orderstatus": ["F", "f"],
    "o_orderpriority": ["5-LOW", "1-URGENT"],
    "p_name": ["gear", "a GEAR b", "gea r"],
    **dict.fromkeys(["l_extendedprice", "embedding"], [0.25, -3.5]),
}
EXCHANGES = """
    logs file_lists publications book_requests tasks task_events job_records report_requests corpus_imports
""".split()
NODE_LABELS = [
    "Person",
    "Person",
    "Person",
    "Person",
    "Drink",
    "Concept",
    "ConceptGroup",
    "ConceptGroup",
]
EDGE_LABELS = ["FRIEND", "FRIEND", "LIKES", "CONTAINS", "ASSOCIATED_WITH"]
PAGE_HEADS = [
    "<title> A &amp; B </title><body>",
    "<title></title><BODY class='x'>",
    "<body>",
    "<title>no body</title>",
]
PAGE_PARTS = [
    "<p>a\n b</p>",
    "<h1>&eacute;&nbsp;</h1>",
    "<script>'</p>'</script>",
    "<!-- <p> -->",
    " 1 < 2 ",
    "<br>",
]
OPS = {
    "counters": ["set", "incr", "decr"],
    "lists": ["rpush"],
    "sets": ["sadd"],
    "cells": ["put", "put", "delete"],
    "docs": ["save", "save", "save", "delete"],
    "persons": ["upsert", "update", "delete"],
    "graph": ["befriend", "unfriend"] * 30 + ["drop"],
}
LINKS = [
    "https://docs.example.com/document/d/A_1/edit",
    "https://drive.example.com/file/d/A_1/view",
    "https://drive.example.com/open?id=b-2",
    "https://drive.example.com/open?id=b&x",
    "https://drive.example.com/file/d/c\n",
    "gs://bucket/",
    "gs://bucket/é",
    "",
    7,
    None,
]


class EdgeCaseGenerator(random.Random):
    """Generate random column values, JSON documents and files."""

    def some(self, factory: Callable, max_items: int = 4) -> list:
        return [factory() for _ in range(self.randint(0, max_items))]

    def text(self, tokens: list[str], max_tokens: int, separator: str = "") -> str:
        return separator.join(self.some(lambda: self.choice(tokens), max_tokens))

    def value(self, name: str, dtype: pa.DataType, non_null: bool = False):
        if not non_null and self.random() < 0.15:
            return None
        if pa.types.is_list(dtype):
            return self.some(lambda: self.value(name, dtype.value_type))
        if pa.types.is_struct(dtype):
            return {field.name: self.value(field.name, field.type) for field in dtype}
        type_pools = [
            (pa.types.is_integer, [-1, 0, 1, 2, 10]),
            (
                pa.types.is_floating,
                [0.0, 1.5, 90.0, -180.0, 1000.0, math.nan, math.inf],
            ),
            (pa.types.is_timestamp, TIMES),
            (pa.types.is_date, [date(1969, 12, 31), date(2025, 3, 3)]),
            (pa.types.is_boolean, [True, False]),
        ]
        return self.choice(
            VALUE_POOLS.get(name)
            or next((pool for is_type, pool in type_pools if is_type(dtype)), TEXTS)
        )

    def record(self, **pools: list) -> dict:
        """Generate a JSON object, randomly omitting some fields and setting others to arbitrary JSON values."""
        included = {name: pool for name, pool in pools.items() if self.random() < 0.92}
        return {
            name: self.choice(pool if self.random() < 0.88 else JSON_VALUES)
            for name, pool in included.items()
        }

    def body(self, **pools: list) -> str | None:
        text = json.dumps(self.record(**pools), ensure_ascii=self.random() < 0.5)
        return (
            text
            if self.random() < 0.85
            else self.choice(
                [None, "", text[:-1], f"[{text}]", f"{text} x", f" {text}"]
            )
        )

    def report_table(self) -> dict:
        def generate_filter() -> dict:
            operator, value = self.choice(
                [(1, False), (2, ["a"]), (3, 1.5), (4.0, "a"), (5, "a")]
            )
            return self.record(
                id=[1],
                operatorId=[operator],
                dataTypeId=[2.0],
                fieldId=[3],
                value=[value],
            )

        return self.record(
            id=[1], fields=[[1, 2.0]], filters=[self.some(generate_filter, 2)]
        )

    def message_body(self, exchange: str) -> str | None:
        if exchange == "logs":
            return self.text(["[", "[", "] ", "]", "a", "\n"], 5)
        if exchange == "file_lists":
            return self.text(
                [
                    "s3://landing/a",
                    "s3://landing/ a",
                    "s3://landing/z",
                    "s3://b/a",
                    "s3://landing/",
                    "",
                ],
                3,
                ",",
            )
        corpora = [
            "a",
            "x/a",
            "😀 b",
            "",
            "projects/p/locations/l/ragCorpora/c",
            "projects//locations/l/ragCorpora/a",
        ]
        fields = {
            "publications": {"user_id": TEXTS, "description": TEXTS},
            "book_requests": {
                "uuid": TEXTS,
                "title": TEXTS,
                "email": ["a@b.example", "a@b", "a@b.example\n"],
            },
            "tasks": {"uuid": IDS, "file_id": [str(i) for i in range(0, 170, 4)]},
            "task_events": {
                "uuid": TEXTS,
                "status": ["Pending", "Pending", "Running", "Failed", "done"],
                "type": TEXTS,
            },
            "job_records": {
                "role": TEXTS,
                "clientId": [1],
                "email": TEXTS,
                "status": ["Failed"],
                "taskId": IDS,
            },
            "report_requests": {
                "reportTypeId": [1],
                "tables": [self.some(self.report_table, 2)],
            },
            "corpus_imports": {
                "corpus_name": corpora,
                "paths": [self.some(lambda: self.choice(LINKS))],
            },
        }
        return self.body(**fields[exchange])

    def write(self) -> dict:
        store = self.choice(list(OPS))
        values = {
            "counters": self.choice(
                ["5", "-007", "+1", "1 ", "9" * 18, "9" * 19, "٣", None]
            ),
            "persons": self.body(node_name=TEXTS, age=[30, 30.0, -(2**31)], city=TEXTS),
            "docs": self.body(
                type=["Person", "Candidate", "person"],
                name=TEXTS,
                year=[2001, 1994],
                address=[self.record(city=TEXTS, geo=[self.record(zone=[3])])],
                languages=[self.body(en=TEXTS, EN=TEXTS)],
                skills=[self.text(TEXTS, 4, " ")],
            ),
        }
        return {
            "store_name": store,
            "op": self.choice([*OPS[store] * 4, "other"]),
            "field_name": self.choice(["node_name", "city", "age", "", None]),
            "op_value": values.get(store, self.choice([*TEXTS, None])),
        }

    def specification(self) -> dict:
        def make_operation() -> list:
            return [
                self.record(tags=[self.some(lambda: self.choice(["a", "A", "", 1]))])
            ]

        paths = self.some(
            lambda: self.record(
                get=make_operation(),
                delete=make_operation(),
                PUT=make_operation(),
                patch=make_operation(),
            )
        )
        return self.record(
            paths=[dict(zip(self.sample(["/b", "/a", "/é", "/A", ""], 4), paths))]
        )

    def saved_entry(self, depth: int = 0) -> dict:
        if depth < 3 and self.random() < 0.4:
            name = {"name": self.choice(TEXTS)} if self.random() < 0.8 else {}
            return name | self.record(
                item=[self.some(lambda: self.saved_entry(depth + 1))]
            )
        query = self.some(
            lambda: self.choice(
                [{"key": "k"}, {"key": "k", "value": None}, {"key": "", "value": "v"}]
            )
        )
        url = self.record(
            raw=[self.text(["{{url}}", "/", "localhost:8083", "a"], 5)], query=[query]
        )
        return {
            "request": self.record(
                method=["GET"],
                url=[url],
                body=[self.record(mode=["raw", "form"], raw=TEXTS)],
            )
        }

    def file(self, row_index: int) -> dict:
        def generate_lines(line_factory: Callable[[], str]) -> str:
            return "".join(
                self.choice(["\n", "\r\n", "\n\n"]) + line
                for line in self.some(line_factory)
            )

        def generate_row(pool: list[str], separator: str, *field_counts: int) -> str:
            return separator.join(self.choices(pool, k=self.choice(field_counts)))

        release_pool = ["a"] * 25 + [
            "A",
            " a ",
            "é",
            "\xa0",
            "",
            '"a"',
            '"two\nlines"',
            'a"b',
            "Standard",
            "Invalid",
        ]
        trips_csv = "tripduration,start_station_name,end_station_name" + generate_lines(
            lambda: generate_row([*"17é", "", "1.5"], ",", 3)
        )
        score_rows = [
            '<tr class="tournament"><th class="nation"><a>A &amp; B</a></th></tr>',
            '<tr class="x match"><td class="col-score"><strong>1:2</strong></td></tr>',
            '<tr class="match"><td class="col-home"><a> é </a></td></tr>',
            '<!-- <tr class="match"></tr> -->',
            '<tr class="matches"></tr>',
        ]
        path_template, text = [
            (
                "vocabularies/{}.csv",
                "header"
                + generate_lines(lambda: generate_row(release_pool, "\t", 6, 6, 7, 5)),
            ),
            (
                "concepts/" + self.choice(["a", "b", "b_c"]) + "_{}.tsv",
                "h" + generate_lines(lambda: generate_row(release_pool, "\t", 34, 9)),
            ),
            (
                "groups/{}.csv",
                self.text(
                    [*IDS, IDS[0].upper(), f"{IDS[1]},b", f'"{IDS[2]}"', ""], 4, "\r\n"
                ),
            ),
            (
                "specs/{}.json",
                json.dumps(self.specification())[: self.choice([None] * 9 + [-1])],
            ),
            (
                "specs/{}.yaml",
                yaml.safe_dump(self.specification()) + self.choice([""] * 9 + ["]"]),
            ),
            (
                "collections/{}.json",
                json.dumps(self.record(item=[self.some(self.saved_entry)])),
            ),
            ("scores/{}.html", self.text(score_rows, 6)),
            (
                "analytics/" + self.choice(["t/", "T/", "/", "", "t/u/"]) + "{}.csv",
                trips_csv,
            ),
        ][row_index % 8]
        content = text.encode("latin-1" if row_index % 8 < 2 else "utf-8")
        return {
            "file_id": str(row_index),
            "file_path": path_template.format(row_index),
            "file_size": len(content),
            "file_bytes": content,
        }

    def vector(self) -> list | None:
        valid = [self.choice([0.0, 0.5, 1.0, -0.25]) for _ in range(4)] + [0.0] * 1020
        return self.choice(
            [valid] * 12
            + [
                None,
                valid[1:],
                [*valid[1:], None],
                [*valid[1:], math.nan],
                [0.0] * 1024,
            ]
        )

    def particulars(self, table: str, row_index: int) -> dict:
        """Generate table-specific overrides for columns that are interdependent or hold structured data."""
        match table:
            case "stored_files":
                return self.file(row_index)
            case "store_ops":
                return self.write()
            case "queue_messages":
                exchange = self.choice(EXCHANGES)
                return {"exchange_name": exchange, "body": self.message_body(exchange)}
            case "articles":
                return {
                    "dense_vector": self.vector(),
                    "summary": self.text(WORDS, 9, " "),
                }
            case "search_requests":
                null_filters = self.sample(
                    ["min_year", "publisher_name", "mesh_term"], 2
                )
                return {
                    "dense_vector": self.vector(),
                    "query_text": self.text(WORDS, 3, " "),
                } | dict.fromkeys(null_filters)
            case "graph_elements" if row_index < 24:
                return {
                    "element_kind": "node",
                    "element_label": NODE_LABELS[row_index % len(NODE_LABELS)],
                }
            case "graph_elements":
                return {
                    "element_kind": "edge",
                    "element_label": self.choice(EDGE_LABELS),
                }
            case "patient_records":
                return {"row_no": row_index}
            case "documents" | "benchmark":
                return (
                    {"text": self.text(WORDS, self.choice([3, 9, 1500]), " ")}
                    if row_index % 7
                    else {}
                )
            case "pages":
                return (
                    {"html": self.choice(PAGE_HEADS) + self.text(PAGE_PARTS, 4)}
                    if row_index % 7
                    else {}
                )
        return {}


def build_edge_case_tables(output_dir: Path, sample_dir: Path, seed: int) -> None:
    """Write edge-case Parquet tables to `output_dir` using the schemas of the tables in `sample_dir`."""
    generator = EdgeCaseGenerator(seed)
    pq.write_table(
        pq.read_table(sample_dir / "nation.parquet"), output_dir / "nation.parquet"
    )
    for table, (num_rows, key_mode, non_null_cols) in TABLE_SPECS.items():
        schema = pq.read_schema(sample_dir / f"{table}.parquet")
        rows = [
            {
                field.name: generator.value(
                    field.name, field.type, field.name in non_null_cols.split()
                )
                for field in schema
            }
            | ({schema.names[0]: row_index} if key_mode else {})
            | generator.particulars(table, row_index)
            for row_index in range(num_rows)
        ]
        if key_mode != "unique" and table != "patient_records":
            rows += generator.choices(rows, k=num_rows // 5)
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
