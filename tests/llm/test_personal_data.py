"""Personal data against Python's regular expressions. All names and numbers are made up for the tests."""

import random

from tests.llm.plain import (
    PII_PATTERNS,
    collect_by_id,
    find_pattern_spans,
    expected_span_summary,
    create_documents_df,
)
from tests.support import get_final_plan, read_table_rows
from tidemill.llm.personal_data import find_personal_data, mask_personal_data
from tidemill.llm.queries import personal_data_report

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"0159 .-@+()aé🙂\n",
    CARD_NUMBER,
    "a@b.c",
    "x.y",
    "10.0.0.1",
    "256",
    "000000000000",
    "+1 (555) 010-9999",
    "4111111111111111",
]


def collect_spans(spark, texts) -> list[list[dict]]:
    results = collect_by_id(find_personal_data(create_documents_df(spark, texts)))
    return [results[doc_id]["spans"] for doc_id in range(len(texts))]


def test_report_matches_reference_patterns_on_sample_data(spark, data_dir):
    report_df = personal_data_report(spark, data_dir)
    results = collect_by_id(report_df)
    for row in read_table_rows(data_dir, "documents"):
        assert (
            expected_span_summary(row["text"], PII_PATTERNS).items()
            <= results[row["doc_id"]].items()
        )
    plan = get_final_plan(report_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_detection_and_masking_match_reference_on_random_fragments(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 12, 40]))) for _ in range(1500)
    ]
    texts.append(" ".join(texts))
    masked = collect_by_id(mask_personal_data(create_documents_df(spark, texts)))
    for doc_id, (text, spans) in enumerate(zip(texts, collect_spans(spark, texts))):
        assert [
            (x["kind"], x["start"], x["end"]) for x in spans if x["base"]
        ] == find_pattern_spans(text, PII_PATTERNS)
        expected, cursor = "", 0
        for span in spans:
            expected += f"{text[cursor : span['start']]}[{span['kind'].upper()}]" * (
                span["start"] >= cursor
            )
            cursor = max(cursor, span["end"])
        assert masked[doc_id]["text"] == expected + text[cursor:]


def test_checksums_and_context_words_determine_matches_and_scores(spark):
    cases = {
        f"pay by card {CARD_NUMBER}": [("card", 0.95)],
        f"tracking {CARD_NUMBER}": [("card", 0.25)],
        "4111 1111 1111 1112": [],
        f"room 77 {CARD_NUMBER}": [("adjacent_card", 0.55)],
        "GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": [
            ("iban", 0.8),
            ("iban", 0.8),
        ],
        "GB83WEST12345698765432": [],
        "SSN: 219-09-9999": [("ssn", 0.75)],
        "219-09-9999": [],
        "SSN: 666-09-9999": [],
        "call (555) 010-9999": [("national_phone", 0.85)],
        "part 555-010-9999": [],
        "version 1.2.3.4": [("ip", 0.25)],
    }
    assert [
        [(x["kind"], x["score"]) for x in spans]
        for spans in collect_spans(spark, list(cases))
    ] == list(cases.values())


def test_processes_long_adversarial_texts_in_linear_time(spark):
    texts = [
        "a" * 10**6,
        "1" * 10**6,
        "1 " * 10**5,
        "+1" + "(" * 10**6,
        "a@" + "b." * 10**5 + "c",
        "é a@b.co" * 60_000,
    ]
    assert list(map(len, collect_spans(spark, texts))) == [0, 0, 0, 0, 1, 60_000]
    assert (
        mask_personal_data(create_documents_df(spark, texts[-1:])).first().text
        == "é [EMAIL]" * 60_000
    )
