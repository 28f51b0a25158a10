"""Test retrieval against brute-force scoring, and leak detection with injected benchmark items."""

import math
import re

import numpy as np
import pytest

from tests.llm.plain import collect_by_id, generate_prose, create_documents_df
from tests.support import (
    assert_rows,
    get_final_plan,
    collect_sorted_rows,
    read_table_rows,
)
from tidemill.llm import documents
from tidemill.llm.decontamination import find_leaks, split_items
from tidemill.llm.decontamination.items import build_bm25_postings
from tidemill.llm.decontamination.wand import BlockMaxIndex
from tidemill.llm.queries import contamination_report
from tidemill.session import temporary_settings

ITEM_SCHEMA = "item_id string, question string, answer string"


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_wand_search_matches_brute_force(threshold):
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 301) ** 0.7
    impacts = rng.random((203, 300)) * (rng.random((203, 300)) < term_probs)
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_matrix = rng.random((900, 300)) < term_probs * rng.uniform(0, 8, (900, 1))
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms])

    queries, terms = np.nonzero(query_matrix & impacts.any(axis=0))
    hits = index.search(queries, index.term_numbers(terms), threshold)
    expected_scores = query_matrix @ impacts.T
    assert (
        sorted(list(hit[:2]) for hit in hits)
        == np.argwhere(expected_scores >= threshold).tolist()
        != []
    )
    assert all(
        math.isclose(score, expected_scores[query, entry])
        for query, entry, score in hits
    )


def test_impacts_are_normalized_bm25_scores(spark):
    schema = "item_no bigint, question array<bigint>, answer array<bigint>"
    postings_df = build_bm25_postings(
        spark.createDataFrame([(0, [1, 1], [2]), (1, [2], [])], schema)
    )
    rare = math.log(2) * 2 / (2 + 1.2 * 1.375)
    common = math.log(1.2) / (1 + 1.2 * 1.375)
    assert_rows(
        postings_df,
        [
            (1, 0, 0, rare / (rare + common)),
            (2, 0, 0, common / (rare + common)),
            (2, 1, 0, 1.0),
        ],
    )


@pytest.mark.parametrize("shard_words", [10_000, 150])
def test_detects_injected_items_at_any_offset(spark, shard_words):
    question = generate_prose(1, 30)
    answer = generate_prose(2, 45)
    long_question = generate_prose(3, 300)
    rows = [
        ("qa", question, answer),
        ("qa", question, answer),
        ("long", long_question, None),
        ("b", generate_prose(4, 20), "B"),
    ]
    items_df = spark.createDataFrame(
        [*rows, (None, None, None), ("blank", "?", "")], ITEM_SCHEMA
    )
    texts = [
        f"{generate_prose(5, 50_000)} {question.upper()}\n\nAnswer: {answer}",
        question.replace(" ", ", "),
        f"{generate_prose(6, 80)} {answer}",
        " ".join(
            "other" if i % 20 == 7 else word
            for i, word in enumerate(long_question.split())
        ),
        " ".join(sorted(f"{question} {answer}".split())),
        " ".join(question.split()[:8]),
        "B",
        None,
        *(
            f"{generate_prose(offset, offset)} {generate_prose(4, 20)} B {generate_prose(7, 200)}"
            for offset in range(10, 330)
        ),
    ]
    results = collect_by_id(
        find_leaks(create_documents_df(spark, texts), items_df, shard_words=shard_words)
    )
    leaks = [
        [
            (x["item_id"], x["question_overlap"], x["answer_overlap"])
            for x in results[doc_id]["leaks"]
        ]
        for doc_id in sorted(results)
    ]
    assert leaks[:8] == [
        [("qa", 1, 1)],
        [("qa", 1, 0)],
        [("qa", 0, 1)],
        [("long", 0.95, None)],
        [],
        [],
        [],
        [],
    ]
    assert leaks[8:] == [[("b", 1, 1)]] * 320


@pytest.mark.parametrize("broadcast_bytes", [documents.BROADCAST_BYTES, 0])
def test_merges_hits_across_shards_for_duplicate_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(documents, "BROADCAST_BYTES", broadcast_bytes)
    questions = [generate_prose(i, 30) for i in range(9)]
    items_df = spark.createDataFrame(
        [(str(i), question, None) for i, question in enumerate(questions)], ITEM_SCHEMA
    )
    docs = create_documents_df(
        spark,
        [" ".join(questions)] * 50 + [*questions, generate_prose(9, 30), "", None],
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sharded_df = find_leaks(docs, items_df, shard_words=90)
        assert ("BroadcastHashJoin" in get_final_plan(sharded_df)) == (
            broadcast_bytes > 0
        )
        assert [len(row[-1]) for row in collect_sorted_rows(sharded_df)] == [9] * 50 + [
            1
        ] * 9 + [0] * 3
        assert_rows(sharded_df, collect_sorted_rows(find_leaks(docs, items_df)))


def test_short_items_do_not_flag_common_phrases(spark):
    rows = [
        ("stray", "the", None),
        ("blank", "", "Yes"),
        ("short", "What is the capital of France?", "Paris"),
    ]
    texts = [
        "Yes, the end.",
        "What is the capital of Peru, asked Paris.",
        "What is the capital of France? Paris!",
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts), spark.createDataFrame(rows, ITEM_SCHEMA)
    )
    assert_rows(
        leaks_df.select("doc_id", "leaks.item_id"), [(0, []), (1, []), (2, ["short"])]
    )


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? Who? Me. Yes",
        "2 + 2\nAnswer: 4",
        "One. Two. Three.",
        "Only this.",
        None,
    ]
    items_df = split_items(
        spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    )
    expected = [
        ("Why? Who?", " Me. Yes"),
        ("2 + 2", " 4"),
        ("One. Two.", "Three."),
        ("Only this.", ""),
        (None, ""),
    ]
    assert_rows(items_df, [(item_id, *pair) for item_id, pair in enumerate(expected)])


def test_report_matches_substring_search_on_sample_data(spark, data_root):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    sf_dir = str(data_root / "sf0.01")
    items = [normalize(row["text"]) for row in read_table_rows(sf_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(sf_dir, "documents")
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(contamination_report(spark, sf_dir)).items()
        if row["contaminated"]
    }
    assert (
        flagged_ids
        == {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
