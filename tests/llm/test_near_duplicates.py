"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm.plain import expected_components, generate_prose, create_documents_df
from tests.support import assert_rows, spy_on_joins, read_table_rows
from tidemill.llm import documents
from tidemill.llm.near_duplicates import (
    Forest,
    drop_near_duplicates,
    near_duplicate_components,
)
from tidemill.llm.queries import near_duplicate_report


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["the"], [f"new{seed}"], [words[index], "too"]]
        )
    return " ".join(words)


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert_rows(near_duplicate_report(spark, data_dir), expected_components(texts, 4))


def test_handles_short_texts_case_whitespace_and_threshold_boundary(spark):
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É x",
        "é x",
        "a\xa0b",
        make_numbered_words(0, 13),
        make_numbered_words(0, 11),
    ]
    texts += [
        make_numbered_words(100, 203),
        make_numbered_words(100, 182),
        "go go go go",
        "go go go go go go",
    ]
    expected = [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 6),
        (1, 7),
        (1, 8),
        (10, 9),
        (8, 9),
    ]
    expected += [(100, 11), (79, 12), (1, 13), (1, 13)]
    expected_rows = [
        (doc_id, size, component, doc_id == component)
        for doc_id, (size, component) in enumerate(expected)
    ]
    assert_rows(
        near_duplicate_components(create_documents_df(spark, texts), shingle_words=4),
        expected_rows,
    )


@pytest.mark.parametrize("broadcast_ids", [documents.BROADCAST_IDS, 0])
def test_matches_brute_force_on_large_clusters_chains_and_boilerplate(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(documents, "BROADCAST_IDS", broadcast_ids)
    original = generate_prose(1, 120)
    boilerplate = generate_prose(2, 90)
    texts = [apply_random_edits(original, i, i % 9) for i in range(400)] + [
        generate_prose(3, 50)
    ] * 300
    texts += [make_numbered_words(start, start + 100) for start in range(0, 900, 9)]
    texts += [f"{boilerplate} {generate_prose(i // 2, i % 40)}" for i in range(10, 300)]
    texts += [
        generate_prose(4, 30_000),
        apply_random_edits(generate_prose(4, 30_000), 0, 300),
    ]
    components_df = near_duplicate_components(
        create_documents_df(spark, texts),
        forest=Forest(leaf_size=8),
        block_shingles=6000,
    )
    assert_rows(components_df, expected_components(dict(enumerate(texts)), 5))


def test_large_cluster_avoids_repeated_signature_lookups(spark, monkeypatch):
    texts = [f"{make_numbered_words(0, 1000)} own{i}" for i in range(150)]
    lookup_dfs = spy_on_joins(spark, monkeypatch, "signature")
    assert_rows(
        near_duplicate_components(create_documents_df(spark, texts)),
        [(doc_id, 997, 0, doc_id == 0) for doc_id in range(150)],
    )
    assert lookup_dfs and sum(df.count() for df in lookup_dfs) <= len(texts)


def test_detects_pairs_exactly_at_threshold(spark):
    texts = [
        make_numbered_words(1000 * i, 1000 * i + length)
        for i in range(500)
        for length in (44, 54)
    ]
    assert (
        near_duplicate_components(create_documents_df(spark, texts))
        .filter("kept")
        .count()
        == 500
    )


def test_higher_recall_requires_more_trees():
    assert (
        Forest(recall=0.9).sizing(0.8)[0]
        < Forest().sizing(0.8)[0]
        < Forest().sizing(0.6)[0]
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(recall=1).sizing(0.8)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_prose(0, 200)
    rows = [
        (7, text, "a"),
        (3, text + " more", "b"),
        (3, text + " more", "b"),
        (5, None, None),
        (None, "x", "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    assert_rows(
        drop_near_duplicates(docs),
        [(3, text + " more", "b"), (5, None, None), (None, "x", "c")],
    )


def test_deduplicates_by_text_with_duplicate_or_null_ids(spark):
    expected = [
        ("a", generate_prose(1, 99)),
        ("a", generate_prose(2, 99)),
        (None, generate_prose(3, 99)),
        (None, generate_prose(4, 99)),
        ("z", ""),
        ("z", ""),
    ]
    duplicates = [
        ("b", generate_prose(1, 99) + " more"),
        (None, generate_prose(2, 99)),
        (None, generate_prose(3, 99)),
    ]
    assert_rows(
        drop_near_duplicates(
            spark.createDataFrame(duplicates + expected, "doc_id string, text string")
        ),
        expected,
    )
