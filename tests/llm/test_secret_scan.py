"""Test the secret scanner against reference regexes, brute-force search and held-out data. All credentials are fake."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.plain import (
    SECRET_PATTERNS,
    collect_by_id,
    find_pattern_spans,
    generate_prose,
    expected_span_summary,
    create_documents_df,
)
from tests.support import read_table_rows
from tidemill.llm.arrays import TimeMajorLayout
from tidemill.llm.queries import secret_report
from tidemill.llm.secret_scan import planted_examples, train_secret_scanner
from tidemill.llm.secret_scan.crf import ChainModel, forward_backward
from tidemill.workspace import scratch_scope


@pytest.fixture(scope="module")
def scanner(spark):
    with scratch_scope(spark):
        return train_secret_scanner(
            planted_examples(
                create_documents_df(spark, [generate_prose(i, 40) for i in range(1000)])
            )
        )


def path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    paths = product(range(3), repeat=len(emissions))
    return {
        path: emissions[range(len(path)), list(path)].sum()
        + sum(transitions[step] for step in pairwise(path))
        for path in paths
    }


def test_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(0, 7, 150)])
    model = ChainModel(
        rng.normal([2, 0, 0], 3, (offsets[-1], 3)), rng.normal(0, 1.5, (3, 3))
    )
    continuation_mask = rng.random(offsets[-1]) < 0.7
    tags = model.decode([np.arange(offsets[-1])], offsets, continuation_mask)
    emissions = model.weights - 1000 * np.outer(~continuation_mask, [0, 0, 1])
    for start, end in pairwise(offsets):
        scores = path_scores(emissions[start:end], model.transitions)
        assert tuple(tags[start:end]) == max(scores, key=scores.get)


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        scores = path_scores(emissions[start:end], transitions)
        for path, score in scores.items():
            probability = np.exp(score - np.logaddexp.reduce(list(scores.values())))
            marginals[list(path), range(start, end)] += probability
            np.add.at(transition_counts, (list(path[:-1]), list(path[1:])), probability)
    layout = TimeMajorLayout(offsets)
    actual_marginals, actual_counts = forward_backward(
        emissions[layout.order].T, transitions, layout
    )
    assert np.allclose(layout.restore(actual_marginals), marginals) and np.allclose(
        actual_counts, transition_counts
    )


def test_sample_report_contains_exactly_the_regex_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = collect_by_id(secret_report(spark, data_dir))
    for row in read_table_rows(data_dir, "documents"):
        assert (
            expected_span_summary(row["text"], SECRET_PATTERNS).items()
            <= actual[row["doc_id"]].items()
        )
    assert not any("tagged" in row["spans"] for row in actual.values())


def test_regex_spans_are_preserved_regardless_of_tagger_output(spark, scanner):
    texts = [
        "🙂 API_KEY' : \"" + "a1" * 16,
        "token=token = abcdefgh",
        "ſecret=abcdefgh toKen=abcdefg password=abcdefgh",
        "AKIA" + "A" * 11 + " AKIAKIA" + "9" * 9,
        "f" * 31 + " " + "0" * 10**6,
    ]
    actual = collect_by_id(scanner.scan(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            tuple(span.values())
            for span in actual[doc_id]["spans"]
            if span["kind"] != "tagged"
        ]
        assert spans == find_pattern_spans(text, SECRET_PATTERNS)


def test_tagger_detects_secrets_missed_by_regexes(spark, scanner):
    # These credentials are fake test data.
    cases = {
        "send it with ghp_Zq81LmXv0TbR5yKc7WnE3uHd in the header": [
            "ghp_Zq81LmXv0TbR5yKc7WnE3uHd"
        ],
        "host: db1\nDB_PWD: c7Hq!x2Lm9\nport: 5432": ["c7Hq!x2Lm9"],
        "open postgres://admin:b4Xk92mQz7@db.example.com now": ["b4Xk92mQz7"],
        "of in " * 500: [],
        "request_id: 123e4567-e89b-42d3-a456-426614174000": [],
        "password = ${SECRET} and getSessionTimeoutLabel2 at 10.0.0.1": [],
    }
    actual = collect_by_id(scanner.scan(create_documents_df(spark, list(cases))))
    assert [
        [text[span["start"] : span["end"]] for span in actual[doc_id]["spans"]]
        for doc_id, text in enumerate(cases)
    ] == [*cases.values()]


def test_precision_and_recall_on_held_out_examples(spark, scanner):
    examples_df = planted_examples(
        create_documents_df(spark, [generate_prose(i, 40) for i in range(5000, 5500)]),
        500,
    )
    rows = scanner.scan(examples_df).collect()
    detected = [
        any(x.start <= start and end <= x.end for x in row.spans)
        for row in rows
        for start, end in row.secrets
    ]
    exact_matches = [
        (x.start, x.end) in row.secrets
        for row in rows
        for x in row.spans
        if x.kind == "tagged"
    ]
    assert np.mean(detected) > 0.95 and np.mean(exact_matches) > 0.95
