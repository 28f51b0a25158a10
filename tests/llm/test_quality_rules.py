"""Test the quality rules against reference metrics and on synthetic low-quality text."""

import base64
import random

import numpy as np

from tests.llm.plain import (
    collect_by_id,
    generate_prose,
    create_documents_df,
    expected_word_metrics,
)
from tests.support import read_table_rows
from tidemill.llm.quality_rules import QualityRules, calibrate_rules
from tidemill.llm.queries import quality_rule_report


def random_base64(num_bytes: int) -> str:
    return base64.encodebytes(random.Random(num_bytes).randbytes(num_bytes)).decode()


def test_report_matches_reference_metrics_and_rejects_base_failures(spark, data_dir):
    results = collect_by_id(quality_rule_report(spark, data_dir))
    for row in read_table_rows(data_dir, "documents"):
        assert (
            expected_word_metrics(row["text"]).items() <= results[row["doc_id"]].items()
        )
    assert not any(row["kept"] and row["base_failed"] for row in results.values())


def test_calibrated_bounds_reject_only_low_quality_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    rejected = collect_by_id(
        quality_rule_report(spark, sf_dir).filter("NOT kept AND NOT base_failed")
    )
    assert {
        row["quality"]
        for row in read_table_rows(sf_dir, "labels")
        if row["doc_id"] in rejected
    } == {0}


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "A", "é#", " ", " ", "\n", "\r\n", "\xa0", "\x1c"], k=i)
        )
        for i in range(300)
    ]
    texts += [
        None,
        "a b c d e " * 2 + generate_prose(0, 40),
        "a b c d e " * 2 + generate_prose(0, 39),
        "x " * 6,
        generate_prose(1, 200_000),
    ]
    results = collect_by_id(QualityRules().judge(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert expected_word_metrics(text).items() <= results[doc_id].items()
    assert [results[doc_id]["base_failed"] for doc_id in (301, 302)] == [False, True]


def test_assigns_expected_rejection_reasons(spark):
    cases = {
        generate_prose(0, 9): "too_short",
        generate_prose(0, 50) * 3: "repeated_words",
        "\n".join(f"item_number_{i} is_out_of_stock" for i in range(200)): "repetitive",
        random_base64(6000): "incompressible",
        generate_prose(0, 1500) + "\n" + random_base64(5000): "odd_chunks",
        generate_prose(0, 500)[:2048] + random_base64(740): "odd_chunks",
        generate_prose(0, 12): None,
        generate_prose(0, 100_000): None,
    }
    corpus = [generate_prose(i, 10 + 3 * i) for i in range(600)]
    rules = calibrate_rules(
        create_documents_df(spark, corpus + [random_base64(800)] * 600)
    )
    results = collect_by_id(rules.judge(create_documents_df(spark, [*cases, *corpus])))
    assert [results[doc_id]["reason"] for doc_id in sorted(results)] == [
        *cases.values(),
        *[None] * len(corpus),
    ]


def test_calibration_is_robust_to_near_duplicates_and_low_quality_text(spark):
    corpus = [generate_prose(i, 10 + i // 2) for i in range(3000)]
    noise_texts = [
        text
        for i in range(3000)
        for text in (f"{random_base64(800)} {i}", generate_prose(i, 200) * 3)
    ]
    baseline_bands, noisy_bands = (
        calibrate_rules(create_documents_df(spark, texts)).bands
        for texts in (corpus, corpus + noise_texts)
    )
    assert np.allclose(baseline_bands.limits, noisy_bands.limits, atol=0.06)
