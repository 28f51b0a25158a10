"""Test language identification on held-out and synthetic mixed-language text, and Viterbi against brute force."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import collect_by_id, generate_prose, create_documents_df
from tests.support import assert_rows, collect_sorted_rows, save_tables, read_table_rows
from tidemill.llm.languages import viterbi_decode, train_language_identifier
from tidemill.llm.queries import language_report

SYLLABLES = {
    "aa": "ba de ki lo mu",
    "bb": "schr ütz eng ach wo",
    "cc": "ко ва ли ст ня",
}


def test_viterbi_matches_brute_force():
    def score_path(scores: np.ndarray, labels) -> float:
        return scores[list(labels), range(len(labels))].sum() - 3 * np.count_nonzero(
            np.diff(labels)
        )

    rng = np.random.default_rng(0)
    bounds = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.integers(-6, 1, (3, bounds[-1])).astype(np.float32)
    labels = viterbi_decode(scores, bounds, 3)
    for start, end in pairwise(bounds):
        doc_scores = scores[:, start:end]
        assert score_path(doc_scores, labels[start:end]) == max(
            score_path(doc_scores, path)
            for path in product(range(3), repeat=end - start)
        )


def test_segments_mixed_language_text_into_spans(spark):
    rows = [
        (generate_prose(i, 200, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for i in range(5)
    ] + [(None, "aa"), ("x", None)]
    model = train_language_identifier(
        spark.createDataFrame(rows, "text string, lang string")
    )
    aa_text = generate_prose(8, 30, SYLLABLES["aa"]) + " ba"
    bb_text = generate_prose(9, 60, SYLLABLES["bb"]) + " wo"
    texts = [
        f"🙂 {aa_text} {bb_text}",
        f"{aa_text} achwo {aa_text}",
        f"{aa_text} жж {aa_text}",
        f"{aa_text} 漢字",
        "漢字",
        "12 + 3",
        None,
    ]
    results = collect_by_id(model.identify(create_documents_df(spark, texts)))
    spans = [
        [tuple(span.values()) for span in results[doc_id]["lang_spans"]]
        for doc_id in range(len(texts))
    ]
    assert spans[0] == [
        ("aa", 2, 2 + len(aa_text)),
        ("bb", 3 + len(aa_text), len(texts[0])),
    ]
    assert [[span[0] for span in doc_spans] for doc_spans in spans[1:4]] == [
        ["aa"],
        ["aa", "cc", "aa"],
        ["aa"],
    ]
    assert results[0]["lang_pred"] == "bb" and 0.6 < results[0]["score"] < 0.9
    assert results[4]["lang_pred"] in SYLLABLES and results[4]["score"] < 0.6
    assert [
        (results[doc_id]["lang_pred"], results[doc_id]["score"], spans[doc_id])
        for doc_id in (5, 6)
    ] == [("und", 0, [])] * 2


def test_identifies_language_of_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    results = collect_by_id(language_report(spark, sf_dir).filter("held_out"))
    is_correct = [
        row["lang"] == results[row["doc_id"]]["lang_pred"]
        for row in read_table_rows(sf_dir, "documents")
        if row["doc_id"] in results
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.99


def test_held_out_labels_do_not_affect_predictions(spark, small_data_dir, tmp_path):
    docs = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    lang = F.when(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        F.col("lang")
    )
    relabelled_dir = save_tables(tmp_path, documents=docs.withColumn("lang", lang))
    assert_rows(
        language_report(spark, relabelled_dir),
        collect_sorted_rows(language_report(spark, small_data_dir)),
    )


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_identifier(
            spark.range(300).selectExpr("'word' AS text", "id AS lang")
        )
