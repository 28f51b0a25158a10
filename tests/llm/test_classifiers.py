"""The toxicity and quality classifiers by held-out accuracy. The insults are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.plain import collect_by_id, generate_prose, create_documents_df
from tests.support import assert_rows, collect_sorted_rows, save_tables, read_table_rows
from tidemill.llm.learning import sample_labelled_texts, sigmoid
from tidemill.llm.quality_model import fit_temperature
from tidemill.llm.queries import quality_scores, toxicity_scores
from tidemill.llm.toxicity import ToxicityTrainingConfig, train_toxicity_classifier
from tidemill.llm.word_vectors import DIMENSIONS, train_word_vectors

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_predicts_held_out_labels(spark, data_root, query, label, threshold):
    sf_dir = str(data_root / "sf0.1")
    results = collect_by_id(query(spark, sf_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in results.values()
    )
    held_out = [
        row
        for row in read_table_rows(sf_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    results[row["doc_id"]]["predicted"] == value
                    for row in held_out
                    if row[label] == value
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_affect_predictions(
    spark, small_data_dir, tmp_path, query
):
    docs, labels_df = (
        spark.read.parquet(f"{small_data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).cast("int")
    flipped_df = labels_df.withColumns(
        {name: F.abs(F.col(name) - is_held_out) for name in ("toxic", "quality")}
    )
    relabelled_dir = save_tables(
        tmp_path, documents=docs.select("doc_id", "text"), labels=flipped_df
    )
    assert_rows(
        query(spark, relabelled_dir), collect_sorted_rows(query(spark, small_data_dir))
    )


def test_pairing_prevents_false_positives_on_identity_terms(spark):
    rng = random.Random(0)
    identity_terms = ["gay", "muslim", "black"]
    insults = ["idiots", "scum", "vermin", "so"]
    toxic = [
        f"{generate_prose(i, 5)} {rng.choice(identity_terms)} people are {rng.choice(insults)}"
        for i in range(150)
    ]
    non_toxic = [
        f"{generate_prose(i, 5)} some people are {rng.choice(['kind', 'here', 'so'])}"
        for i in range(150, 600)
    ]
    docs = create_documents_df(spark, toxic + non_toxic)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(600)], LABEL_SCHEMA
    )
    eval_texts = [
        *(f"My {term} people are here" for term in identity_terms),
        "They are scum",
        f"{generate_prose(0, 50_000)} are vermin",
    ]

    def train_and_predict(pairing: float) -> list[int]:
        results = collect_by_id(
            train_toxicity_classifier(
                docs, labels_df, ToxicityTrainingConfig(pairing=pairing)
            ).score(create_documents_df(spark, eval_texts))
        )
        return [results[doc_id]["predicted"] for doc_id in range(len(eval_texts))]

    assert train_and_predict(0)[:3] == [1, 1, 1]
    assert train_and_predict(ToxicityTrainingConfig.pairing) == [0, 0, 0, 1, 1]


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the small {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we drive trucks very fast",
        None,
    ]
    model = train_word_vectors(create_documents_df(spark, texts))
    cat, dog, trucks = model.pool(["cat", "dog", "trucks"])[:, :DIMENSIONS]
    assert cat @ dog > 0.99 and cat @ trucks < 0.5
    assert np.array_equal(
        model.vectors,
        train_word_vectors(create_documents_df(spark, texts).coalesce(1)).vectors,
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_labelled_sample_is_bounded_deduplicated_and_valid(spark):
    docs = create_documents_df(spark, ["a"] * 50).unionByName(
        create_documents_df(spark, ["b"] * 50)
    )
    labels_df = spark.createDataFrame(
        [(i % 99, [0, 1, None, 5][i % 4]) for i in range(150)] + [(None, 1)],
        LABEL_SCHEMA,
    )
    sample = collect_by_id(sample_labelled_texts(docs, labels_df, 10))
    assert len(sample) == 10 and all(
        row["text"] == "b" and row["label"] in (0, 1) for row in sample.values()
    )
