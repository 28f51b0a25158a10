"""Test all operators and stages on nulls, empty and very long texts, duplicates, column conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.plain import generate_prose
from tests.support import collect_sorted_rows, save_tables
from tidemill.llm.decontamination import find_leaks, split_items
from tidemill.llm.languages import train_language_identifier
from tidemill.llm.personal_data import find_personal_data
from tidemill.llm.quality_model import train_quality_classifier
from tidemill.llm.quality_rules import calibrate_rules
from tidemill.llm.secret_scan import planted_examples, train_secret_scanner
from tidemill.llm.toxicity import train_toxicity_classifier

TEXT = generate_prose(0, 60)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, TEXT),
    (4, TEXT),
    (5, TEXT),
    (None, generate_prose(1, 60)),
    (6, generate_prose(2, 150_000)),
]
ROWS += [(7, "x" * 300_000), (-8, "\x00🙂")]
CONFLICTING_COLUMNS = "score spans kept leaks label row item group size length ids offset rows _rank a.b".split()


def create_labels_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def create_items_df(docs):
    return docs.select(
        F.col("doc_id").alias("item_id"), F.left("text", F.lit(200)).alias("text")
    )


ROW_WISE_TRANSFORMS = {
    "languages": lambda docs: train_language_identifier(docs).identify(docs),
    "leaks": lambda docs: find_leaks(docs, split_items(create_items_df(docs))),
    "secrets": lambda docs: train_secret_scanner(planted_examples(docs, 100)).scan(
        docs
    ),
    "personal_data": find_personal_data,
    "quality_rules": lambda docs: calibrate_rules(docs).judge(docs),
    "toxicity": lambda docs: train_toxicity_classifier(
        docs, create_labels_df(docs)
    ).score(docs),
    "quality": lambda docs: train_quality_classifier(
        docs, create_labels_df(docs)
    ).score(docs),
}


@pytest.fixture
def docs(spark):
    """Create a DataFrame of the edge-case rows plus one row with deliberately invalid UTF-8."""
    invalid_utf8_df = spark.sql(
        "SELECT 9L AS doc_id, CAST(X'61FF2062' AS STRING) AS text"
    )
    df = (
        spark.createDataFrame(ROWS, "doc_id bigint, text string")
        .union(invalid_utf8_df)
        .coalesce(2)
    )
    return df.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            **{name: F.lit("mine") for name in CONFLICTING_COLUMNS},
        }
    )


@pytest.mark.parametrize("name", ROW_WISE_TRANSFORMS)
def test_transform_preserves_input_rows_and_columns(docs, name):
    result_df = ROW_WISE_TRANSFORMS[name](docs)
    assert result_df.columns[: len(docs.columns)] == docs.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    rows = collect_sorted_rows(result_df.drop("text"))
    assert Counter(row[0] for row in rows) == Counter([9, *(row[0] for row in ROWS)])
    assert (
        len({row[1:] for row in rows if row[0] in (4, 5)})
        == len({row[1:] for row in rows if row[0] in (1, 2)})
        == 1
    )
    assert ROW_WISE_TRANSFORMS[name](docs.filter("doc_id = 0")).toArrow().num_rows == 0


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [4, 4, 5, None, 6]),
        ("near_duplicates", [1, 2, 3, 4, None, 6, 7, -8, 9]),
        ("decontamination", [1, 2, 3, None, 6, 7, -8, 9]),
        ("personal_data", [9, *(row[0] for row in ROWS)]),
        ("packing", [9, *(row[0] for row in ROWS)]),
    ],
)
def test_stage_retains_expected_rows_and_columns(spark, docs, tmp_path, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    sf_dir = save_tables(
        tmp_path, benchmark=create_items_df(docs.filter("doc_id IN (1, 4)"))
    )
    result_df = stage(spark, docs, sf_dir)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == docs.columns
        result_df = result_df.filter(
            F.concat_ws("", *(f"`{column}`" for column in CONFLICTING_COLUMNS))
            == "mine" * len(CONFLICTING_COLUMNS)
        )
    assert Counter(
        row.doc_id for row in result_df.select("doc_id", F.xxhash64("*")).collect()
    ) == Counter(kept)
    assert stage(spark, docs.filter("doc_id = 0"), sf_dir).count() == 0
