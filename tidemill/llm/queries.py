"""Reports that run the LLM operators on a data directory's `documents`, `labels`, `pages` and `benchmark` tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import find_leaks, split_items
from tidemill.llm.languages import train_language_identifier
from tidemill.llm.near_duplicates import near_duplicate_components
from tidemill.llm.packing import cut_into_pieces, pack_pieces
from tidemill.llm.personal_data import RECOGNIZERS, find_personal_data
from tidemill.llm.quality_model import train_quality_classifier
from tidemill.llm.quality_rules import calibrate_rules
from tidemill.llm.secret_scan import PATTERNS, planted_examples, train_secret_scanner
from tidemill.llm.toxicity import train_toxicity_classifier
from tidemill.llm.url_rules import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    compile_site_rules,
    build_default_block_rules,
)
from tidemill.sources.tables import read_table

# Crawl policy rules, as (verdict, host, path).
SITE_POLICY = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Deterministic across runs and engines."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _classifier_report(
    spark: SparkSession, data_dir: str, train: Callable, label: str, threshold: float
) -> DataFrame:
    """Train a classifier and score all documents. One of five folds, flagged `held_out`, has its labels withheld."""
    texts_df = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label).alias("label"))
    )
    scored_df = train(texts_df, labels_df).score(texts_df, threshold)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per base kind, a SHA-256 digest of those spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind.isin(*base_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum in place of its token ids."""
    pieces = cut_into_pieces(_read_texts(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 4-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_components(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.8
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-scoring match."""
    leaks_df = find_leaks(
        _read_texts(spark, data_dir),
        split_items(read_table(spark, data_dir, "benchmark")),
    )
    best_match = F.get(
        "leaks",
        F.array_position("leaks.score", F.array_max("leaks.score")).cast("int") - 1,
    )
    summary_df = leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        best_match.alias("best"),
    )
    return summary_df.select("doc_id", "contaminated", "n_items", "best.*")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers, phone numbers and other PII in each document."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]
    return _span_report(find_personal_data(_read_texts(spark, data_dir)), base_kinds)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the quality rules."""
    texts_df = _read_texts(spark, data_dir)
    return calibrate_rules(texts_df).judge(texts_df).drop("text")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. One of four folds is `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions_df = train_language_identifier(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passwords, keys and tokens detected in each document."""
    texts_df = _read_texts(spark, data_dir)
    return _span_report(
        train_secret_scanner(planted_examples(texts_df)).scan(texts_df), list(PATTERNS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, applying `SITE_POLICY` first and then the default block rules."""
    policy_df = spark.range(1).select(
        F.explode(F.lit([list(rule) for rule in SITE_POLICY])).alias("rule")
    )
    site_rules_df = compile_site_rules(
        policy_df.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    )
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages_df, site_rules_df.unionByName(build_default_block_rules(spark))
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Scores of 0.5 or higher are classified as toxic."""
    return _classifier_report(
        spark, data_dir, train_toxicity_classifier, "toxic", threshold=0.5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality. Scores of 0.3 or higher are classified as high quality."""
    return _classifier_report(
        spark, data_dir, train_quality_classifier, "quality", threshold=0.3
    )
