"""CLI commands that read a Parquet table, apply a corpus operator and overwrite the Parquet table `output`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill import cli
from tidemill.llm import personal_data, url_rules
from tidemill.llm.decontamination import drop_contaminated, split_items
from tidemill.llm.languages import train_language_identifier
from tidemill.llm.near_duplicates import Forest, drop_near_duplicates
from tidemill.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces
from tidemill.llm.packing.pieces import SEQUENCE_TOKENS
from tidemill.llm.quality_model import train_quality_classifier
from tidemill.llm.quality_rules import calibrate_rules
from tidemill.llm.secret_scan import planted_examples, train_secret_scanner
from tidemill.llm.toxicity import train_toxicity_classifier
from tidemill.sources.exports import write_parquet


def _read_labels(spark: SparkSession, path: str, label_col: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", F.col(label_col).alias("label"))


def filter_urls(
    spark: SparkSession,
    pages: str,
    output: str,
    sites: str | None = None,
    patterns: str | None = None,
) -> None:
    """Filter pages using tables of site rules and URL patterns. The default patterns block common unwanted pages."""
    rules_df = (
        url_rules.compile_pattern_rules(spark.read.parquet(patterns))
        if patterns
        else url_rules.build_default_block_rules(spark)
    )
    if sites:
        rules_df = rules_df.unionByName(
            url_rules.compile_site_rules(spark.read.parquet(sites))
        )
    evaluated_df = url_rules.apply_url_rules(spark.read.parquet(pages), rules_df)
    write_parquet(evaluated_df.filter(F.col("verdict") == url_rules.ALLOW), output)


def identify_languages(
    spark: SparkSession, documents: str, examples: str, output: str
) -> None:
    """Add each document's language and language spans, using a model trained on examples with text and lang."""
    identifier = train_language_identifier(spark.read.parquet(examples))
    write_parquet(identifier.identify(spark.read.parquet(documents)), output)


def filter_quality(
    spark: SparkSession, documents: str, output: str, trusted: str | None = None
) -> None:
    """Filter documents by the quality rules, calibrating compression thresholds on the input or a trusted corpus."""
    rules = calibrate_rules(spark.read.parquet(trusted or documents))
    write_parquet(rules.keep(spark.read.parquet(documents)), output)


def score_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    label: str = "quality",
) -> None:
    """Train a classifier on labels keyed by doc_id and add each document's probability of being high quality."""
    docs = spark.read.parquet(documents)
    write_parquet(
        train_quality_classifier(docs, _read_labels(spark, labels, label)).score(docs),
        output,
    )


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str, label: str = "toxic"
) -> None:
    """Train a classifier on labels keyed by doc_id and add each document's probability of being toxic."""
    docs = spark.read.parquet(documents)
    write_parquet(
        train_toxicity_classifier(docs, _read_labels(spark, labels, label)).score(docs),
        output,
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = Forest.recall,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    write_parquet(
        drop_near_duplicates(
            spark.read.parquet(documents), shingle_words, threshold, Forest(recall)
        ),
        output,
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a benchmark item. Items need item_id and either question and answer, or text."""
    items = spark.read.parquet(benchmark)
    items = items if "question" in items.columns else split_items(items)
    write_parquet(drop_contaminated(spark.read.parquet(documents), items), output)


def mask_personal_data(
    spark: SparkSession,
    documents: str,
    output: str,
    min_score: float = personal_data.MIN_SCORE,
) -> None:
    """Replace addresses, card numbers and other PII with placeholders naming their type."""
    write_parquet(
        personal_data.mask_personal_data(
            spark.read.parquet(documents), min_score=min_score
        ),
        output,
    )


def mask_secrets(
    spark: SparkSession, documents: str, output: str, examples: str | None = None
) -> None:
    """Replace passwords, keys and tokens with type placeholders. The tagger trains on labeled or synthetic examples."""
    docs = spark.read.parquet(documents)
    scanner = train_secret_scanner(
        spark.read.parquet(examples) if examples else planted_examples(docs)
    )
    write_parquet(scanner.mask(docs), output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> None:
    """Tokenize the documents and write them as packed sequences."""
    chunks_df = cut_into_pieces(
        spark.read.parquet(documents), tokenizer, capacity, end_id
    )
    write_parquet(assemble_sequences(pack_pieces(chunks_df, capacity)), output)


COMMANDS = (
    filter_urls,
    identify_languages,
    filter_quality,
    score_quality,
    score_toxicity,
    deduplicate,
    decontaminate,
    mask_personal_data,
    mask_secrets,
    pack,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the `COMMANDS`."""
    cli.main(argv, "python -m tidemill.llm", COMMANDS)
