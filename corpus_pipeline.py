"""Convert raw documents into packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import drop_contaminated, split_items
from tidemill.llm.near_duplicates import drop_near_duplicates
from tidemill.llm.packing import cut_into_pieces, pack_pieces
from tidemill.llm.personal_data import mask_personal_data
from tidemill.llm.quality_rules import calibrate_rules
from tidemill.sources.tables import read_table
from tidemill.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short (including null and empty texts), repetitive or incompressible."""
    return calibrate_rules(docs).keep(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id (nulls last). Texts without words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def mask_and_recount(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and update `n_chars`, if present, to the length of the masked text."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and assign each a sequence and offset. Null text yields only EOS."""
    return pack_pieces(cut_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_and_recount),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
