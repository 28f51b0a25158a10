"""Incrementally load release files into the concept table and its domain and vocabulary dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemill.operators.ranking import latest_per_key
from tidemill.plans.terminology.concepts import (
    CONCEPT_FIELDS,
    CONCEPT_SCHEMA,
    concept_changes,
    concept_records,
    register_dimensions,
    released_domains,
    released_vocabularies,
)
from tidemill.plans.terminology.releases import complete, rejections
from tidemill.plans.terminology.vocabularies import VOCABULARY_FIELDS, VocabularyTable
from tidemill.sources.versioned import KeyedTable
from tidemill.streaming.runner import for_each_batch_job, write_batch
from tidemill.workspace import materialize

# Track the source record of each concept so that an older file cannot overwrite data from a newer one.
_PROVENANCE_COLUMNS = {
    "modified_at": "timestamp",
    "source_file": "string",
    "row_no": "bigint",
}


def open_concept_table(
    spark: SparkSession, path: str, initial_df: DataFrame | None = None
) -> KeyedTable:
    """Open the concept table, keyed by `concept_row_id`. Seed it with `initial_df` if it does not exist yet."""
    table = KeyedTable(
        spark,
        path,
        lambda df: latest_per_key(df, ["concept_row_id"], list(_PROVENANCE_COLUMNS)),
    )
    if initial_df is not None and not table.exists():
        table.replace(
            initial_df.withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in _PROVENANCE_COLUMNS.items()
                }
            )
        )
    return table


@dataclass(frozen=True)
class Dimensions:
    """The domain and vocabulary dimension tables. Vocabularies are parsed from paths like `prefix` + NAME_VERSION.tsv."""

    domains: str
    vocabularies: VocabularyTable
    prefix: str = ""

    def register_domains(self, concepts: DataFrame) -> None:
        """Register new domains found in the given concepts or complete records."""
        if "file_path" not in concepts.columns:
            concepts = concepts.withColumn("file_path", F.lit(None).cast("string"))
        register_dimensions(released_domains(concepts), self.domains)

    def register_vocabularies(self, files: DataFrame) -> None:
        """Register new vocabularies parsed from file paths. Fields not in the path default to empty strings."""
        column_mapping = {
            "vocabulary_ref": "entry_name",
            "vocabulary_name": "entry_name",
            "vocabulary_version": "entry_version",
        }
        field_cols = [
            (
                F.col(column_mapping[name]) if name in column_mapping else F.lit("")
            ).alias(name)
            for name in VOCABULARY_FIELDS
        ]
        provenance_cols = F.col("first_file").alias("file_path"), F.lit(0).alias(
            "row_no"
        )
        self.vocabularies.insert_unknown(
            released_vocabularies(files, self.prefix).select(
                *field_cols, *provenance_cols
            )
        )


def build_concept_writer(
    files: DataFrame,
    concept_table: KeyedTable,
    rejects_path: str,
    dimensions: Dimensions | None = None,
) -> DataStreamWriter:
    """Upsert records from incoming files into `concept_table`, rejecting those with an incomplete key.

    A new concept, domain or vocabulary is written atomically with its ID, so a replayed batch
    sees either both or neither.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(concept_records(batch_df), "concept-records").withColumn(
            "source_file", F.col("file_path")
        )
        write_batch(rejections(records), rejects_path, batch_id)
        if dimensions:
            dimensions.register_domains(complete(records))
            dimensions.register_vocabularies(batch_df)
        existing_df = (
            concept_table.read()
            if concept_table.exists()
            else batch_df.sparkSession.createDataFrame([], CONCEPT_SCHEMA)
        )
        changes = concept_changes(records, existing_df, list(_PROVENANCE_COLUMNS))
        concept_table.upsert(
            changes.select("concept_row_id", *CONCEPT_FIELDS, *_PROVENANCE_COLUMNS)
        )

    return for_each_batch_job(
        files.select("file_path", "modified_at", "file_bytes"), process_batch
    )
