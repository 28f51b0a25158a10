"""Flattened views of patients and their diagnoses (`dx`) and procedures (`px`)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.arrays import joined, drop_nulls
from tidemill.operators.distribution import join_lookup
from tidemill.operators.ranking import first_per_key, latest_per_key
from tidemill.plans.uploads.id_lists import ID_LIST_PREFIX
from tidemill.sources.files import explode_file_lines, stored_files
from tidemill.sources.tables import read_table

_OCCURRENCE_KEY = ("source_file", "row_no", "patient_no")


def explode_patients(records: DataFrame) -> DataFrame:
    """Explode each record into one row per non-null `patient`, with its 1-based array position as `patient_no`."""
    return (
        records.select(
            "source_file",
            "row_no",
            "encrypted_key",
            F.posexplode("patients").alias("patient_no", "patient"),
        )
        .filter(F.col("patient").isNotNull())
        .withColumn("patient_no", F.col("patient_no") + 1)
    )


def _select_patient_fields(*fields: str) -> Column:
    """Project the `patients` array to `fields`. Doing so before exploding enables nested column pruning."""
    return F.arrays_zip(*[F.col(f"patients.{name}").alias(name) for name in fields])


def _number_claims(kind: str) -> Column:
    def build_claim(entry: Column, index: Column) -> Column:
        claim = F.struct(
            F.lit(kind).alias("kind"),
            (index + 1).alias("entry_no"),
            entry.alias("entry"),
        )
        return F.when(entry.isNotNull(), claim)

    return drop_nulls(F.transform(f"patient.{kind}", build_claim))


def flatten_claims(records: DataFrame) -> DataFrame:
    """Return one row per diagnosis or procedure, or a single row of kind `none` for a patient with neither."""
    patients = explode_patients(records).select(
        *_OCCURRENCE_KEY,
        "patient.patient_id",
        "patient.birth_year",
        joined("patient.states", ",").alias("states"),
        F.concat(_number_claims("dx"), _number_claims("px")).alias("claims"),
    )
    return patients.withColumn("claim", F.explode_outer("claims")).select(
        *_OCCURRENCE_KEY,
        F.coalesce("claim.kind", F.lit("none")).alias("kind"),
        F.coalesce("claim.entry_no", F.lit(0)).alias("entry_no"),
        "patient_id",
        "birth_year",
        "states",
        "claim.entry.*",
    )


def summarize_diagnoses(records: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return each diagnosis code's distinct patient count, date range and first matching concept by `concept_row_id`."""
    key_cols = ["vocabulary_ref", "code"]
    diagnosis_stats = (
        records.select(F.inline(_select_patient_fields("patient_id", "dx")))
        .select("patient_id", F.inline("dx"))
        .dropna(subset=["patient_id", *key_cols])
        .groupBy(key_cols)
        .agg(
            F.count_distinct("patient_id").alias("patient_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    concept_lookup = first_per_key(
        concepts.withColumnRenamed("vocabulary_id", "vocabulary_ref"),
        key_cols,
        ["concept_row_id"],
    )
    return diagnosis_stats.join(
        concept_lookup.select(*key_cols, "concept_id", "long_description"),
        key_cols,
        "left",
    )


def look_up_patient_groups(id_lists: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest stored record for each patient in each id list, with the number of times the id is listed."""
    id_counts = (
        explode_file_lines(id_lists)
        .filter(F.col("line_text") != "")
        .groupBy("file_path", F.col("line_text").alias("patient_id"))
        .agg(F.count("*").alias("listed"))
    )
    projected_patients = _select_patient_fields("patient_id", "birth_year", "zip2_cd")
    occurrences = explode_patients(records.withColumn("patients", projected_patients))
    latest_records = latest_per_key(
        occurrences.select(*_OCCURRENCE_KEY, "encrypted_key", "patient.*"),
        ["patient_id"],
        _OCCURRENCE_KEY,
    )
    return join_lookup(id_counts, latest_records, ["patient_id"], "inner").select(
        "file_path", "patient_id", "listed", "encrypted_key", "birth_year", "zip2_cd"
    )


def patient_claims_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten `patient_records` into one row per diagnosis or procedure."""
    return flatten_claims(read_table(spark, data_dir, "patient_records"))


def patient_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients per diagnosis code and look up each code's description in the concept table."""
    return summarize_diagnoses(
        read_table(spark, data_dir, "patient_records"),
        read_table(spark, data_dir, "concepts"),
    )


def patient_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored patients in each uploaded id list. Unmatched ids are dropped."""
    return look_up_patient_groups(
        stored_files(spark, data_dir, ID_LIST_PREFIX),
        read_table(spark, data_dir, "patient_records"),
    )
