"""Search index documents for looking up a facility by the National Provider Identifier (NPI) of any of its providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.arrays import collect_sorted_list
from tidemill.sources.exports import write_json_batches
from tidemill.sources.tables import read_table
from tidemill.workspace import materialize, new_temp_path

UPLOAD_BATCH_BYTES = 5_000_000

# Each range covers at most 2^20 NPIs.
_RANGE_BITS = 20


def aggregate_facility_npis(report: DataFrame) -> DataFrame:
    """Aggregate the distinct NPIs per `facility_id` into `npi_count` and an ascending, space-separated `npis` string.

    Each NPI range is sorted and converted to a string separately, so the final task for a very
    large facility only has to concatenate the partial strings.
    """
    npi = F.col("hcp_overview_npi")
    range_npis = F.col("numbers")
    range_string = F.when(
        F.size(range_npis) > 0, F.array_join(range_npis.cast("array<string>"), " ")
    )
    partial_strings = collect_sorted_list(
        F.struct("range_no", range_string.alias("text"))
    )["text"]
    return (
        report.withColumnRenamed("hcp_overview_loc_pl_id", "facility_id")
        .groupBy("facility_id", F.shiftright(npi, _RANGE_BITS).alias("range_no"))
        .agg(F.sort_array(F.collect_set(npi)).alias("numbers"))
        .filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.sum(F.size(range_npis)).alias("npi_count"),
            F.concat_ws(" ", partial_strings).alias("npis"),
        )
    )


def index_documents(facilities: DataFrame) -> DataFrame:
    """Add a `document` column with the JSON request that adds each facility to the index."""
    fields = F.struct(
        F.col("facility_id").cast("string").alias("hcoplid"),
        F.col("npis").alias("npis1"),
    )
    document = F.struct(
        F.lit("add").alias("type"),
        F.col("facility_id").alias("id"),
        fields.alias("fields"),
    )
    return facilities.withColumn("document", F.to_json(document))


def export_index_documents(
    report: DataFrame, folder: str, batch_bytes: int = UPLOAD_BATCH_BYTES
) -> DataFrame:
    """Write the facility documents as JSON arrays, one per upload batch, and return the documents."""
    documents = materialize(
        index_documents(aggregate_facility_npis(report)), "index-documents"
    )
    write_json_batches(documents.select("document"), folder, batch_bytes)
    return documents


def facility_index_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a search index document for every facility in the provider report."""
    folder = folder or new_temp_path(spark, "index-batches")
    return export_index_documents(
        read_table(spark, data_dir, "provider_report"), folder
    )
