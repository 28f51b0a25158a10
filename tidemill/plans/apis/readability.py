"""Fault-tolerant document parsing that reports invalid files instead of failing the job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.documents import parse_with_udf
from tidemill.functions.text import decode_text
from tidemill.operators.distribution import repartition_if_small
from tidemill.sources.exports import write_csv
from tidemill.workspace import materialize

MALFORMED = "malformed"


def parse_files(
    files: DataFrame,
    load: Callable[[str], object],
    extract: Callable[[object], dict],
    schema: str,
) -> DataFrame:
    """Parse each file into the `schema` fields or `problem` from `extract`; a ValueError in `load` marks it malformed."""

    def parse_document(text: str) -> dict:
        try:
            document = load(text)
        except ValueError:
            return {"problem": MALFORMED}
        return extract(document)

    parsed = parse_with_udf(
        decode_text(F.col("file_bytes")), parse_document, f"problem string, {schema}"
    )
    return (
        repartition_if_small(files)
        .select("file_path", parsed.alias("read"))
        .select("file_path", "read.*")
    )


def report_unreadable(parsed: DataFrame, report_path: str) -> DataFrame:
    """Write the `file_path` and `problem` of invalid rows to a CSV report and return the valid rows."""
    materialized = materialize(parsed, "parsed-files")
    has_problem = F.col("problem").isNotNull()
    write_csv(
        materialized.filter(has_problem).select("file_path", "problem"), report_path
    )
    return materialized.filter(~has_problem).drop("problem")
