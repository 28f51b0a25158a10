"""Group near-duplicate documents into connected components and deduplicate them."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemill.llm.documents import (
    broadcast_if_few_rows,
    has_unique_ids,
    deduplicate_documents,
)
from tidemill.llm.near_duplicates.confirmation import BLOCK_SHINGLES, verify_candidates
from tidemill.llm.near_duplicates.links import find_connected_groups
from tidemill.llm.near_duplicates.shingles import set_summary, shingle_set
from tidemill.llm.near_duplicates.trees import Forest, find_candidate_links
from tidemill.operators.distribution import join_lookup
from tidemill.operators.numbering import add_row_numbers
from tidemill.workspace import materialize


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    forest: Forest,
    block_shingles: int,
) -> DataFrame:
    summary = set_summary(shingle_words, forest.tokens, forest.seed)
    signatures = materialize(
        docs.select("doc_id", summary.alias("set")).select("doc_id", "set.*"), "signed"
    )

    # Deduplicate identical shingle sets, using the smallest doc_id as the representative.
    non_empty = signatures.filter("n_shingles > 0")
    fingerprints = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_lookup(
        non_empty, fingerprints.filter("copies > 1"), ["fingerprint"], "inner"
    ).filter("doc_id != original")
    duplicates = broadcast_if_few_rows(
        materialize(duplicates.select("doc_id", "original"), "copies")
    )
    representatives = non_empty.join(duplicates, "doc_id", "left_anti")

    groups = broadcast_if_few_rows(
        find_connected_groups(find_candidate_links(representatives, threshold, forest))
    )
    shingle_sets = docs.join(groups, "doc_id").select(
        "doc_id", "group", shingle_set(shingle_words).alias("shingles")
    )
    candidates = materialize(
        shingle_sets.withColumn("size", F.size("shingles").cast("bigint")), "candidates"
    )
    verified = find_connected_groups(
        verify_candidates(
            candidates, Fraction(threshold).limit_denominator(10**6), block_shingles
        )
    )

    component_ids = verified.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labels = join_lookup(verified, component_ids, ["group"]).select(
        F.col("doc_id").alias("original"), "component_id"
    )
    with_representative = signatures.join(duplicates, "doc_id", "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    component_id = F.coalesce("component_id", "original")
    return join_lookup(with_representative, labels, ["original"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest = Forest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least `threshold`.

    The result has one row per `doc_id` with `n_shingles`, `component_id` (the component's smallest id) and
    `kept` (whether `doc_id` equals `component_id`). Chosen-path trees generate candidates, and every link
    is verified against the full shingle sets, so there are no false positive links.

    A null or empty text has no shingles and forms its own component. For duplicate ids, the row with the
    maximum text is used. Rows with a null id are dropped, and other columns are ignored.
    """
    return _assign_components(
        deduplicate_documents(_select_id_and_text(docs)),
        shingle_words,
        threshold,
        forest,
        block_shingles,
    )


def _keep_first_per_component(
    docs: DataFrame, shingle_words: int, threshold: float, forest: Forest
) -> DataFrame:
    components = _assign_components(
        _select_id_and_text(docs), shingle_words, threshold, forest, BLOCK_SHINGLES
    )
    duplicate_ids = broadcast_if_few_rows(
        materialize(components.filter("NOT kept").select("doc_id"), "dropped")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest = Forest(),
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group of near duplicates, preserving all columns.

    Rows are deduplicated on text only, and null or empty texts are always kept. Ids may be duplicated,
    null (sorted last) or non-integer. In those cases row numbers are assigned first, which costs one
    shuffle of the table, and a row hash breaks ties between equal ids.
    """
    if isinstance(docs.schema["doc_id"].dataType, IntegralType) and has_unique_ids(
        docs
    ):
        return _keep_first_per_component(docs, shingle_words, threshold, forest)
    hashed = docs.select("doc_id", F.struct("*").alias("row")).withColumn(
        "draw", F.xxhash64(F.to_json("row"))
    )
    numbered = add_row_numbers(hashed, [F.asc_nulls_last("doc_id"), "draw"], "place")
    with_surrogate_ids = numbered.select(
        F.col("place").alias("doc_id"), "row.text", "row"
    )
    return _keep_first_per_component(
        with_surrogate_ids, shingle_words, threshold, forest
    ).select("row.*")
