"""Keyword search over article titles and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import terms
from tidemill.operators.distribution import TILE_ROWS, join_lookup, tiled_join
from tidemill.operators.ranking import first_per_key, top_n_per_group
from tidemill.plans.articles.collection import embedding_text, read_articles
from tidemill.plans.articles.vector_search import read_requests
from tidemill.workspace import materialize


def find_keyword_matches(
    articles: DataFrame, requests: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Match each request to the articles containing all its terms; `score` is the sum of their term frequencies.

    Each request is joined on its rarest term only. The join is tiled to handle skew if even that term is common.
    """
    tokenized_requests = requests.select(
        "request_id", F.array_distinct(terms(F.col("query_text"))).alias("terms")
    )
    request_terms = tokenized_requests.withColumn("term", F.explode("terms"))
    occurrences = articles.select(
        "ref_id", F.explode(terms(embedding_text())).alias("term")
    )
    term_counts = materialize(
        join_lookup(
            occurrences, request_terms.select("term").distinct(), ["term"], "left_semi"
        )
        .groupBy("ref_id", "term")
        .count()
        .groupBy("ref_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "count"))).alias(
                "counts"
            )
        ),
        "term-counts",
    )
    postings = term_counts.withColumn("term", F.explode(F.map_keys("counts")))
    terms_with_doc_freq = join_lookup(
        request_terms,
        postings.groupBy("term").agg(F.count("*").alias("holders")),
        ["term"],
    )
    rarest_terms = materialize(
        first_per_key(terms_with_doc_freq, ["request_id"], ["holders", "term"]),
        "rarest-terms",
    )
    candidates = join_lookup(
        postings, rarest_terms.select("term").distinct(), ["term"], "left_semi"
    )
    # A term missing from the article makes the sum null, so the pair is dropped below.
    score = F.aggregate(
        "terms", F.lit(0).cast("bigint"), lambda acc, term: acc + F.col("counts")[term]
    )
    pairs = tiled_join(
        candidates, rarest_terms, "term", "ref_id", "request_id", tile_rows
    )
    return pairs.select("request_id", "ref_id", score.alias("score")).dropna(
        subset="score"
    )


def keyword_search(
    articles: DataFrame, requests: DataFrame, page_size: int
) -> DataFrame:
    """Return the first page of matches per request, ranked by descending score, with `total_hits`."""
    matches = materialize(find_keyword_matches(articles, requests), "matches")
    totals = matches.groupBy("request_id").agg(F.count("*").alias("total_hits"))
    first_page = top_n_per_group(
        matches, ["request_id"], [F.desc("score"), "ref_id"], page_size, "hit_rank"
    )
    return first_page.join(totals, "request_id").select(
        "request_id", "hit_rank", "ref_id", "score", "total_hits"
    )


def article_keyword_search(
    spark: SparkSession, data_dir: str, page_size: int = 3
) -> DataFrame:
    """Find the articles that contain all terms of each text query and return the first page."""
    return keyword_search(
        read_articles(spark, data_dir), read_requests(spark, data_dir), page_size
    )
