"""Site text extraction from stored pages. A site is the origin (scheme and host) of a page's URL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import markup
from tidemill.functions.arrays import collect_sorted_list, expand_struct
from tidemill.functions.documents import parse_with_udf
from tidemill.functions.elements import Page
from tidemill.functions.links import extract_origin
from tidemill.functions.text import collapse_spaces, empty_to_null
from tidemill.operators.distribution import join_lookup, repartition_if_small
from tidemill.operators.ranking import top_n_per_group
from tidemill.sources.tables import read_table

# Default page limit per site, and the fallback heading for untitled pages.
PAGES_PER_SITE = 20
DEFAULT_TITLE = "Sin Título"

_PAGE_SORT_COLUMNS = ("url", "page_id")
_PAGES_PER_BUCKET = 500


def filter_pages_in_scope(
    pages: DataFrame, start_path: str, limit: int = PAGES_PER_SITE
) -> DataFrame:
    """Return the first `limit` pages under each site's start URL, with the total count of in-scope pages."""
    start_url = F.concat(extract_origin(F.col("url")), F.lit(start_path.rstrip("/")))
    is_in_scope = F.col("url").startswith(F.concat(start_url, F.lit("/")))
    scoped_pages = pages.filter(is_in_scope).select(
        start_url.alias("start_url"), *_PAGE_SORT_COLUMNS
    )
    page_counts = scoped_pages.groupBy("start_url").agg(F.count("*").alias("in_scope"))
    selected_pages = top_n_per_group(
        scoped_pages, ["start_url"], _PAGE_SORT_COLUMNS, limit, "page_no"
    )
    return selected_pages.join(page_counts, "start_url").select(
        "start_url", "page_no", "page_id", "url", "in_scope"
    )


def with_page_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's plain-text `title` and `text`; each is null if missing from the page."""
    visible_html = F.col("visible")
    text_fields = F.struct(
        markup.html_to_text(markup.element_content(visible_html, "title")).alias(
            "title"
        ),
        markup.html_to_text(markup.content_after(visible_html, "body")).alias("text"),
    )
    other_columns = pages.drop("html").columns
    return pages.withColumn("visible", markup.strip_non_content(F.col("html"))).select(
        *other_columns, expand_struct(text_fields)
    )


def select_site_pages(pages: DataFrame, limit: int | None) -> DataFrame:
    """Add `site` and keep the first `limit` pages per site (all if unset), before any HTML is parsed."""
    site_pages = pages.withColumn("site", extract_origin(F.col("url"))).filter(
        F.col("site").isNotNull()
    )
    return (
        top_n_per_group(site_pages, ["site"], _PAGE_SORT_COLUMNS, limit, "page_no")
        if limit
        else site_pages
    )


def aggregate_markdown(pages: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and build one `markdown` document per group, with a section for each page that has text."""
    title = F.coalesce(empty_to_null(F.col("title")), F.lit(DEFAULT_TITLE))
    section = F.concat(F.lit("## "), title, F.lit("\n\n"), "text", F.lit("\n\n---\n"))
    sections = collect_sorted_list(
        F.struct(*_PAGE_SORT_COLUMNS, section.alias("section"))
    )["section"]
    return (
        with_page_text(pages)
        .filter(F.col("text") != "")
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("page_count"),
            F.concat_ws("", sections).alias("markdown"),
        )
    )


def build_site_texts(pages: DataFrame, limit: int = PAGES_PER_SITE) -> DataFrame:
    """Build one `markdown` document per site from its first `limit` pages."""
    return aggregate_markdown(select_site_pages(pages, limit), "site")


def chunk_site_texts(
    pages: DataFrame, part_characters: int, limit: int | None = None
) -> DataFrame:
    """Split each site's text into `markdown` chunks of at most `part_characters`, with `part` as the sort key.

    The pages of a large site are hashed into buckets first, so that no single task holds the whole site.
    """
    site_pages = select_site_pages(pages, limit)
    bucket_counts = site_pages.groupBy("site").agg(
        F.ceil(F.count("*") / _PAGES_PER_BUCKET).alias("bundles")
    )
    bucketed = join_lookup(site_pages, bucket_counts, ["site"]).withColumn(
        "bundle", F.pmod(F.xxhash64("page_id"), "bundles")
    )
    chunk_array = F.regexp_extract_all(
        "markdown", F.lit(f"(?s).{{1,{part_characters}}}+"), 0
    )
    chunks = aggregate_markdown(bucketed, "site", "bundle").select(
        "site", "bundle", F.posexplode(chunk_array).alias("no", "markdown")
    )
    return chunks.select("site", F.struct("bundle", "no").alias("part"), "markdown")


def extract_text_blocks(pages: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Extract the `text` of each element whose tag is in `elements`, with an `element_no` per page and tag.

    An element's text includes that of its descendants. Matching descendants also get their own rows.
    """

    def parse_blocks(html: str) -> list[tuple]:
        page = Page(html)
        tag_groups = (
            [element for element in page.elements() if element.name == tag]
            for tag in elements
        )
        return [
            (node.name, index, page.text(node, " "))
            for group in tag_groups
            for index, node in enumerate(group, start=1)
        ]

    blocks = parse_with_udf(
        F.col("html"),
        parse_blocks,
        "array<struct<element: string, element_no: int, text: string>>",
    )
    blocks_df = repartition_if_small(pages.select("page_id", "html")).select(
        "page_id", F.inline(blocks)
    )
    return blocks_df.withColumn("text", collapse_spaces(F.col("text")))


def crawl_scope(
    spark: SparkSession, data_dir: str, start_path: str = "/en/"
) -> DataFrame:
    """Select at most 20 stored pages under each site's start URL."""
    return filter_pages_in_scope(read_table(spark, data_dir, "pages"), start_path)


def site_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the titles and text of each site's first 20 stored pages into one Markdown document."""
    return build_site_texts(read_table(spark, data_dir, "pages"))


def page_text_blocks(
    spark: SparkSession, data_dir: str, elements: Sequence[str] = ("h1", "li", "p")
) -> DataFrame:
    """Extract the headings, list items and paragraphs of every page as rows, numbered per tag."""
    return extract_text_blocks(read_table(spark, data_dir, "pages"), elements)
