"""Tests for page parsing, using Python's built-in HTML parser as the reference."""

import json
import re
from collections import defaultdict
from html.parser import HTMLParser

from tests.support import assert_rows, create_files_df, read_file_rows, read_table_rows
from tidemill.operators.models import ModelResponseCache, Quota, Refusal
from tidemill.plans.web import businesses, scores, sites

EDGE_CASE_SCORES_HTML = """<table><TR CLASS=match><td class='x col-home'><a href="a>b"> A&#39;s </a><td class="col-guest"><a></a>
<tr class="tournament big"><th><a>Not the nation</a></th></tr><!-- <tr class="tournament"></tr> -->
<tr data-class="match"><td class="col-home"><a>Not a match</a></td></tr>
<tr class="tournament"><th class="nation"><a>Caf&eacute; &lt;b&gt;</a></th></tr>
<tr class="match"><td class="col-time"><time datetime='1 &amp; 2'></time></td><td class="col-state"></td>
<td class="col-score"><span>no state</span><strong>1:2:3</strong></td></tr>
<tr class="match"><td class="col-score"><strong>:</strong></td></tr><!-- <tr class="match">"""


class PageParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.parts = defaultdict(str)
        self.part = None
        self.hidden = False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style")
        self.handle_data(" ")
        self.part = tag if tag in ("title", "body") else self.part

    def handle_endtag(self, tag):
        self.handle_data(" ")
        self.hidden, self.part = False, None if tag == "title" else self.part

    def handle_data(self, data):
        self.parts[self.part] += "" if self.hidden else data

    def text(self, part: str) -> str:
        return re.sub(r"\s+", " ", self.parts[part], flags=re.ASCII).strip(" ")


class BlockParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.blocks = {"h1": [], "li": [], "p": []}
        self.block = None
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag in self.blocks:
            self.block = tag
            self.blocks[tag].append("")
        self.handle_data(" ")

    def handle_endtag(self, tag):
        self.handle_data(" ")
        self.block = None if tag in (self.block, "article") else self.block

    def handle_data(self, data):
        if self.block:
            self.blocks[self.block][-1] += data


class ScoreParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.rows = []
        self.cell = None
        self.element = None
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "tr":
            self.rows.append({"classes": attributes.get("class", "").split()})
        elif tag in ("td", "th"):
            self.cell = attributes.get("class")
        elif "datetime" in attributes:
            self.rows[-1][self.cell, "datetime"] = attributes["datetime"]
        self.element = tag

    def handle_endtag(self, tag):
        self.element = None

    def handle_data(self, data):
        if self.rows:
            self.rows[-1][self.cell, self.element] = data


def test_site_markdown(spark, data_dir):
    pages_by_site, expected = defaultdict(list), []
    for page in read_table_rows(data_dir, "pages"):
        if site := re.match("https?://[^/?#]*", page["url"] or ""):
            pages_by_site[site[0]].append(
                (page["url"], page["page_id"], page["html"] or "")
            )
    for site, pages in pages_by_site.items():
        parsed_pages = [PageParser(html) for _, _, html in sorted(pages)[:20]]
        sections = [
            f"## {page.text('title') or 'Sin Título'}\n\n{page.text('body')}\n\n---\n"
            for page in parsed_pages
            if page.text("body")
        ]
        expected += [(site, len(sections), "".join(sections))] if sections else []
    assert_rows(sites.site_markdown(spark, data_dir), expected)


def test_build_site_texts_handles_malformed_and_large_pages(spark):
    long_text = "word " * 200_000 + "end"
    html_pages = [
        "<TITLE> A<b>&amp;lt;</TITLE><BODY a='>'>x<!-- <script> -->y"
        "<script>'<!--'</script> 1 < 2&#10;&nbsp;<style>open",
        f"<title> </title><body><p title='{long_text}'>{long_text}",
        "<title>No body</title>text",
        "<body><p> </p>",
        None,
    ]
    pages_df = spark.createDataFrame(
        [(i, "http://a?x", html) for i, html in enumerate(html_pages)],
        "page_id bigint, url string, html string",
    )
    markdown = (
        f"## A &lt;\n\nxy 1 < 2 \xa0\n\n---\n## Sin Título\n\n{long_text}\n\n---\n"
    )
    assert_rows(sites.build_site_texts(pages_df), [("http://a", 2, markdown)])


def test_unterminated_tags_are_parsed_as_text(spark):
    text = "if a<b then " * 100_000 + "stop"
    page_df = spark.createDataFrame([(f"<body><p>{text}",)], "html string")
    assert_rows(sites.with_page_text(page_df), [(None, text)])


def test_business_profiles_preserve_unparseable_responses(spark, tmp_path):
    def load_model():
        # Stub model that recognizes only one type of business.
        fenced_json = (
            "```json\n" + json.dumps({"industry": "baking", "audience": 3}) + "\n```"
        )
        return lambda prompts: [
            fenced_json if prompt.endswith("bread") else "No idea."
            for prompt in prompts
        ]

    texts_df = spark.createDataFrame(
        [("a", 0, "bread"), ("b", 0, "other")], "site string, part int, markdown string"
    )
    response_cache = ModelResponseCache(
        load_model, f"{tmp_path}/answers", Quota(requests_per_minute=None)
    )
    profiles_df = businesses.profile_businesses(texts_df, response_cache)
    assert_rows(
        profiles_df.selectExpr("site", "industry", "audience", "left(answer, 3)"),
        [("a", "baking", None, "```"), ("b", None, None, "No ")],
    )


def test_score_pages_parse(spark, data_dir):
    expected = []
    for file in read_file_rows(data_dir, "scores/"):
        tournaments = [(None, [])]
        for row in ScoreParser(file["file_bytes"].decode()).rows:
            score = row.get(("col-score", "strong"), "")
            goals = score.split(":") if ":" in score else [None, None]
            if "tournament" in row["classes"]:
                tournaments.append((row.get(("nation", "a")), []))
            elif "match" in row["classes"]:
                time, state, home, guest = map(
                    row.get,
                    [
                        ("col-time", "datetime"),
                        ("col-state", "span"),
                        ("col-home", "a"),
                        ("col-guest", "a"),
                    ],
                )
                tournaments[-1][1].append(
                    (time, state, home, goals[0], guest, goals[1])
                )
        expected += [
            (file["file_path"], i, name, matches)
            for i, (name, matches) in enumerate(tournaments)
            if i or matches
        ]
    assert_rows(scores.score_pages_parse(spark, data_dir), expected)


def test_score_parsing_handles_markup_edge_cases(spark):
    expected = [
        ("page", 0, None, [(None, None, " A's ", None, "", None)]),
        ("page", 1, None, []),
        (
            "page",
            2,
            "Café <b>",
            [("1 & 2", None, None, "1", None, "2"), (None, None, None, "", None, "")],
        ),
    ]
    assert_rows(
        scores.tournaments(
            create_files_df(spark, {"page": EDGE_CASE_SCORES_HTML, "empty": ""})
        ),
        expected,
    )


def test_page_text_blocks(spark, data_dir):
    expected = [
        (
            page["page_id"],
            element,
            block_no,
            re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" "),
        )
        for page in read_table_rows(data_dir, "pages")
        for element, texts in BlockParser(page["html"] or "").blocks.items()
        for block_no, text in enumerate(texts, start=1)
    ]
    assert_rows(sites.page_text_blocks(spark, data_dir), expected)


def test_preserves_text_in_nested_elements(spark):
    nested_html = """<![odd[ x ]]><table><tr class="tournament">
    <td><div class="nation"><div class="flag"></div><a>Cup</a></div>
    <tr class="match"><td class="col-state"><span><span></span>FT</span>
    <td class="col-home"><table><tr><td><a>A</a></table>"""
    assert_rows(
        scores.tournaments(create_files_df(spark, {"page": nested_html})),
        [("page", 1, "Cup", [(None, "FT", "A", *[None] * 3)])],
    )
    html = "<ul><li>before<ul><li>inner</ul>after<li>open<script>hidden</script></ul>outside"
    blocks_df = sites.extract_text_blocks(
        spark.createDataFrame([(1, html), (2, None)], "page_id bigint, html string"),
        ["li"],
    )
    assert_rows(
        blocks_df,
        [
            (1, "li", 1, "before inner after"),
            (1, "li", 2, "inner"),
            (1, "li", 3, "open"),
        ],
    )


def test_business_profiles_merge_all_chunks_and_report_refusal_reason(spark, tmp_path):
    profile_prompt = businesses.PROFILE_PROMPT

    def generate_response(prompt: str):
        # Stub model that counts the letter Z in each chunk and sums the counts in the merge step.
        if "forbidden" in prompt:
            return Refusal("too rude")
        count = (
            prompt.count("Z")
            if prompt.startswith(profile_prompt)
            else sum(map(int, re.findall(r"\d+", prompt)))
        )
        return json.dumps({"company": str(count)})

    rows = [(i, "http://long/", "<body>ZZ") for i in range(1200)] + [
        (-1, "http://rude/", "<body>forbidden")
    ]
    chunks_df = sites.chunk_site_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"),
        part_characters=500,
    )
    response_cache = ModelResponseCache(
        lambda: lambda prompts: list(map(generate_response, prompts)),
        f"{tmp_path}/answers",
        Quota(None),
    )
    profiles_df = businesses.profile_businesses(chunks_df, response_cache).select(
        "site", "company", "refusal"
    )
    assert_rows(
        profiles_df, [("http://long", "2400", None), ("http://rude", None, "too rude")]
    )
