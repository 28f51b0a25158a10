"""Test URL verdicts against a brute-force reference that evaluates every rule on every URL."""

import random
import re

import pytest

from tests.llm.plain import collect_by_id
from tests.support import assert_rows, get_final_plan, read_table_rows
from tidemill.llm import documents
from tidemill.llm.queries import SITE_POLICY, url_verdicts
from tidemill.llm.url_rules import (
    apply_url_rules,
    compile_pattern_rules,
    build_rule_index,
    compile_site_rules,
    build_default_block_rules,
)

SITE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "page_id bigint, url string"


def expected_site_rule(url: str | None) -> dict:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matches = [
        (h + p, verdict)
        for verdict, h, p in SITE_POLICY
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    if not matches:
        return {"host": host, "path": path, "rule": None}
    rule, verdict = max(matches, key=lambda pair: len(pair[0]))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_sample_verdicts_match_site_policy(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    actual = collect_by_id(verdicts_df, "page_id")
    for row in read_table_rows(data_dir, "pages"):
        assert expected_site_rule(row["url"]).items() <= actual[row["page_id"]].items()
    assert not re.search("Python|Cartesian|NestedLoop", get_final_plan(verdicts_df))


def test_url_edge_cases_and_rule_precedence(spark):
    cases = [
        (None, "", "", None, "allow", None),
        ("example.net/en/", "", "", None, "allow", None),
        (
            "HTTP://Casino.Example.NET/en/x?a=/#b",
            "casino.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
            None,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", None),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", None),
        ("http://example.net?/en/", "example.net", "", None, "allow", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, "allow", None),
        ("://É\n.net/", "É\n.net", "/", "net/", "block", None),
        ("a://x.org/b://y.net/", "x.org", "/b://y.net/", None, "allow", None),
        (
            "http://casino.example.org/",
            "casino.example.org",
            "/",
            None,
            "block",
            "^casino^",
        ),
        (
            "http://example.org/casinos#casino",
            "example.org",
            "/casinos",
            None,
            "allow",
            None,
        ),
    ]
    pages_df = spark.createDataFrame(
        [(case[0], 7) for case in cases * 2], "url string, host int"
    )
    rules_df = compile_site_rules(
        spark.createDataFrame([*SITE_POLICY, ("block", None, "/")], SITE_SCHEMA)
    )
    assert_rows(
        apply_url_rules(
            pages_df, rules_df.unionByName(build_default_block_rules(spark))
        ),
        cases * 2,
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert (
        apply_url_rules(pages_df, rules_df.limit(0), "block")
        .filter("verdict = 'block'")
        .count()
        == len(cases) * 2
    )


@pytest.mark.parametrize("broadcast_bytes", [documents.BROADCAST_BYTES, 0])
def test_indexed_pattern_lookup_matches_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(documents, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    parts = ["ad", "Ads", "x1", "shop", "/", "/", ".", "-", "?", "(", "é"]
    urls = ["http://" + "".join(rng.choices(parts, k=9)) for _ in range(400)]
    patterns = {
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 6)))
        for _ in range(300)
    }
    rules_df = spark.createDataFrame(
        [(pattern, "block") for pattern in patterns], "pattern string, verdict string"
    )
    actual = collect_by_id(
        apply_url_rules(
            spark.createDataFrame(list(enumerate(urls)), PAGE_SCHEMA),
            compile_pattern_rules(rules_df),
        ),
        "page_id",
    )
    regexes = {
        p: re.escape(p).replace(r"\*", ".*").replace(r"\^", r"(\A|[^a-z0-9]|\Z)")
        for p in patterns
    }
    for page_id, url in enumerate(urls):
        matches = [
            p
            for p in patterns
            if re.search(regexes[p], url.removeprefix("http://"), re.IGNORECASE)
        ]
        assert actual[page_id]["pattern"] == max(
            matches, key=lambda p: (len(p), p), default=None
        )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = compile_site_rules(
        spark.createDataFrame([("block", "example.net", "/en/ne")], SITE_SCHEMA)
    )
    tokens_df = spark.createDataFrame(
        [(token,) for token in "example example net en en".split()], "token string"
    )
    assert build_rule_index(rules_df, tokens_df).first().token == "net"
