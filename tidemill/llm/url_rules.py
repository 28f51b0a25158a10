"""URL allowlist and blocklist rules, implemented using only Spark built-in functions.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are joined to
candidate rules on that token and only the candidates' regexes are evaluated, so the cost barely grows
with the number of rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.documents import (
    broadcast_if_small,
    temp_column_name,
    with_struct_fields,
)
from tidemill.llm.expressions import ascii_lower
from tidemill.operators.distribution import join_lookup
from tidemill.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Pages that are not worth training on. By line: accounts and shops, advertising, adult and scam sites, downloads.
DEFAULT_BLOCKED_PATTERNS = tuple(
    """/login^ /signin^ /signup^ /wp-admin/ /wp-login.php^ /cart^ /checkout^ ^sessionid=
    ^ads^ ^adserver^ ^spam^ /click?*url=
    ^adult^*/ ^porn^ ^xxx^ ^casino^ ^bets^*/ ^betting^*/ ^pills^*/
    /*.apk^ /*.dmg^ /*.exe^ /*.torrent^""".split()
)

# Added to every URL as the fallback join key for rules that have no complete literal token.
_WILDCARD_TOKEN = ""

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the alphanumeric tokens delimited on both sides, which any matching URL must also contain."""
    return F.array_distinct(
        F.regexp_extract_all(
            ascii_lower(pattern), F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
        )
    )


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, tokens: Column, is_site: bool
) -> DataFrame:
    columns = {
        "rule": name,
        "verdict": F.col("verdict"),
        "is_site": F.lit(is_site),
        "regex": regex,
        "tokens": tokens,
    }
    return (
        rules.withColumns(columns)
        .select(*columns)
        .filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("rule") != ""))
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of `host`, `path` and `verdict` into rules that match a path prefix on a host and its subdomains.

    A null path matches every path. Rows with no host, or with a verdict other than allow or block, are ignored.
    """
    host = F.nullif(ascii_lower(F.col("host")), F.lit(""))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/])"),
        _escape_regex(path),
    )
    return _compile_rules(
        rules,
        F.concat(host, path),
        regex,
        _extract_complete_tokens(F.format_string("^%s^%s", host, path)),
        True,
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of `pattern` and `verdict` into case-insensitive rules that match anywhere in host, path and query.

    `*` matches any text. `^` matches the start, the end or any non-alphanumeric character.
    """

    def segment_to_regex(segment: Column) -> Column:
        escaped = F.replace(
            _escape_regex(segment), F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)")
        )
        return F.concat(F.lit("(?>.*?"), escaped, F.lit(")"))

    regex = F.concat(
        F.lit(r"(?is)\A"),
        F.array_join(F.transform(F.split("pattern", r"\*"), segment_to_regex), ""),
    )
    return _compile_rules(
        rules,
        F.col("pattern"),
        regex,
        _extract_complete_tokens(F.col("pattern")),
        False,
    )


def build_default_block_rules(spark: SparkSession) -> DataFrame:
    """Return compiled block rules for `DEFAULT_BLOCKED_PATTERNS`."""
    patterns = spark.range(1).select(
        F.explode(F.lit(list(DEFAULT_BLOCKED_PATTERNS))).alias("pattern")
    )
    return compile_pattern_rules(patterns.withColumn("verdict", F.lit(BLOCK)))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_REGEX, group_index), F.lit(""))


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent `token` in `url_tokens`, preferring the longest on ties."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    distinct_tokens = broadcast_if_small(
        rule_tokens.select("token").distinct(), "token"
    )
    counts = (
        url_tokens.join(distinct_tokens, "token", "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    by_rule = join_lookup(rule_tokens, counts, ["token"]).groupBy(
        "rule", "verdict", "is_site", "regex"
    )
    return by_rule.agg(F.min(sort_key)["token"].alias("token"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its highest-precedence matching site `rule` or `pattern`, and the `verdict`.

    `rules` is any union of `compile_site_rules` and `compile_pattern_rules` outputs. Site rules take
    precedence over patterns, then longer rules over shorter, then block over allow. If no rule matches,
    the verdict is `default`. A null URL or one without "://" has an empty host and path. All rows are
    preserved, including duplicates, and existing output columns are overwritten.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = ascii_lower(_extract_url_part(url, 1))
    path = _extract_url_part(url, 2)
    urls = (
        pages.select(url.alias("url"))
        .distinct()
        .withColumn("address", F.concat(host, path))
    )
    urls = materialize(
        urls.withColumn("target", F.concat("address", _extract_url_part(url, 3))),
        "urls",
    )
    tokens = F.array_union(
        F.split(ascii_lower(F.col("target")), "[^a-z0-9]+"),
        F.array(F.lit(_WILDCARD_TOKEN)),
    )
    url_tokens = urls.withColumn("token", F.explode(tokens))

    candidates = url_tokens.join(
        broadcast_if_small(
            build_rule_index(rules, url_tokens), "rule", "regex", "token"
        ),
        "token",
    )
    matches = candidates.filter(
        F.rlike(
            F.when(F.col("is_site"), F.col("address")).otherwise(F.col("target")),
            "regex",
        )
    )
    join_key = temp_column_name()
    match_col = temp_column_name()
    precedence = F.struct(
        "is_site", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy(F.col("url").alias(join_key)).agg(
        F.max(precedence).alias(match_col)
    )

    best_match = F.col(match_col)
    results = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.when(best_match.is_site, best_match.rule).alias("rule"),
        F.coalesce(best_match.verdict, F.lit(default)).alias("verdict"),
        F.when(~best_match.is_site, best_match.rule).alias("pattern"),
    )
    return with_struct_fields(
        join_lookup(pages.withColumn(join_key, url), best_matches, [join_key]), results
    ).drop(join_key, match_col)
