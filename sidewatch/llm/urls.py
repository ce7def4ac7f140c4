"""URL filtering against large allowlists and blocklists, implemented entirely in Spark SQL.

Each rule is indexed by one token that every matching URL must contain, choosing the one that is rarest in the crawl.
An equi-join on a URL's tokens then finds a few candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
    zeroifnull,
)

from sidewatch.llm.tables import unpack_rows
from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"
_SUBDOMAIN_REGEX = r"^(?:[^/?]*\.)?"
_SEPARATOR_REGEX = r"(?:[^a-z0-9_.%-]|\z)"
_WHOLE_TOKEN_REGEX = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
_CATCH_ALL_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile (host, path, verdict) rows into rules that match a path prefix on a host and all of its subdomains.

    Hosts are ASCII case-insensitive; paths are case-sensitive. A null path is treated as empty, and rows without a host
    are dropped.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(_SUBDOMAIN_REGEX),
        _escape_regex(host),
        lit(r"(?=[/?]|\z)(?=[^?]{"),
        length(path),
        lit("})"),
    )
    token_source = concat(lit("."), host, lit("/"), path)
    return _compile_rules(
        sites.where(host != ""),
        SITE,
        concat(host, path),
        concat(regex, _escape_regex(path)),
        token_source,
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile (pattern, verdict) rows written in Adblock filter syntax into rules.

    A pattern matches anywhere in the host, path and query, ignoring ASCII case. `*` is a wildcard, and `^` matches a
    separator or the end of the URL. A leading `||` anchors to the start of a host label, and `|` to the start or end.
    Rows without a pattern are dropped.
    """
    pattern = _ascii_lower(col("pattern"))
    body = _escape_regex(regexp_replace(pattern, r"^\|{1,2}|\|\z", ""))
    regex = concat(
        lit("(?is)"),
        when(pattern.startswith("||"), _SUBDOMAIN_REGEX)
        .when(pattern.startswith("|"), "^")
        .otherwise(""),
        replace(
            replace(body, lit(r"\*"), lit(".*")), lit(r"\^"), lit(_SEPARATOR_REGEX)
        ),
        when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    return _compile_rules(
        patterns.where(pattern != ""), PATTERN, col("pattern"), regex, pattern
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, its `rule_kind` and the `verdict`.

    `rules` is any union of `compile_site_rules` and `compile_pattern_rules` outputs. Site rules take precedence, then
    allow patterns, then block patterns. Within a tier the longest rule wins, with ties going to block rules. If no rule
    matches, the verdict is `default`. A rule with no complete token, such as `*ad*`, is evaluated against every URL.

    A URL that is null or lacks `://` gets an empty host and path. Duplicate URLs are evaluated once, and all rows are
    returned. Result columns replace existing columns of the same name. Either table may be empty.
    """
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL_PARTS_REGEX, group)
        for group in (1, 2, 3)
    )
    parsed = pages.select(
        struct("*").alias("row"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("q"),
    )
    parsed = parsed.withColumn("address", concat("host", "path", "q"))

    addresses = materialize(parsed.select("address").distinct(), "addresses")
    tokens = array_append(
        regexp_extract_all(_ascii_lower(col("address")), lit("[a-z0-9]+"), 0),
        _CATCH_ALL_TOKEN,
    )
    postings = addresses.select(
        "address", explode(array_distinct(tokens)).alias("token")
    )
    candidates = skew_aware_join(
        postings, index_rules(rules, postings), ["token"], "inner"
    )

    tier = (
        when(col("rule_kind") == SITE, 2).when(col("verdict") == ALLOW, 1).otherwise(0)
    )
    priority = struct(
        tier, length("rule"), col("verdict") == BLOCK, "rule", "rule_kind", "verdict"
    )
    matches = candidates.where(regexp_instr("address", col("regex")) > 0)
    best_matches = matches.groupBy("address").agg(F.max(priority).alias("winner"))
    best_matches = materialize(
        best_matches.select(
            "address", "winner.rule", "winner.rule_kind", "winner.verdict"
        ),
        "verdicts",
    )
    classified = skew_aware_join(parsed, best_matches, ["address"]).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )
    return unpack_rows(classified, "host", "path", "rule", "rule_kind", "verdict")


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent token in `postings`, breaking ties by the longest token."""
    rule_tokens = materialize(
        rules.withColumn("token", explode("tokens")).drop("tokens"), "rules"
    )
    matched_postings = skew_aware_join(
        postings,
        materialize(rule_tokens.select("token").distinct(), "rules"),
        ["token"],
        "left_semi",
    )
    with_counts = skew_aware_join(
        rule_tokens,
        materialize(matched_postings.groupBy("token").count(), "rules"),
        ["token"],
    )
    rarest_token = min_by(
        "token", struct(zeroifnull("count"), -length("token"), "token")
    )
    return materialize(
        with_counts.groupBy("rule", "rule_kind", "verdict", "regex").agg(
            rarest_token.alias("token")
        ),
        "rules",
    )


def _compile_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, token_source: Column
) -> DataFrame:
    """Build the rule table, dropping rows whose verdict is neither allow nor block.

    Tokens at an unanchored end of `token_source` may be partial, so they are excluded.
    """
    tokens = regexp_extract_all(_ascii_lower(token_source), lit(_WHOLE_TOKEN_REGEX), 0)
    return df.where(col("verdict").isin(ALLOW, BLOCK)).select(
        name.alias("rule"),
        lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
