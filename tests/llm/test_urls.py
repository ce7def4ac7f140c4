"""Tests that indexed URL rule matching agrees with brute-force matching. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from sidewatch.llm.urls import (
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.texts import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_tuples


def make_rules_df(spark, sites=(), patterns=()):
    site_rules = compile_site_rules(
        make_df(spark, "host string, path string, verdict string", sites)
    )
    return site_rules.unionByName(
        compile_pattern_rules(
            make_df(spark, "pattern string, verdict string", patterns)
        )
    )


def make_pages_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls]).repartition(3)


def matches_pattern(pattern: str, address: str) -> bool:
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern).groups()
    wildcards = {"*": ".*", "^": r"([^\w.%-]|$)"}
    regex = "".join(
        wildcards.get(character, re.escape(character)) for character in body
    )
    return bool(
        re.search(
            {"": "", "|": "^", "||": r"^([^/?]*\.)?"}[start] + regex + "$" * len(end),
            address,
            re.I,
        )
    )


def match_rules_brute_force(
    url: str, sites: list[tuple], patterns: list[tuple]
) -> tuple:
    host, path, query = re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups()
    host = host.lower()
    matches = [
        (2, site + prefix, "site", verdict)
        for site, prefix, verdict in sites
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    address = host + path + query
    matches += [
        (verdict == "allow", rule, "pattern", verdict)
        for rule, verdict in patterns
        if matches_pattern(rule, address)
    ]
    matches.sort(
        key=lambda match: (match[0], len(match[1]), match[3] == "block", match[1])
    )
    best_match = matches[-1] if matches else (0, None, None, "allow")
    return url, host, path, *best_match[1:]


@pytest.mark.usefixtures("as_if_large")
def test_classification_matches_brute_force_on_random_inputs(spark):
    rng = Random(1)

    def random_text(separators: str, max_tokens: int) -> str:
        tokens = rng.choices(["a", "b", "ab", "B", "c1"], k=rng.randint(1, max_tokens))
        parts = [token + rng.choice(separators) for token in tokens]
        return "".join(parts)[:-1]

    def random_verdict() -> str:
        return rng.choice(["allow", "block"])

    urls = [
        f"http://{random_text('.', 4)}{rng.choice('///?#')}{random_text('//?=-.', 5)}"
        for _ in range(500)
    ]
    sites = [
        (
            random_text(".", 3).lower(),
            f"/{random_text('/', 2)}"[: rng.randint(0, 6)],
            random_verdict(),
        )
        for _ in range(25)
    ]
    starts = ["", "|", "||", "/", "^"]
    ends = ["", "|", "^", "/"]
    patterns = [
        (
            rng.choice(starts) + "ab" + random_text("/.*^=", 3) + rng.choice(ends),
            random_verdict(),
        )
        for _ in range(30)
    ]
    bodies = ["b" + rng.choice("/.*^") + random_text("/*^", 2) for _ in range(40)]
    patterns += [
        (rng.choice(starts) + body + rng.choice(ends), random_verdict())
        for body in bodies
    ]
    expected = [
        match_rules_brute_force(url, sites, patterns) for url in urls + urls[:1] * 200
    ]
    assert len({row[3] for row in expected}) > 25
    assert_rows_equal(
        classify_urls(
            make_pages_df(spark, urls + urls[:1] * 200),
            make_rules_df(spark, sites, patterns),
        ),
        expected,
    )


def test_classifies_host_and_path_edge_cases(spark):
    sites = [("org", "/", "allow"), ("Example.org", "/en/1", "block")]
    sites += [("x.net", None, "block"), ("y.net", "/a?b", "block")]
    sites += [
        ("tie.com", "/", "allow"),
        ("tie.com", "/", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    cases = {
        "HTTP://M.EXAMPLE.ORG/en/17?x#y": (
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "site",
            "block",
        ),
        "http://notexample.org/en/1": (
            "notexample.org",
            "/en/1",
            "org/",
            "site",
            "allow",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "site", "allow"),
        "http://example.org?/en/1": ("example.org", "", None, None, "allow"),
        "http://example.org:80/": ("example.org:80", "/", None, None, "allow"),
        "http://É.net/a.org/://b": ("É.net", "/a.org/://b", None, None, "allow"),
        "://x.net": ("x.net", "", "x.net", "site", "block"),
        "http://x.network/": ("x.network", "/", None, None, "allow"),
        "http://y.net/a?b": ("y.net", "/a", None, None, "allow"),
        "http://tie.com/\n": ("tie.com", "/\n", "tie.com/", "site", "block"),
        "http://z.net/"
        + "a/" * 50_000
        + "(": ("z.net", "/" + "a/" * 50_000 + "(", "/(|", "pattern", "block"),
        "example.org/en/1": ("", "", None, None, "allow"),
        "": ("", "", None, None, "allow"),
        None: ("", "", None, None, "allow"),
    }
    pages = with_conflicting_columns(make_pages_df(spark, [*cases, None])).withColumn(
        "Host", lit(1)
    )
    classified = classify_urls(
        pages,
        make_rules_df(
            spark, sites * 2, [("/(|", "block"), (None, "block"), ("", "block")]
        ),
    )
    assert_rows_equal(
        classified, [(url, *CONFLICTING_COLUMNS, *cases[url]) for url in [*cases, None]]
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(classified)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    postings = make_df(
        spark, "token string", [("com",)] * 9 + [("shop",)] * 5 + [("cart",)] * 2
    )
    rules = make_rules_df(
        spark,
        [("shop.com", "/ca", "block")],
        [("||shop.com/cart^", "block"), ("*cart*", "block")],
    )
    expected = [("shop.com/ca", "shop"), ("||shop.com/cart^", "cart"), ("*cart*", "")]
    assert_rows_equal(index_rules(rules, postings).select("rule", "token"), expected)


def test_handles_empty_rules_or_pages(spark):
    without_rules = classify_urls(
        make_pages_df(spark, ["http://a/b"]), make_rules_df(spark), default="block"
    )
    assert collect_tuples(without_rules) == [
        ("http://a/b", "a", "/b", None, None, "block")
    ]
    assert (
        collect_tuples(
            classify_urls(
                make_pages_df(spark, []), make_rules_df(spark, [("a", "/", "block")])
            )
        )
        == []
    )
