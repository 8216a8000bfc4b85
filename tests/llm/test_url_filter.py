"""Tests for URL filtering and rule mining. All hostnames are synthetic."""

from __future__ import annotations

from itertools import product

from riskframe.llm import queries
from riskframe.llm.url_filter import ListedRule, MinedRule, UrlFilter, mine_rules
from tests.helpers import assert_rows_equal, get_data_folder

PAGES_SCHEMA = "page_id bigint, url string"
LABELS_SCHEMA = "page_id bigint, label int"


def test_longest_matching_listed_rule_takes_precedence_over_mined_rules(table):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://badexample.com/en/bets",
            "badexample.com",
            "/en/bets",
            "com/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("x://net/es/a://b\n", "net", "/es/a://b\n", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        (
            "http://a.org/" + "x/" * 50_000 + "bets",
            "a.org",
            "/" + "x/" * 50_000 + "bets",
            None,
            "block",
        ),
        ("example.com/en/bets", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        "url string, host int, listed int", [(case[0], 1, 2) for case in cases]
    )
    result = UrlFilter(
        queries.LISTED_URL_RULES, [MinedRule(("path:bets",), 10, 0.9)]
    ).judge(pages)
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict", "listed"),
        [(*case, 2) for case in cases],
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(table):
    rules = [ListedRule("allow", "a.org", "/"), ListedRule("block", "org", "/x/")]
    assert_rows_equal(
        UrlFilter(rules)
        .judge(table(PAGES_SCHEMA, [(1, "http://a.org/x/")]))
        .select("verdict"),
        [("block",)],
    )


def test_mined_combination_of_benign_tokens_blocks_unseen_urls(table):
    url_parts = list(
        product(
            ["free", "open", "good", "casino"],
            ["bets", "maps", "news", "wiki"],
            ["en", "de"],
            range(8),
        )
    )
    pages = table(
        PAGES_SCHEMA,
        [
            (n, f"http://{host}.test/{lang}/{topic}/{i}")
            for n, (host, topic, lang, i) in enumerate(url_parts)
        ],
    )
    should_block = [
        (host, topic) == ("free", "bets") or host == "casino" and i > 0
        for host, topic, _, i in url_parts
    ]
    mined_rules = mine_rules(
        pages.selectExpr("*", "1 AS label"),
        table(LABELS_SCHEMA, enumerate(map(int, should_block))),
        min_confidence=0.8,
    )
    assert mined_rules == [
        MinedRule(("host:free", "path:bets"), 16, 1.0),
        MinedRule(("host:casino",), 56, 0.875),
    ]

    cases = [
        ("ftp://my-free.org/bets.html", "block"),
        ("http://bets.org/free", "allow"),
        ("http://x.casino/", "block"),
    ]
    result = UrlFilter(mined=mined_rules).judge(
        table("url string", [case[:1] for case in cases])
    )
    assert_rows_equal(result.select("url", "verdict"), cases)


def test_rule_mining_handles_frequent_url_with_many_tokens(table):
    long_url = "http://spam.test/" + "/".join(
        a + b for a, b in product("abcdefgh", repeat=2)
    )
    pages = table(
        PAGES_SCHEMA,
        [(n, long_url if n % 3 == 0 else None) for n in range(90)] * 2
        + [(None, long_url)],
    )
    mined_rules = mine_rules(
        pages, table(LABELS_SCHEMA, [(n, int(n % 3 == 0)) for n in range(90)])
    )
    assert mined_rules and all(
        (len(rule.tokens), rule.support) == (1, 30) for rule in mined_rules
    )


def test_empty_input_produces_no_rules_or_verdicts(table):
    assert mine_rules(table(PAGES_SCHEMA, []), table(LABELS_SCHEMA, [])) == []
    assert UrlFilter().judge(table(PAGES_SCHEMA, [])).collect() == []


def test_query_classifies_every_page(spark):
    folder = get_data_folder("sf0.1")
    result = queries.classify_urls(spark, folder).toPandas()
    assert (
        len(result)
        == result.page_id.nunique()
        == spark.read.parquet(f"{folder}/pages.parquet").count()
    )
    unlisted = result[result.rule.isna()]
    assert (unlisted.verdict == "block").equals(unlisted.mined_rule.notna())
