"""Test URL filtering with site rules and mined block rules. The sites are synthetic."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from placetally.llm.url_filter import classify_urls, mine_block_rules
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
SITE_RULES_SCHEMA = "host string, path string, verdict string"
WORDS = ["free", "cheap", "news", "casino", "garden", "pills", "books"]


def make_labelled_urls(seed, count):
    """Yield (url, blocked, tokens), blocking "casino" hosts and "cheap" hosts with a "pills" path."""
    rng = random.Random(seed)
    for i in range(count):
        first, second, topic = rng.choices(WORDS, k=3)
        tokens = {f"host:{first}", f"host:{second}", "host:example", f"path:{topic}"}
        blocked = "host:casino" in tokens or {"host:cheap", "path:pills"} <= tokens
        yield f"https://{first}-{second}.example/{topic}/{i}", blocked, tokens


@pytest.fixture(scope="module")
def mined(table):
    rows = [row[:2] for row in make_labelled_urls(13, 600)]
    return mine_block_rules(
        table(rows + rows[:9] + [(None, True), ("x", None)], LABELLED_URLS_SCHEMA), 0.01
    )


def test_mines_minimal_rules_meeting_support_and_confidence(mined):
    urls = list(make_labelled_urls(13, 600))
    itemsets = {
        itemset
        for *_, tokens in urls
        for size in range(1, 5)
        for itemset in itertools.combinations(sorted(tokens), size)
    }
    strong_rules = {}
    for itemset in itemsets:
        labels = [blocked for _, blocked, tokens in urls if tokens.issuperset(itemset)]
        if sum(labels) >= max(6, 0.9 * len(labels)):
            strong_rules[itemset] = sum(labels) / 600, sum(labels) / len(labels)
    minimal_rules = sorted(
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    )
    assert minimal_rules == [("host:casino",), ("host:cheap", "path:pills")]
    assert_same_rows(
        collect_sorted_rows(mined.drop("token")),
        [(list(r), *strong_rules[r]) for r in minimal_rules],
    )


def test_classifies_held_out_urls_without_python_udfs_or_cross_joins(table, mined):
    pages_df = table(
        [row[:2] for row in make_labelled_urls(14, 300)], LABELLED_URLS_SCHEMA
    )
    classified_df = classify_urls(pages_df, table([], SITE_RULES_SCHEMA), mined)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(classified_df)
    )
    assert collect_sorted_rows(
        classified_df.select("blocked", "verdict").distinct()
    ) == [(0, "allow"), (1, "block")]


def test_classifies_edge_case_urls(table, mined):
    site_rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("a.example.org", "/e", "allow"),
        ("net", "/tie", "allow"),
        ("net", "/tie", "block"),
        ("net", None, "block"),
    ]
    long_host = "a." * 20_000 + "casino.net"
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("casino.org/es/", "", "", None, "allow"),
        (
            "HTTP://É.EXAMPLE.ORG/es/?a://b#c",
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://a.example.org/es/",
            "a.example.org",
            "/es/",
            "a.example.org/e",
            "allow",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.org/a\nb", "casino.org", "/a\nb", "org/", "allow"),
        ("http://casino.org?x/", "casino.org", "", None, "block"),
        ("http://b.net/tied", "b.net", "/tied", "net/tie", "block"),
        (f"://{long_host}#/", long_host, "", None, "block"),
    ]
    rows = [(n, url) for n, (url, *_) in enumerate(cases)] * 2
    pages_df = table(rows, "page_id int, url string").withColumns(
        {"host": lit(1), "row": lit(2)}
    )
    classified_df = classify_urls(pages_df, table(site_rules, SITE_RULES_SCHEMA), mined)
    actual = collect_sorted_rows(
        classified_df.select("page_id", "row", "url", "host", "path", "rule", "verdict")
    )
    assert actual == [(n, 2, *case) for n, case in enumerate(cases) for _ in range(2)]


def test_mining_completes_when_urls_share_many_tokens(table):
    boilerplate = "/".join(
        "".join(pair) for pair in itertools.product("abcdefg", repeat=2)
    )
    rows = [(f"http://spam.example/{boilerplate}/{n}", True) for n in range(50)]
    rows += [(f"http://news.example/{n}", False) for n in range(100)]
    rules = collect_sorted_rows(
        mine_block_rules(table(rows, LABELLED_URLS_SCHEMA)).select(
            F.size("tokens"), "confidence"
        )
    )
    assert set(rules) == {(1, 1.0)}


def test_mines_rules_from_lowest_confidence_tokens_in_long_urls(table):
    boilerplate = "/".join(
        "".join(pair) for pair in itertools.product("abcdef", repeat=2)
    )
    rows = [(f"http://cheap.example/pills/{boilerplate}/{n}", True) for n in range(20)]
    rows += [(f"http://news.example/{boilerplate}/{n}", False) for n in range(5)]
    rows += [(f"http://cheap.example/{n}", False) for n in range(40)]
    rows += [(f"http://news.example/pills/{n}", False) for n in range(40)]
    rules_df = mine_block_rules(table(rows, LABELLED_URLS_SCHEMA)).select(
        "tokens", "confidence"
    )
    # Each of these tokens also co-occurs with every boilerplate token, but only in blocked URLs.
    low_confidence_tokens = ["host:cheap", "path:pills"]
    expected_pairs = [
        low_confidence_tokens,
        *(
            [token, f"path:{word}"]
            for token in low_confidence_tokens
            for word in boilerplate.split("/")
        ),
    ]
    assert collect_sorted_rows(rules_df) == sorted(
        (sorted(pair), 1.0) for pair in expected_pairs
    )


def test_empty_input_returns_no_rules_or_verdicts(table):
    empty_df = table([], LABELLED_URLS_SCHEMA)
    rules_df = mine_block_rules(empty_df)
    assert (
        collect_sorted_rows(rules_df)
        == collect_sorted_rows(
            classify_urls(empty_df, table([], SITE_RULES_SCHEMA), rules_df)
        )
        == []
    )
