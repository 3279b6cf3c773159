import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, format_string

from placetally.plans.rules import (
    MAX_COMPILED_RULES,
    classify_addresses,
    with_matching_rules,
)
from placetally.sources.lists import AddressRule
from tests.support import collect_sorted_rows

LINE = st.none() | st.text(alphabet="abAé.(x", max_size=5)
SEARCH_TERMS = st.lists(
    st.text(alphabet="abÉ.(", min_size=1, max_size=2), min_size=1, max_size=2
)
RULE = st.tuples(
    st.lists(st.integers(1, 4), min_size=1, max_size=3), SEARCH_TERMS, st.booleans()
)


def matches(rule, lines):
    texts = [
        (lines[line_number - 1] or "").lower() for line_number in rule.line_numbers
    ]
    return any(term.lower() in text for term in rule.needles for text in texts)


def apply_rules_sequentially(rules, lines):
    if lines == (None,) * 4 or any("xx" in (line or "") for line in lines):
        return "no_address", None, "Unknown Subdistrict"
    selected_rule = None
    for rule in rules:
        if matches(rule, lines) and (selected_rule is None or rule.overwrites):
            selected_rule = rule
    if selected_rule is None:
        return "outside", None, "Outside Province"
    return "rule", selected_rule.rule_id, selected_rule.subdistrict


@pytest.mark.parametrize(
    "padding", [0, MAX_COMPILED_RULES * 20], ids=["compiled", "looped"]
)
@given(
    drawn=st.lists(RULE, max_size=6),
    texts=st.lists(st.tuples(LINE, LINE, LINE, LINE), min_size=10, max_size=40),
)
def test_classification_matches_sequential_rule_evaluation(
    table, padding, drawn, texts
):
    drawn = drawn + [([1], ["never there"], False)] * padding
    rules = [
        AddressRule(
            rule_id,
            line_numbers,
            search_terms,
            "District",
            f"Place {rule_id}",
            overwrites,
        )
        for rule_id, (line_numbers, search_terms, overwrites) in enumerate(drawn)
    ]
    addresses_df = table(
        [(n, *lines, None, 1, None) for n, lines in enumerate(texts)], "addresses"
    )

    classified_df = classify_addresses(addresses_df, reversed(rules))
    actual = collect_sorted_rows(
        classified_df.select("pmi_id", "route", "rule_id", "subdistrict")
    )
    assert actual == [
        (n, *apply_rules_sequentially(rules, lines)) for n, lines in enumerate(texts)
    ]

    for n, rule_ids in collect_sorted_rows(
        with_matching_rules(addresses_df, rules).select("pmi_id", "rule_ids")
    ):
        assert sorted(rule_ids) == [
            rule.rule_id for rule in rules if matches(rule, texts[n])
        ]


def test_classification_avoids_linear_scan_of_large_rule_set(spark, table):
    rules = [
        AddressRule(n, [3], [f"é{n};"], "District", "Place") for n in range(30_000)
    ]
    blank_address_df = table([(0, None, None, None, None, None, 1, None)], "addresses")
    line_expr = format_string("Near É%d;", col("id") % len(rules))
    addresses_df = (
        spark.range(300_000)
        .crossJoin(blank_address_df)
        .withColumn("address_line3", line_expr)
    )
    classified_df = classify_addresses(addresses_df, rules)
    start_time = time.monotonic()
    [(correct_count,)] = classified_df.agg(
        count_if(col("rule_id") == col("id") % len(rules))
    ).collect()
    assert correct_count == 300_000
    assert time.monotonic() - start_time < 60, "nine billion searches take minutes"
