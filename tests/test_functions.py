import re
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from placetally.functions import text
from placetally.functions.dates import (
    age_in_years,
    epoch_seconds,
    resolve_run_date,
    subtract_years,
)
from placetally.functions.sex import recode_sex
from placetally.functions.text import (
    RewriteRule,
    contains_any,
    match_key,
    apply_rewrites,
    trigrams,
)
from placetally.plans.cohort import filter_by_age
from placetally.plans.places import clean_name, spelling
from placetally.settings import AgeRange
from placetally.sources.lists import NameFix
from tests.support import parse_timestamp, collect_sorted_rows

EDGE_CASE_TEXT = st.text(alphabet="aAéÉ .(\\E$\t\n", max_size=7)
EDITS = st.lists(
    st.tuples(EDGE_CASE_TEXT.filter(bool), st.none() | EDGE_CASE_TEXT), max_size=5
)


def evaluate(table, values, data_type, expression):
    indexed_df = table(list(enumerate(values)), f"position int, value {data_type}")
    return [
        value
        for _, value in collect_sorted_rows(indexed_df.select("position", expression))
    ]


def apply_edits(value, edits):
    for search, replacement in edits:
        if replacement is None:
            value = re.sub(re.escape(search), "", value, flags=re.IGNORECASE)
        elif value.rstrip(" ").lower() == search.rstrip(" ").lower():
            value = replacement
    return value


def age(birth_date, as_of):
    return (
        as_of.year
        - birth_date.year
        - (subtract_years(birth_date, birth_date.year - as_of.year) > as_of)
    )


def test_match_key_ignores_only_case_and_trailing_spaces(table):
    values = ["ÉCLUSE  ", " a", "a\t", "a\xa0", "   ", None]
    expected = ["écluse", " a", "a\t", "a\xa0", "", None]
    assert evaluate(table, values, "string", match_key("value")) == expected


def test_contains_any_matches_literally_and_returns_false_for_null(table):
    has_match = contains_any(["value"], ["st. (A)", "%"])
    values = ["ST. (a)", "stx (a)", "5%", "", None]
    assert evaluate(table, values, "string", has_match) == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_recode_sex_normalizes_codes(table):
    codes = ["m ", " M", "u", "I", "Unknown", "", "  ", "x", None]
    expected = ["M", " M", *["Unknown"] * 5, "X", None]
    assert evaluate(table, codes, "string", recode_sex("value")) == expected


@pytest.mark.parametrize(
    "padding", [0, text.MAX_NESTED_REWRITES * 20], ids=["nested", "looped"]
)
@given(edits=EDITS, extra_values=st.lists(EDGE_CASE_TEXT, max_size=10))
def test_rewrites_match_sequential_edits(table, padding, edits, extra_values):
    values = extra_values + [
        template.format(search.upper())
        for search, _ in edits
        for template in ("{} ", "a{0}{0}")
    ]
    edits = edits + [("never there", None)] * padding
    rewrites = [RewriteRule(*edit) for edit in edits]
    value_and_key = array(
        apply_rewrites("value", rewrites), match_key(apply_rewrites("value", rewrites))
    )
    expected = [
        [edited, edited.rstrip(" ").lower()]
        for edited in (apply_edits(v, edits) for v in values)
    ]
    assert evaluate(table, [*values, None], "string", value_and_key) == [
        *expected,
        [None, None],
    ]


@pytest.mark.parametrize("count", [2, 40])
def test_name_cleaning_is_independent_of_fix_count(table, count):
    phrases = ["Municipality", "ΔΗΜΟΣ", *(f"never there {n}" for n in range(count - 2))]
    fixes = [
        NameFix(n, "subdistrict", "remove", phrase) for n, phrase in enumerate(phrases)
    ]
    names = [
        "Bay MUNİCİPALİTY",
        "Bay Munıcipality",
        "ΔΗΜΟΣBay ",
        "Bay δημος",
        "Bay δημοσ",
    ]
    name_and_key = array(
        *(clean("value", "subdistrict", fixes) for clean in (clean_name, spelling))
    )
    assert evaluate(table, names, "string", name_and_key) == [["Bay ", "bay"]] * len(
        names
    )


@given(edits=EDITS, extra_values=st.lists(EDGE_CASE_TEXT, max_size=10))
def test_many_renames_match_sequential_edits(table, edits, extra_values):
    chain = [("b", "early"), ("a ", "B  "), ("b", "É"), ("é", "a"), ("b", "late")]
    values = [
        *extra_values,
        *(f"{search.upper()} " for search, _ in edits + chain),
        "NAME 3",
        "name 99",
    ]
    edits = edits + chain + [(f"name {n}", f"Name {n + 2}") for n in range(50)]
    rewrites = [RewriteRule(*edit) for edit in edits]
    actual = evaluate(
        table, [*values, None], "string", apply_rewrites("value", rewrites)
    )
    assert actual == [*(apply_edits(value, edits) for value in values), None]


def test_many_renames_evaluate_only_candidate_rules(table):
    class InvalidRegexRule(RewriteRule):
        def as_regex(self):
            # This deliberately invalid pattern fails if the rule is ever evaluated.
            return "(", ""

    renames = [
        *(InvalidRegexRule(f"name {n}", "") for n in range(500)),
        RewriteRule("kis σ", "found"),
    ]
    names = ["KİS Σ", "\u212aıſ ς ", "other"]
    actual = evaluate(table, names, "string", apply_rewrites("value", renames))
    assert actual == ["found", "found", "other"]


def test_trigrams_use_unicode_code_points(table):
    values = ["aaaa", "ab", "🏠 1\n🏠🏠x", "été"]
    actual = evaluate(table, values, "string", trigrams("value"))
    assert actual == [
        list(dict.fromkeys(v[n : n + 3] for n in range(len(v) - 2))) for v in values
    ]


@pytest.mark.parametrize(
    "on", ["2023-02-27", "2023-02-28", "2024-02-28", "2024-02-29", "2023-12-31"]
)
def test_age_and_age_filter_for_every_birth_date(table, on):
    on = date.fromisoformat(on)
    birth_dates = [date(2003, 1, 1) + timedelta(days) for days in range(23 * 366)]
    ages = evaluate(table, birth_dates, "date", age_in_years("value", lit(on)))
    assert ages == [age(dob, on) for dob in birth_dates]

    persons_df = table(
        [(n, "F", dob, None) for n, dob in enumerate(birth_dates)], "persons"
    )
    filtered_rows = collect_sorted_rows(
        filter_by_age(persons_df, on, AgeRange(2, 18)).select("date_of_birth")
    )
    assert filtered_rows == [(dob,) for dob in birth_dates if 2 <= age(dob, on) <= 18]


def test_epoch_seconds_ignores_daylight_saving_transition(table):
    timestamps = [
        parse_timestamp(f"2021-03-14 {hour:02d}:30:00.000001") for hour in range(5)
    ]
    seconds = evaluate(table, timestamps, "timestamp_ntz", epoch_seconds("value"))
    assert [later - earlier for earlier, later in zip(seconds, seconds[1:])] == [
        3600
    ] * 4
    assert str(seconds[0]) == "1615681800.000001"


def test_run_date_defaults_to_today():
    assert resolve_run_date(date(2020, 1, 2)) == date(2020, 1, 2)
    assert abs(resolve_run_date(None) - date.today()) <= timedelta(days=1)


def test_age_range_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="not a range"):
        AgeRange(5, 4)
