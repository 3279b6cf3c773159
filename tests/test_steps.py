"""Test individual steps and additional analyses against hand-computed results for five people.

In the synthetic data, person 1 is geocoded to Bay. Person 2 has only a mapped postal code and an
undated death notice. Person 3 has a placeholder address, 4 is an adult, and 5 died as a child.
"""

import pytest

from placetally.jobs import find_jobs
from tests.support import (
    address,
    assert_same_rows,
    day,
    geocode,
    sort_rows,
    person,
    collect_sorted_rows,
    write_register,
)

JOBS = find_jobs()
UNKNOWN = "Unknown Subdistrict"

# Job name -> (select expressions, filter condition, expected rows).
CASES = {
    "register_listing": ("pmi_id, recorded_sex", "pmi_id < 3", [(1, "F"), (2, "m ")]),
    "born_by_run_date": (
        "run_date, is_born",
        "pmi_id = 1",
        [(day("2023-02-28"), True)],
    ),
    "ages_reached_in_run_year": (
        "pmi_id, age_reached",
        "pmi_id < 3",
        [(1, 11), (2, 3)],
    ),
    "birthdays_in_run_year": ("birthday", "pmi_id = 1", [(day("2023-02-28"),)]),
    "completed_ages": (
        "age_years, age_at_death",
        "pmi_id IN (2, 5)",
        [(2, None), (10, 7)],
    ),
    "persons_of_child_age": ("pmi_id", "true", [(1,), (2,), (3,), (5,)]),
    "sex_code_usage": (
        "*",
        "true",
        [("F", "F", 3), ("m ", "M", 1), ("U", "Unknown", 1)],
    ),
    "persons_with_notices": ("pmi_id", "isnotnull(date_of_death)", [(4,), (5,), (5,)]),
    "children_by_age": ("position, pmi_id", "true", [(1, 2), (2, 3), (3, 1)]),
    "stored_cohort": ("*", "true", [(1, "F", 11), (2, "M", 2), (3, "Unknown", 10)]),
    "cohort_view_summary": ("*", "sex = 'M'", [("M", 2, 1)]),
    "doubtful_addresses": ("pmi_id, is_active", "true", [(4, None), (4, 2)]),
    "placeholder_addresses": ("pmi_id", "true", [(3,)]),
    "informative_geocodes": ("pmi_id", "true", [(1,), (4,)]),
    "geocodes_with_district_alias": ("pmi_id", "true", [(4,)]),
    "stripped_subdistricts": ("stripped", "subdistrict LIKE 'B%'", [("BAY ",)]),
    "district_spellings": (
        "clean_district",
        "true",
        [(None,), ("Coast ",), ("Hills",)],
    ),
    "subdistrict_spellings": (
        "clean_subdistrict",
        "true",
        [("BAY ",), ("Moor",), ("Vale",)],
    ),
    "cleaned_geocodes": ("district, subdistrict", "pmi_id = 1", [("Coast ", "BAY ")]),
    "corrected_geocodes": ("district", "true", [("Coast",), ("Hills",), ("uplands ",)]),
    "postal_code_keys": ("lookup_key", "postal_code = '0002 '", [("0002",)]),
    "known_localities": (
        "postal_code, subdistrict",
        "isnotnull(suburb)",
        [("0002", "Bay")],
    ),
    "person_events": (
        "event, isnull(day)",
        "pmi_id = 2",
        [("address", 0), ("death notice", 1)],
    ),
    "addresses_of_children": ("pmi_id", "true", [(2,), (3,)]),
    "children_without_address": ("pmi_id", "true", [(1,)]),
    "children_own_locations": (
        "address_line1, subdistrict",
        "pmi_id = 3",
        [("XXX", None)],
    ),
    "children_postal_codes": ("*", "pmi_id = 1", [(1, None, "0009", "0009")]),
    "postal_map_offers": (
        "pmi_id, suburb",
        "true",
        [(2, "Cove"), (2, "Cove"), (3, None)],
    ),
    "preferred_candidates": (
        "pmi_id, subdistrict",
        "true",
        [(1, "Bay"), (2, "Bay"), (3, None)],
    ),
    "resolved_and_unresolved": ("pmi_id", "side = 'unresolved'", [(3,)]),
    "children_without_trace": ("pmi_id", "true", []),
    "children_of_unknown_place": ("pmi_id, subdistrict", "true", [(3, UNKNOWN)]),
    "cell_counts": (
        "sex, age_years, people",
        "subdistrict = 'Bay'",
        [("F", 11, 1), ("M", 2, 1)],
    ),
    "totals_of_any_sex": ("people", "true", [(0,), (3,), (3,)]),
    "total_lines": ("count", "sex = 'Unknown'", [(0,), (1,), (1,)]),
    "numbered_details": ("row_id, age_years", "true", [(1, "11"), (2, "2"), (3, "10")]),
    "lines_by_section": (
        "position, section, age_years",
        "sex = 'M'",
        [(2, 0, "2"), (5, 1, "0 - 18"), (8, 3, "0 - 18"), (11, 4, "0 - 18")],
    ),
    "cohort_exclusions": (
        "outcome, people",
        "people > 0",
        [
            ("counted", 2),
            ("dead_by_register", 1),
            ("other_age", 1),
            ("counted_despite_notice", 1),
        ],
    ),
    "missed_child_deaths": ("*", "true", [(2020, 1, 0, 0, 0.0)]),
    "birth_date_heaping": ("*", "age_years > 9", [(10, 1, 1, 365.25), (11, 1, 0, 0.0)]),
    "deduplicated_counts": (
        "registered, surplus, people",
        "true",
        [(1, 0, 1), (2, 0, 2)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_register(
        tmp_path_factory.mktemp("five"),
        persons=[
            person(1, born="2012-02-29"),
            person(2, "m ", born="2020-03-01"),
            person(3, "U"),
            person(4, born="1980-05-05"),
            person(5, died="2020-06-01"),
        ],
        mortality=[
            (2, None),
            (4, day("2021-01-01")),
            (5, day("2020-06-02")),
            (5, None),
        ],
        addresses=[
            address(2, code="0002 "),
            address(3, "XXX"),
            address(4, code=" ", active=None),
            address(4, code="", active=0),
            address(4, added="2023-03-01", active=2),
            address(4, added="2023-02-28 23:59:59"),
        ],
        geocodes=[
            geocode(1, "BAY Town Council", district="Coast Region", code="0009"),
            geocode(3, "Vale", district=None),
            geocode(4, "Moor", district="uplands "),
        ],
        postal_map=[("0002", "Cove", "Coast", "Bay")] * 2,
    )


@pytest.mark.parametrize("name", CASES)
def test_step_returns_expected_rows(spark, folder, name):
    columns, condition, expected = CASES[name]
    actual_df = (
        JOBS[name](spark, folder).filter(condition).selectExpr(*columns.split(", "))
    )
    assert_same_rows(collect_sorted_rows(actual_df), sort_rows(expected))
