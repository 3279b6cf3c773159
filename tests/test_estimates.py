"""Test estimates against exact or brute-force results."""

from collections import Counter

import pytest

from placetally.reports.estimates import estimate_unknown_cells
from placetally.reports.movement import approx_rolling_people
from tests.brute_force import group_by_key
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)


def test_unknown_cell_estimates_match_iterative_proportional_allocation(
    spark, data_dir
):
    _, places = run_sql(
        "SELECT district_map, subdistrict_map FROM place_hierarchy", data_dir
    )
    observed = Counter(
        (
            None if route == "no_address" else tuple(place),
            sex if sex in ("F", "M") else None,
            age,
        )
        for _, sex, age, *place, route in get_expected_rows("assign_location", data_dir)
        if route != "outside"
    )
    estimates = {
        (place, sex, age): 1.0 for place in places for sex in "FM" for age in range(19)
    }
    for _ in range(20):
        allocated = dict.fromkeys(estimates, 0.0)
        for (place, sex, age), count in observed.items():
            candidates = [
                (p, s, age) for p in ([place] if place else places) for s in sex or "FM"
            ]
            total = sum(estimates[cell] for cell in candidates)
            for cell in candidates:
                allocated[cell] += count * estimates[cell] / total
        estimates = allocated
    expected = [
        (*cell[0], *cell[1:], observed[cell], value)
        for cell, value in estimates.items()
    ]
    assert_same_rows(
        collect_sorted_rows(estimate_unknown_cells(spark, data_dir)),
        sort_rows(expected),
    )


def test_rolling_distinct_counts_are_within_five_percent(spark, data_dir):
    ids_by_place_month = group_by_key(
        ((*place, added.year * 12 + added.month), pmi_id)
        for pmi_id, _, added, *place in get_expected_rows("placed_geocodes", data_dir)
        if added
    )
    actual = collect_sorted_rows(approx_rolling_people(spark, data_dir))
    assert len(actual) == len(ids_by_place_month)
    for *place, start, row_count, monthly_distinct, rolling_distinct in actual:
        monthly_ids = [
            ids_by_place_month.get((*place, start.year * 12 + start.month - n), [])
            for n in range(12)
        ]
        assert start.day == 1 and row_count == len(monthly_ids[0])
        assert monthly_distinct == pytest.approx(
            len(set(monthly_ids[0])), rel=0.05, abs=2
        )
        assert rolling_distinct == pytest.approx(
            len(set().union(*monthly_ids)), rel=0.05, abs=2
        )
