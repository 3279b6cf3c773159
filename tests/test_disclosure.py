"""Test cell suppression against a brute-force reconstruction attack."""

import itertools

import pytest

from placetally.plans.report import format_report
from placetally.reports.disclosure import protected_report_release, suppress_small_cells
from tests.brute_force import group_by_key
from tests.support import get_expected_rows, collect_sorted_rows

CELLS_SCHEMA = (
    "district string, subdistrict string, sex string, age_years int, people bigint"
)
SECTIONS = [
    (),
    (1,),
    (4,),
    (9,),
    (1, 1),
    (2, 3),
    (4, 4),
    (1, 1, 1, 1),
    (3, 9, 6),
    (1, 1, 7),
]
# A suppressed 5 is known to be at least 5, so it cannot offset an increase in a small count.
SECTIONS_WITH_FIVES = [(1, 5), (1, 1, 5), (1, 5, 5), (1, 5, 40), (2, 5, 40), (5,)]
CASES = [
    *itertools.combinations_with_replacement(SECTIONS, 2),
    *itertools.product(SECTIONS_WITH_FIVES, [(), (1,), (1, 5)]),
]


def with_totals(inside, outside):
    """Return the counts, subtotals and grand total for one sex, in report order."""
    return (*inside, sum(inside), *outside, sum(outside), sum(inside) + sum(outside))


def is_safe(inside, outside, suppressed):
    """Return whether each small count differs in some table with the same published values."""
    true_counts = with_totals(inside, outside)

    def generate_candidates(section):
        ranges = (
            range(1, 5) if n < 5 else range(max(n - 1, 5), n + 2) for n in section
        )
        return itertools.product(*ranges)

    candidates = itertools.starmap(
        with_totals, itertools.product(*map(generate_candidates, (inside, outside)))
    )
    diffs = [
        {i for i, count in enumerate(candidate) if count != true_counts[i]}
        for candidate in candidates
    ]
    protected = set().union(*(diff for diff in diffs if diff <= suppressed))
    return all(i in protected for i, count in enumerate(true_counts) if 1 <= count <= 4)


@pytest.mark.parametrize("first", range(0, len(CASES), 3))
def test_suppression_is_safe_and_minimal(table, first):
    cases = dict(zip(("F", "M", "Unknown"), CASES[first : first + 3]))
    cells = [
        (place, place, sex, age, people)
        for sex, sections in cases.items()
        for place, section in zip(("Coast", "Outside Province"), sections)
        for age, people in enumerate(section)
    ]
    release = group_by_key(
        (row[3], row[5])
        for row in collect_sorted_rows(
            suppress_small_cells(format_report(table(cells, CELLS_SCHEMA)))
        )
    )
    for sex, sections in cases.items():
        suppressed = {
            i
            for i, published_count in enumerate(release[sex])
            if published_count is None
        }
        assert is_safe(*sections, suppressed), sections
        smaller_patterns = (
            itertools.combinations(range(len(release[sex])), len(suppressed) - 1)
            if suppressed
            else []
        )
        assert not any(
            is_safe(*sections, set(pattern)) for pattern in smaller_patterns
        ), sections


def test_release_publishes_exact_counts_and_suppresses_small_cells(spark, data_dir):
    report = get_expected_rows("population_report", data_dir)
    release = collect_sorted_rows(protected_report_release(spark, data_dir))
    assert [row[:5] for row in release] == [row[:5] for row in report]
    for (*_, count), (*_, published_count, is_suppressed) in zip(report, release):
        assert published_count == (None if is_suppressed else count)
        assert is_suppressed or not 1 <= count <= 4
    assert (
        sum(row[6] and report_row[5] > 4 for row, report_row in zip(release, report))
        <= 6
    )
