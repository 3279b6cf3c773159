"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from placetally.operators import joins
from placetally.plans.location import assign_location, location_candidates
from placetally.plans.places import conform_hierarchy
from placetally.plans.rules import classify_by_rules
from placetally.quality.audit import audit_sample
from placetally.reports.movement import cohort_flow_balance
from placetally.reports.vital import births_by_first_place
from placetally.sources.schemas import PERSON_TABLES
from tests.support import get_expected_rows, get_query_plan, collect_sorted_rows

LIMIT_BEFORE_SHUFFLE_PATTERN = r"Exchange.*\n.*WindowGroupLimit.*Partial"


@pytest.mark.parametrize(
    "job", [assign_location, location_candidates, cohort_flow_balance]
)
def test_location_jobs_scan_and_shuffle_each_source_once(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", get_query_plan(result_df, "formatted")
    )
    assert [scanned_tables.count(table) for table in PERSON_TABLES] == [1, 1, 1, 1]
    plan = get_query_plan(result_df)
    assert plan.count("Exchange hashpartitioning(pmi_id") == len(PERSON_TABLES)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_history_tables_use_predicate_pushdown_and_limit_before_shuffle(
    spark, sample_dir
):
    result_df = assign_location(spark, sample_dir)
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_query_plan(result_df, "formatted"))
    )
    assert "EqualTo(is_active,1)" in pushed_filters
    assert "Or(IsNotNull(district),IsNotNull(postal_code))" in pushed_filters
    assert "GreaterThan(date_of_birth,2004-02-29)" in pushed_filters
    plan = get_query_plan(result_df)
    assert (
        len(re.findall(LIMIT_BEFORE_SHUFFLE_PATTERN, plan))
        == plan.count("Window [")
        == 2
    )


@pytest.mark.parametrize("job", [classify_by_rules, conform_hierarchy])
def test_map_only_jobs_do_not_shuffle(spark, sample_dir, job):
    assert not re.search(r"\bExchange", get_query_plan(job(spark, sample_dir)))


@pytest.mark.parametrize("job", [audit_sample, births_by_first_place])
def test_top_n_per_key_is_limited_before_shuffle(spark, sample_dir, job):
    assert re.search(
        LIMIT_BEFORE_SHUFFLE_PATTERN, get_query_plan(job(spark, sample_dir))
    )


def test_assign_location_is_correct_when_lookups_exceed_broadcast_threshold(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    assert collect_sorted_rows(assign_location(spark, messy_dir)) == get_expected_rows(
        "assign_location", messy_dir
    )
