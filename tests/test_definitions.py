"""Test that every job with a SQL definition returns the same result as that definition."""

import pytest

from placetally.jobs import find_jobs
from tests.support import DEFINITIONS, assert_matches_sql

JOBS = find_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in DEFINITIONS]
NON_EMPTY_JOBS = [
    "population_report",
    "population_dense_grid",
    "postal_share_allocation",
    "report_reconciliation",
    "route_audit",
    "rule_effectiveness",
    "source_validation",
    "staged_run_restart",
]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), DEFINITIONS[name], data_dir)


@pytest.mark.parametrize("name", NON_EMPTY_JOBS)
def test_job_returns_fixed_rows_for_empty_register(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), DEFINITIONS[name], empty_dir)
