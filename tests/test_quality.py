from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from placetally.plans.cohort import select_cohort
from placetally.plans.report import build_report
from placetally.quality.audit import (
    ReconciliationError,
    audit_sample,
    draw_stratified_sample,
    reconcile,
)
from placetally.quality.profiles import (
    approx_address_age,
    approx_source_profile,
    frequent_addresses,
    frequent_texts,
)
from placetally.quality.validation import validate
from placetally.settings import REPORTING_DATE
from placetally.sources.register import Register, SchemaError
from placetally.sources.schemas import PERSON_TABLES
from tests.brute_force import group_by_key
from tests.support import (
    address,
    get_expected_rows,
    person,
    collect_sorted_rows,
    run_sql,
    write_register,
)


def test_invalid_schema_fails_validation_before_writing(messy, tmp_path):
    invalid_register = messy.with_tables(
        persons=messy.persons.drop("sex"),
        addresses=messy.addresses.withColumn("postal_code", lit(1)),
    )
    message = (
        "persons lacks the column sex; addresses.postal_code is int, expected string"
    )
    with pytest.raises(SchemaError, match=message):
        validate(invalid_register, str(tmp_path), REPORTING_DATE)
    assert not list(tmp_path.iterdir())


def test_quarantine_lists_all_failed_checks_per_row(spark, tmp_path):
    orphan_row = address(2, added=None)
    rows = [address(1, added="2023-02-28 23:59"), orphan_row, orphan_row]
    data_dir = write_register(tmp_path / "data", persons=[person(1)], addresses=rows)
    validate(
        Register.from_folder(spark, data_dir), str(tmp_path / "aside"), REPORTING_DATE
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "aside" / "addresses"))
    assert collect_sorted_rows(quarantine_df) == [
        (*orphan_row, 2, ["orphan_id", "undated", "repeated_row"])
    ]


@pytest.mark.parametrize("spoiled", ["row_id = 1", "district = 'Grand Total'"])
def test_inconsistent_report_counts_fail_reconciliation(messy, spoiled):
    corrupted_report_df = build_report(messy, REPORTING_DATE).withColumn(
        "count", expr(f"count + int({spoiled})")
    )
    with pytest.raises(ReconciliationError):
        reconcile(select_cohort(messy, REPORTING_DATE), corrupted_report_df)


def test_audit_sample_has_expected_size_and_weights_per_stratum(spark, data_dir):
    children = {
        (n, *assignment)
        for n, _, _, *assignment in get_expected_rows("assign_location", data_dir)
    }
    stratum_sizes = Counter((district, route) for _, district, _, route in children)
    sample = collect_sorted_rows(audit_sample(spark, data_dir))
    assert len({row[:4] for row in sample} & children) == len(sample)
    assert Counter((row[1], row[3], *row[4:]) for row in sample) == {
        (*stratum, size, size / min(size, 25)): min(size, 25)
        for stratum, size in stratum_sizes.items()
    }


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    people_df = spark.range(20_000).selectExpr(
        "id AS pmi_id",
        "string(id % 40) AS district",
        "'Bay' AS subdistrict",
        "'rule' AS route",
    )
    sample = collect_sorted_rows(draw_stratified_sample(people_df, 25, seed=1))
    repartitioned_df = people_df.orderBy(desc("pmi_id")).repartition(5)
    assert (
        collect_sorted_rows(draw_stratified_sample(repartitioned_df, 25, seed=1))
        == sample
    )
    assert (
        len(
            set(sample)
            & set(collect_sorted_rows(draw_stratified_sample(people_df, 25, seed=2)))
        )
        < 100
    )
    quartile_counts = Counter(row[0] // 5_000 for row in sample)
    assert all(200 < count < 300 for count in quartile_counts.values())


def test_source_profile_is_exact_except_for_approx_distinct_counts(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_source_profile(spark, data_dir))
    }
    assert len(profile) == 21
    for table in PERSON_TABLES:
        columns, rows = run_sql(f"FROM {table}", data_dir)
        for (name, _), values in zip(columns, zip(*rows)):
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)
            assert profile[table, name] == (
                len(rows),
                values.count(None),
                blank_count,
                distinct_count,
            )


def test_source_profile_includes_empty_tables(spark, empty_dir):
    assert [
        row[2:] for row in collect_sorted_rows(approx_source_profile(spark, empty_dir))
    ] == [(0,) * 4] * 21


def assert_frequent_items(estimated_counts, exact_counts, min_support, tolerance):
    total = exact_counts.total()
    assert {
        text for text, count in exact_counts.items() if count >= min_support * total
    } <= estimated_counts.keys()
    for text, estimate in estimated_counts.items():
        assert exact_counts[text] >= (min_support - tolerance) * total
        assert abs(estimate - exact_counts[text]) <= tolerance * total


@pytest.mark.parametrize("folder", ["messy_dir", "large_dir"])
def test_frequent_addresses_stay_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, lines = run_sql(
        "SELECT lower(rtrim(address_line1, ' ')) FROM addresses", data_dir
    )
    rows = collect_sorted_rows(frequent_addresses(spark, data_dir))
    exact_counts = Counter(line for (line,) in lines if line)
    assert_frequent_items(
        {text: count for text, count, _ in rows}, exact_counts, 0.0005, 0.0001
    )
    assert all(is_placeholder == ("xx" in text) for text, _, is_placeholder in rows)


def test_frequent_texts_handles_repeated_sketch_overflow(spark):
    text_expr = expr(
        "CASE WHEN id % 7 = 0 THEN string(floor(sqrt(id % 900))) ELSE hex(id * 4096) END"
    )
    lines_df = spark.range(300_000, numPartitions=11).select(text_expr.alias("line"))
    estimated_counts = dict(
        collect_sorted_rows(
            frequent_texts(lines_df, col("line"), share=0.005, tolerance=0.001)
        )
    )
    assert estimated_counts
    assert_frequent_items(
        estimated_counts,
        Counter(line for (line,) in collect_sorted_rows(lines_df)),
        0.005,
        0.001,
    )


def test_address_age_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    added_at_by_person = {
        row[0]: row[-1] for row in get_expected_rows("latest_active_address", data_dir)
    }
    ages_by_district = group_by_key(
        (row[3], (REPORTING_DATE - added_at_by_person[row[0]].date()).days)
        for row in get_expected_rows("assign_location", data_dir)
        if added_at_by_person.get(row[0])
    )
    actual = collect_sorted_rows(approx_address_age(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(days) for name, days in ages_by_district.items()
    }
    for district, person_count, *percentiles in actual:
        days = sorted(ages_by_district[district])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in days
            assert bisect_left(days, value) <= (quantile + 0.005) * person_count
            assert bisect_right(days, value) >= (quantile - 0.005) * person_count
